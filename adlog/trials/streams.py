"""Trial runs of the streaming jobs. The snapshot is replayed in batches (``waves``), restarting the job for each."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import RUN_TIME
from adlog.feeds import EVENT_FEEDS, STANDARD, Feed
from adlog.operators.aggregates import stack, aggregate_by
from adlog.plans.daily import iter_new_archive_batches, sync_deliveries
from adlog.sources.landing import list_entries
from adlog.storage.scratch import Scratch, create_result_folder
from adlog.storage.warehouse import Warehouse
from adlog.streaming.ingest import (
    ingest_deliveries,
    ingest_lines,
    load_event_archives,
    get_revenue_table,
    track_revenue,
)
from adlog.streaming.monitors import (
    BurstAlerts,
    get_hourly_delivery_table,
    get_user_frequency_table,
    track_hourly_delivery,
    track_user_frequency,
)
from adlog.streaming.pairing import InteractionPairs
from adlog.streaming.replay import StreamReplay
from adlog.streaming.sinks import Progress
from adlog.trials.loads import (
    ADDED_EVENT_COLUMNS,
    STORED_TABLES,
    build_delivery_snapshots,
)


@query
def stream_delivery_ingest(
    spark: SparkSession, folder: str, waves: int = 2, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest a stream of zipped deliveries and return total and added row counts per fact table."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    start_versions = _get_fact_versions(warehouse)
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        deliveries = replay.shuffled(data.table("deliveries"), "file_name")
        replay.run(
            partial(ingest_deliveries, deliveries, warehouse, data.ledger, run_time)
        )
    return _count_added_rows(warehouse, start_versions)


@query
def stream_ingest(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    days_between: int = 5,
) -> DataFrame:
    """Stream from a landing folder that is synced twice and return total and added row counts per fact table."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    start_versions = _get_fact_versions(warehouse)
    with Scratch(spark) as scratch:
        landing_folder = scratch.folder("landing")
        stream_config = Progress(scratch.folder("progress"))

        def load_new_archives() -> None:
            for archives in iter_new_archive_batches(
                warehouse, list_entries(spark, landing_folder)
            ):
                load_event_archives(warehouse, archives, data.ledger, run_time)

        for deliveries in build_delivery_snapshots(
            data, run_time.date(), days_between
        ).values():
            sync_deliveries(deliveries, warehouse.ledger.read(), landing_folder)
            stream_config.repeat(spark, load_new_archives).awaitTermination()
    return _count_added_rows(warehouse, start_versions)


@query
def stream_standard_ingest(
    spark: SparkSession, folder: str, waves: int = 3, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest a stream of impression and click files and return the added events."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("standard_store", "handled_files", "advertisers")
    start_version = warehouse.standard.version
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        lines = replay.whole_files(data.table("standard_lines"))
        replay.run(partial(ingest_lines, lines, STANDARD.name, warehouse, run_time))
    return warehouse.standard.added_since(start_version).selectExpr(
        *ADDED_EVENT_COLUMNS
    )


@query
def stream_conversion_revenue(
    spark: SparkSession, folder: str, waves: int = 3, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Incrementally aggregate revenue by advertiser and day from streamed files, deduplicating conversions."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("conversion_store", "handled_files")
    revenue_table = get_revenue_table(spark, f"{warehouse.root}/streamed_revenue")
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        lines = replay.whole_files(data.table("conversion_lines"))
        replay.run(partial(track_revenue, lines, warehouse, revenue_table, run_time))
    return revenue_table.read()


@query
def stream_hourly_delivery(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Maintain hourly impression and click counts per campaign from an out-of-order event stream."""
    table = get_hourly_delivery_table(spark, create_result_folder(spark, "hourly"))
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        events = _read_event_stream(replay, folder, "campaign_id")
        replay.run(partial(track_hourly_delivery, events, table))
    return table.read()


@query
def stream_user_frequency(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Maintain an exposure profile per user and campaign from an out-of-order event stream."""
    table = get_user_frequency_table(spark, create_result_folder(spark, "profiles"))
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        events = _read_event_stream(replay, folder, "user_id", "campaign_id", "site_id")
        replay.run(partial(track_user_frequency, events, table))
    return table.read()


@query
def stream_click_bursts(spark: SparkSession, folder: str, waves: int = 2) -> DataFrame:
    """Maintain click burst alerts per IP address from an out-of-order event stream."""
    alerts = BurstAlerts(spark, create_result_folder(spark, "bursts"))
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        replay.run(
            partial(
                alerts.track, _read_event_stream(replay, folder, "ip", "advertiser_id")
            )
        )
    return alerts.current()


@query
def stream_rich_impression_join(
    spark: SparkSession, folder: str, waves: int = 2
) -> DataFrame:
    """Join rich-media interactions to their impressions, with both streams arriving out of order."""
    stream_join = InteractionPairs(spark, create_result_folder(spark, "pairs"))
    with Scratch(spark) as scratch:
        replay = StreamReplay(scratch, waves)
        events = _read_event_stream(
            replay, folder, "event_id", "adv_table", "site_id", "referrer"
        )
        interactions = replay.shuffled(
            Dataset(spark, folder).rich, "event_id", "interaction_date"
        )
        replay.run(partial(stream_join.track, events, interactions))
    return stream_join.pairs.read()


def _get_fact_versions(warehouse: Warehouse) -> dict[Feed, int]:
    return {feed: warehouse.facts(feed).version for feed in EVENT_FEEDS}


def _count_added_rows(
    warehouse: Warehouse, start_versions: dict[Feed, int]
) -> DataFrame:
    facts = stack(
        warehouse.facts(feed)
        .read_marking_new(version)
        .selectExpr(f"{feed.table_name} AS table_name", "is_new")
        for feed, version in start_versions.items()
    )
    return aggregate_by(
        facts, ["table_name"], "count(*) AS row_count", "count_if(is_new) AS added_rows"
    )


def _read_event_stream(replay: StreamReplay, folder: str, *columns: str) -> DataFrame:
    """Stream all stored impressions and clicks, selecting the event time, event type and ``columns``."""
    events = Dataset(replay.scratch.spark, folder).standard.selectExpr(
        "event_date", "event_type_id", *columns
    )
    return replay.shuffled(events, *events.columns)
