"""Streaming file ingestion. Each micro-batch runs a regular batch load, so replays are idempotent."""

from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from adlog.defaults import KEEP_DAYS
from adlog.feeds import CONVERSION, EVENT_FEEDS
from adlog.plans.daily import load_landing, run_daily
from adlog.plans.loading import (
    load_and_record,
    load_files,
    record_processed_files,
    record_corrupt_archives,
)
from adlog.plans.publishing import publish
from adlog.plans.retention import compact_fragmented_tables
from adlog.plans.upkeep import refresh_totals
from adlog.sources.archives import new_deliveries, unpack_archives
from adlog.sources.text_files import TextFiles
from adlog.storage.scratch import Scratch
from adlog.storage.tables import KeyedTable
from adlog.storage.warehouse import Warehouse
from adlog.streaming.sinks import Progress


def ingest_lines(
    lines: DataFrame,
    feed: str,
    warehouse: Warehouse,
    run_time: datetime,
    progress: Progress,
) -> StreamingQuery:
    """Ingest a stream of lines for one feed. Each file must arrive within a single micro-batch."""
    return progress.start(
        lines,
        lambda batch_df, _: load_and_record(
            warehouse, {feed: TextFiles.from_lines(batch_df)}, run_time
        ),
    )


def ingest_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    handled: DataFrame,
    run_time: datetime,
    progress: Progress,
) -> StreamingQuery:
    """Ingest a stream of zipped event deliveries with ``file_name`` and ``content`` columns.

    File names are checked against ``handled``, a snapshot of the ledger taken before the stream started, so
    the result is independent of arrival order. Lookup archives are left to the daily run.
    """
    return progress.start(
        deliveries,
        lambda batch_df, _: load_event_archives(warehouse, batch_df, handled, run_time),
    )


def load_event_archives(
    warehouse: Warehouse, archives_df: DataFrame, handled: DataFrame, run_time: datetime
) -> None:
    """Load one ``ingest_deliveries`` micro-batch. Each archive has either ``content`` or a ``path`` and size."""
    with Scratch(warehouse.spark) as scratch:
        unpacked = unpack_archives(
            new_deliveries(
                archives_df.filter("NOT contains(file_name, 'Match')"), handled
            ),
            scratch,
        )
        files_by_feed = {feed.name: unpacked.files(feed.name) for feed in EVENT_FEEDS}
        loaded_files_df = load_files(warehouse, files_by_feed, scratch, handled)
        record_corrupt_archives(warehouse, unpacked)
        record_processed_files(
            warehouse, loaded_files_df.union(unpacked.sound), run_time
        )


def follow_landing(
    warehouse: Warehouse,
    landing_dir: str,
    progress: Progress,
    today: Callable[[], date],
    retention_days: int = KEEP_DAYS,
) -> StreamingQuery:
    """Continuously load a landing folder into the warehouse, replacing the daily run.

    Each trigger loads the files not yet in the ledger, lookups first. Only paths are passed on, so archives
    can have any size or name, and a corrupt archive is loaded once it has been replaced. The first trigger
    of each day, according to ``today``, runs the full daily job, including retention.
    """
    completed_days = set()

    def process_trigger() -> None:
        run_date = today()
        previous_version = warehouse.ledger.version
        if run_date not in completed_days:
            run_daily(warehouse.spark, landing_dir, warehouse, run_date, retention_days)
            completed_days.add(run_date)
            return
        load_landing(warehouse, landing_dir, datetime.combine(run_date, time()))
        if warehouse.ledger.version != previous_version:
            compact_fragmented_tables(warehouse)
            publish(warehouse)

    return progress.repeat(warehouse.spark, process_trigger)


def get_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table for ``track_revenue``."""
    schema = "advertiser_id INT, conversion_day DATE, conversions BIGINT, revenue DECIMAL(38,4)"
    return KeyedTable(spark, path, schema, key=["advertiser_id", "conversion_day"])


def track_revenue(
    lines: DataFrame,
    warehouse: Warehouse,
    revenue: KeyedTable,
    run_time: datetime,
    progress: Progress,
) -> StreamingQuery:
    """Ingest conversion files and maintain running totals of the conversions added since the stream first started.

    If another job rewrites the conversion table, the totals cover the entire table from then on.
    """
    revenue.create(follows=warehouse.create().conversions.version)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_and_record(
            warehouse, {CONVERSION.name: TextFiles.from_lines(batch_df)}, run_time
        )
        refresh_totals(revenue, warehouse.conversions, _aggregate_daily_revenue)

    return progress.start(lines, process_batch)


def _aggregate_daily_revenue(conversions: DataFrame) -> DataFrame:
    grouped = conversions.groupBy(
        "advertiser_id", expr("to_date(conversion_date) AS conversion_day")
    )
    return grouped.agg(expr("count(*) AS conversions"), expr("sum(revenue) AS revenue"))
