"""Trial runs of the jobs that sync, extract and load files."""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import RUN_DATE, RUN_TIME
from adlog.feeds import CONVERSION, EVENT_FEEDS, FEED_NAMES, MATCH, RICH, STANDARD, Feed
from adlog.functions.names import is_loadable
from adlog.functions.text import normalize_user_id
from adlog.functions.times import date_literal, time_literal
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.records import validate_records
from adlog.plans.daily import ROWS_STORED, extract_archives, run_daily, sync_deliveries
from adlog.plans.loading import (
    load_and_record,
    load_folder,
    quarantine,
    record_processed_files,
    refresh_current_lookups,
)
from adlog.plans.publishing import publish
from adlog.sources.landing import land_lines
from adlog.sources.text_files import TextFiles
from adlog.storage.scratch import Scratch, create_result_folder
from adlog.storage.warehouse import Warehouse

STORED_TABLES = (
    "standard_store",
    "conversion_store",
    "rich_store",
    "handled_files",
    "advertisers",
)
ADDED_EVENT_COLUMNS = ("adv_table", "event_day", *STANDARD.columns)
TABLE_DAY_KEY = ("table_name", "to_date(time) AS event_day")
DISTINCT_USERS_EXPR = f"count(DISTINCT {normalize_user_id()}) AS users"


class SimulatedInterruption(Exception):
    """Raised to interrupt a run and test recovery on restart."""


@query
def daily_run(spark: SparkSession, folder: str, run_date: date = RUN_DATE) -> DataFrame:
    """Run the daily job end to end on new deliveries and summarize each fact table by day."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    with Scratch(spark) as scratch:
        landing_folder = scratch.folder("landing")
        sync_deliveries(
            data.table("deliveries"), warehouse.ledger.read(), landing_folder
        )
        warehouse = run_daily(spark, landing_folder, warehouse.reopened(), run_date)
    return aggregate_by(
        read_fact_rows(warehouse),
        TABLE_DAY_KEY,
        "count(*) AS row_count",
        DISTINCT_USERS_EXPR,
        "CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue",
    )


@query
def daily_run_restart(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt the daily job before the ledger update, rerun it twice, and return row counts per table."""

    def interrupt_before_ledger_update(step: str) -> None:
        if step == ROWS_STORED:
            raise SimulatedInterruption

    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    with Scratch(spark) as scratch:
        landing_folder = scratch.folder("landing")
        sync_deliveries(data.table("deliveries"), data.ledger, landing_folder)
        with suppress(SimulatedInterruption):
            run_daily(
                spark,
                landing_folder,
                warehouse.reopened(),
                run_date,
                on_progress=interrupt_before_ledger_update,
            )
        run_daily(spark, landing_folder, warehouse.reopened(), run_date)
        return count_table_rows(
            run_daily(spark, landing_folder, warehouse.reopened(), run_date)
        )


@query
def incremental_run(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, days_between: int = 5
) -> DataFrame:
    """Run the daily job on an earlier delivery snapshot, then the current one, and return row counts after each."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse(*STORED_TABLES)
    counts_per_run = []
    with Scratch(spark) as scratch:
        landing_folder = scratch.folder("landing")
        for snapshot_date, deliveries in build_delivery_snapshots(
            data, run_date, days_between
        ).items():
            sync_deliveries(deliveries, warehouse.ledger.read(), landing_folder)
            row_counts = count_table_rows(
                run_daily(spark, landing_folder, warehouse.reopened(), snapshot_date)
            )
            counts_per_run.append(
                row_counts.selectExpr(f"{date_literal(snapshot_date)} AS run_date", "*")
            )
    return stack(counts_per_run)


@query
def first_run_bootstrap(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Bootstrap an empty warehouse from all extracted files and return each table's row count and time range."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse()
    load_and_record(
        warehouse, {feed: data.files(feed) for feed in FEED_NAMES}, run_time
    )
    publish(warehouse)
    return aggregate_by(
        stack([read_fact_rows(warehouse), _select_lookup_table_names(warehouse)]),
        ["table_name"],
        "count(*) AS row_count",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


@query
def delivery_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Copy unprocessed deliveries to a landing folder and list them with their sizes."""
    data = Dataset(spark, folder)
    return sync_deliveries(
        data.table("deliveries"), data.ledger, create_result_folder(spark, "landing")
    )


@query
def archive_extract(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Extract new, valid archives of known feeds and return the lines of the extracted files."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("handled_files")
    extract_archives(warehouse, data.table("deliveries"), run_time)
    return warehouse.unpacked.read()


@query
def standard_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new impression and click files and return the events added to the advertiser tables."""
    return _load_as_csv(Dataset(spark, folder), STANDARD, run_time).selectExpr(
        *ADDED_EVENT_COLUMNS
    )


@query
def conversion_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new conversion files and return the added conversions, deduplicated to the first version of each."""
    return _load_as_csv(Dataset(spark, folder), CONVERSION, run_time).select(
        CONVERSION.columns
    )


@query
def rich_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new rich-media files and return the added interactions, deduplicated by event, user and second."""
    return _load_as_csv(Dataset(spark, folder), RICH, run_time).select(RICH.columns)


@query
def match_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load each new lookup file into a typed table and return the rows with their values as strings."""
    return _load_lookups(Dataset(spark, folder), run_time).lookups.rows().drop("batch")


@query
def lookup_upsert(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new lookup files into the current lookups, keeping the row from the latest file for each id."""
    warehouse = _load_lookups(Dataset(spark, folder), run_time)
    refresh_current_lookups(warehouse)
    return warehouse.lookups.current.read()


@query
def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all extracted event files and return the quarantined records with their rejection reasons."""
    data = Dataset(spark, folder)
    warehouse = Warehouse(spark, create_result_folder(spark, "warehouse"))
    quarantine(
        warehouse,
        {feed: validate_records(data.files(feed.name), feed) for feed in EVENT_FEEDS},
    )
    return warehouse.quarantine.read().drop("archive_name", "header")


@query
def ledger_append(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Record loadable files as processed and return the full ledger with new entries flagged."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("handled_files")
    event_lines = (
        data.table(feed.lines_table).filter(is_loadable("file_name", feed.name))
        for feed in EVENT_FEEDS
    )
    start_version = warehouse.ledger.version
    record_processed_files(
        warehouse, stack([data.table("match_lines"), *event_lines]), run_time
    )
    return warehouse.ledger.read_marking_new(start_version)


@query
def standard_union_view(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the MM_Standard view over all advertiser tables, load new files, and return the refreshed view."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("standard_store", "handled_files", "advertisers")
    publish(warehouse)
    load_and_record(warehouse, {STANDARD.name: data.files(STANDARD.name)}, run_time)
    publish(warehouse)
    return spark.table(f"{warehouse.database}.{STANDARD.view_name}")


def build_delivery_snapshots(
    data: Dataset, run_date: date, days_between: int
) -> dict[date, DataFrame]:
    """Return two delivery snapshots by date: as of ``days_between`` days before ``run_date``, and the current one."""
    deliveries = data.table("deliveries")
    previous_date = run_date - timedelta(days=days_between)
    return {
        previous_date: deliveries.filter(f"posted_at < {time_literal(previous_date)}"),
        run_date: deliveries,
    }


def read_fact_rows(warehouse: Warehouse) -> DataFrame:
    """Read all facts as ``table_name``, ``time``, ``user_id``, ``source_file`` and, for conversions, ``revenue``."""
    return stack(
        warehouse.facts(feed)
        .read()
        .selectExpr(
            f"{feed.table_name} AS table_name",
            f"{feed.time_column} AS time",
            "user_id",
            "source_file",
            *(["coalesce(revenue, 0) AS revenue"] if feed is CONVERSION else []),
        )
        for feed in EVENT_FEEDS
    )


def union_old_and_new_facts(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Union ``read_fact_rows`` with the table name and time of each initial fact, flagging the latter as ``is_old``."""
    initial_facts = (
        data.facts(feed).selectExpr(
            f"{feed.table_name} AS table_name",
            f"{feed.time_column} AS time",
            "true AS is_old",
        )
        for feed in EVENT_FEEDS
    )
    return stack(
        [read_fact_rows(warehouse).selectExpr("*", "false AS is_old"), *initial_facts]
    )


def get_event_files(data: Dataset) -> dict[str, TextFiles]:
    """Return the extracted files not yet loaded, keyed by event feed name."""
    return {feed.name: data.pending_files(feed.name) for feed in EVENT_FEEDS}


def build_loaded_warehouse(data: Dataset, run_time: datetime) -> Warehouse:
    """Create a trial warehouse seeded with all stored tables and load the three event feeds into it."""
    warehouse = data.trial_warehouse(*STORED_TABLES)
    load_and_record(warehouse, get_event_files(data), run_time)
    return warehouse


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each fact table, each lookup table, the quarantine and the ledger."""
    table_dfs = [
        read_fact_rows(warehouse),
        _select_lookup_table_names(warehouse),
        warehouse.inherited_advertisers.read().selectExpr(
            "'match:Advertisers' AS table_name"
        ),
        warehouse.quarantine.read().selectExpr("'quarantine' AS table_name"),
        warehouse.ledger.read().selectExpr("'ledger' AS table_name"),
    ]
    return aggregate_by(stack(table_dfs), ["table_name"], "count(*) AS row_count")


def _select_lookup_table_names(warehouse: Warehouse) -> DataFrame:
    return warehouse.lookups.rows().selectExpr(
        "concat('match:', table_name) AS table_name"
    )


def _load_as_csv(data: Dataset, feed: Feed, run_time: datetime) -> DataFrame:
    """Write a feed's extracted lines back to CSV files, load them, and return the added rows."""
    lookup_tables = ["advertisers"] if feed.per_advertiser else []
    warehouse = data.trial_warehouse(feed.store_table, "handled_files", *lookup_tables)
    start_version = warehouse.facts(feed).version
    with Scratch(data.spark) as scratch:
        csv_folder = scratch.folder("landing")
        land_lines(data.table(feed.lines_table), csv_folder)
        load_folder(warehouse, feed.name, csv_folder, run_time)
    return warehouse.facts(feed).added_since(start_version)


def _load_lookups(data: Dataset, run_time: datetime) -> Warehouse:
    warehouse = data.trial_warehouse("handled_files")
    load_and_record(warehouse, {MATCH: data.files(MATCH)}, run_time)
    return warehouse
