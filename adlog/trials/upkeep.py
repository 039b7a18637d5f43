"""Trial runs of the table maintenance jobs: partitioning, retention and repair."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import KEEP_DAYS, RUN_DATE, RUN_TIME
from adlog.feeds import CONVERSION, EVENT_FEEDS, RICH, STANDARD
from adlog.functions.names import parent_folder
from adlog.operators.aggregates import stack, aggregate_by
from adlog.plans.loading import load_and_record
from adlog.plans.retention import get_expired_days, run_cleanup
from adlog.plans.upkeep import (
    compact_days,
    merge_advertiser_tables,
    migrate,
    refresh_daily_counts,
    reload_days,
)
from adlog.sources.text_files import TextFiles, iter_path_batches
from adlog.storage.events import TARGET_FILE_BYTES, DayPartitionedTable
from adlog.storage.scratch import checkpoint, create_result_folder
from adlog.storage.warehouse import Warehouse
from adlog.trials.loads import (
    TABLE_DAY_KEY,
    DISTINCT_USERS_EXPR,
    read_fact_rows,
    build_loaded_warehouse,
    union_old_and_new_facts,
)


@query
def standard_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write all impressions and clicks partitioned by advertiser table and day, and summarize each partition."""
    warehouse = _build_partitioned_warehouse(Dataset(spark, folder))
    return _describe_partitions(
        warehouse.standard.read(), ["adv_table", "event_day"], STANDARD.time_column
    )


@query
def day_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rich-media interactions partitioned by interaction day, and summarize each partition."""
    table = DayPartitionedTable(
        spark, create_result_folder(spark, "days"), RICH.schema, RICH.time_column
    )
    table.append(Dataset(spark, folder).rich)
    return _describe_partitions(table.read(), ["event_day"], RICH.time_column)


@query
def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored rows to new Conversion and Rich tables, as in a migration, and count them by table and day."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse()
    for feed in (CONVERSION, RICH):
        warehouse.facts(feed).append(data.facts(feed))
    return aggregate_by(
        read_fact_rows(warehouse), TABLE_DAY_KEY, "count(*) AS row_count"
    )


@query
def advertiser_fanout(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fan out new Standard files to empty advertiser tables in one pass and summarize each table."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("handled_files", "advertisers")
    load_and_record(warehouse, {STANDARD.name: data.files(STANDARD.name)}, run_time)
    return aggregate_by(
        warehouse.standard.read(),
        ["adv_table"],
        "count(*) AS row_count",
        "count(DISTINCT event_day) AS days",
        "count(DISTINCT advertiser_id) AS advertisers",
    )


@query
def partition_retention(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Drop expired partitions from every advertiser table and return partition row counts before and after."""
    data = Dataset(spark, folder)
    table = _build_partitioned_warehouse(data).standard
    expired_days = get_expired_days(run_date, keep_days)
    table.drop_days(expired_days)
    return _compare_partition_counts(data.standard, table.read()).selectExpr(
        "adv_table",
        "event_day",
        f"{expired_days.condition} AS expired",
        "rows_before",
        "rows_after",
    )


@query
def raw_file_retention(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Write the deletion list of raw files whose filename date precedes the retention period."""
    warehouse = Warehouse(spark, create_result_folder(spark, "warehouse"))
    run_cleanup(
        spark,
        warehouse,
        run_date,
        keep_days,
        Dataset(spark, folder).table("disk_listing"),
    )
    return warehouse.to_delete.read().filter("reason = 'expired'").drop("reason")


@query
def cleanup_run(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Run the retention job and count the removed and retained rows per table and raw files per folder."""
    data = Dataset(spark, folder)
    warehouse = _build_partitioned_warehouse(data, "conversion_store", "rich_store")
    file_listing = data.table("disk_listing")
    run_cleanup(spark, warehouse, run_date, keep_days, file_listing)

    def assign_weights(
        df: DataFrame, kind: str, target_expr: str, before: int, after: int
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"{target_expr} AS target",
            f"{before} AS was",
            f"{after} AS stays",
        )

    expired_files = warehouse.to_delete.read().filter("reason = 'expired'")
    weighted_dfs = [
        *(
            assign_weights(
                data.facts(feed), "table", feed.table_name, before=1, after=0
            )
            for feed in EVENT_FEEDS
        ),
        assign_weights(
            read_fact_rows(warehouse), "table", "table_name", before=0, after=1
        ),
        assign_weights(
            file_listing, "folder", parent_folder("path"), before=1, after=1
        ),
        assign_weights(
            expired_files, "folder", parent_folder("path"), before=0, after=-1
        ),
    ]
    return aggregate_by(
        stack(weighted_dfs),
        ["kind", "target"],
        "sum(was - stays) AS removed",
        "sum(stays) AS kept",
    )


@query
def standard_day_reload(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 5, 30),
    last: date = date(2024, 6, 5),
) -> DataFrame:
    """Reload a date range from the raw files and return partition row counts before and after."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("standard_store", "advertisers")
    reload_days(warehouse, data.files(STANDARD.name), first, last)
    return _compare_partition_counts(data.standard, warehouse.standard.read())


@query
def advertiser_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge misplaced events into their advertiser's current table and return the outcome for each."""
    return merge_advertiser_tables(
        Dataset(spark, folder).trial_warehouse("standard_store", "advertisers")
    )


@query
def daily_rollup_refresh(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Roll up stored event counts by table, day and type, then load new rows and refresh the rollup incrementally."""
    data = Dataset(spark, folder)
    warehouse = data.trial_warehouse("standard_store", "handled_files", "advertisers")
    rollup = warehouse.daily_counts
    refresh_daily_counts(warehouse)
    before_df = rollup.read().withColumnRenamed("events", "events_before")
    load_and_record(warehouse, {STANDARD.name: data.files(STANDARD.name)}, run_time)
    refresh_daily_counts(warehouse)
    joined_df = rollup.read().join(before_df, rollup.key, "left")
    return joined_df.selectExpr(
        *rollup.key, "events", "events - coalesce(events_before, 0) AS added_events"
    )


@query
def standard_compaction(
    spark: SparkSession,
    folder: str,
    loads: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fragment partitions with several loads of late records, compact them, and return their stats and file counts."""
    data = Dataset(spark, folder)
    warehouse = _build_partitioned_warehouse(data, "handled_files", "advertisers")
    table = warehouse.standard
    files = data.pending_files(STANDARD.name).pinned()
    for batch in iter_path_batches(
        files.index.selectExpr("file_name", "'' AS path"),
        files.index.count() // loads + 1,
    ):
        cumulative_files = TextFiles(
            files.index.filter(files.index["file_name"] <= max(batch)), files.lines
        )
        load_and_record(warehouse, {STANDARD.name: cumulative_files}, run_time)

    partition_columns = ["adv_table", "event_day"]
    days = list(table.batches_per_day())
    file_counts_before = checkpoint(
        table.files(days).selectExpr(*partition_columns, "files AS files_before")
    )
    compact_days(warehouse, target_bytes=target_bytes)
    time_exprs = ["min(event_date) AS first_time", "max(event_date) AS last_time"]
    stats = aggregate_by(
        table.read(),
        partition_columns,
        "count(*) AS row_count",
        DISTINCT_USERS_EXPR,
        *time_exprs,
    )
    return stats.join(file_counts_before, partition_columns).join(
        table.files(days).selectExpr(*partition_columns, "files AS files_after"),
        partition_columns,
    )


@query
def store_migration(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Load into pre-existing tables, drop expired days, migrate to the warehouse layout, and count rows by day."""
    data = Dataset(spark, folder)
    warehouse = build_loaded_warehouse(data, run_time)
    warehouse.standard.drop_days(get_expired_days(run_time.date(), keep_days))
    migrate(warehouse)
    return aggregate_by(
        union_old_and_new_facts(data, warehouse),
        TABLE_DAY_KEY,
        "count_if(NOT is_old AND source_file IS NULL) AS migrated_rows",
        "count_if(is_old) - count_if(NOT is_old AND source_file IS NULL) AS expired_rows",
        "count_if(NOT is_old) AS row_count",
        DISTINCT_USERS_EXPR,
    )


def _build_partitioned_warehouse(data: Dataset, *seed_tables: str) -> Warehouse:
    """Create a trial warehouse and write the snapshot's impressions and clicks to its partitioned table."""
    warehouse = data.trial_warehouse(*seed_tables)
    warehouse.standard.append(data.standard)
    return warehouse


def _describe_partitions(
    df: DataFrame, partition_columns: list[str], time_column: str
) -> DataFrame:
    """Return each partition's row count, time range and name, which uses its exclusive upper bound (the next day)."""
    return aggregate_by(
        df,
        partition_columns,
        "concat('p', date_add(event_day, 1)) AS partition_name",
        "count(*) AS row_count",
        f"min({time_column}) AS first_time",
        f"max({time_column}) AS last_time",
    )


def _compare_partition_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    flagged_dfs = [
        before_df.selectExpr(
            "adv_table", "to_date(event_date) AS event_day", "true AS is_before"
        ),
        after_df.selectExpr("adv_table", "event_day", "false AS is_before"),
    ]
    return aggregate_by(
        stack(flagged_dfs),
        ["adv_table", "event_day"],
        "count_if(is_before) AS rows_before",
        "count_if(NOT is_before) AS rows_after",
    )
