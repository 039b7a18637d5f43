"""Trial runs of the jobs that modify previously loaded data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import RUN_TIME
from adlog.feeds import EVENT_FEEDS
from adlog.functions.text import literal
from adlog.operators.aggregates import stack, aggregate_by
from adlog.plans.corrections import erase_users, replay_quarantine, roll_back
from adlog.plans.loading import load_and_record, join_erased_users
from adlog.trials.loads import (
    STORED_TABLES,
    TABLE_DAY_KEY,
    DISTINCT_USERS_EXPR,
    get_event_files,
    build_loaded_warehouse,
    union_old_and_new_facts,
)


@query
def user_erasure(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply user erasure requests, load the pending files, and count erased, blocked, added and remaining rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.trial_warehouse(*STORED_TABLES)
    erase_users(warehouse, dataset.table("erasure_requests"))
    load_and_record(warehouse, get_event_files(dataset), run_time)
    blocked_dfs = (
        join_erased_users(warehouse, dataset.pending_records(feed)).selectExpr(
            f"{feed.table_name} AS table_name",
            f"{feed.time_column} AS time",
            "true AS is_blocked",
        )
        for feed in EVENT_FEEDS
    )
    return aggregate_by(
        stack([union_old_and_new_facts(dataset, warehouse), *blocked_dfs]),
        TABLE_DAY_KEY,
        "count_if(is_old) - count_if(NOT is_old AND source_file IS NULL) AS erased_rows",
        "count(is_blocked) AS blocked_records",
        "count(source_file) AS added_rows",
        "count_if(NOT is_old) AS row_count",
        DISTINCT_USERS_EXPR,
    )


@query
def quarantine_replay(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the pending files, retry quarantined records with the supplied corrections, and return each outcome."""
    dataset = Dataset(spark, folder)
    warehouse = build_loaded_warehouse(dataset, run_time)
    return replay_quarantine(
        warehouse, dataset.table("line_corrections"), dataset.table("column_defaults")
    )


@query
def load_rollback(
    spark: SparkSession,
    folder: str,
    delivery: str = "_240614",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the pending files, roll back those whose names contain ``delivery``, and return the removed rows."""
    dataset = Dataset(spark, folder)
    files_by_feed = get_event_files(dataset)
    file_names_df = stack(
        files.index.select("file_name") for files in files_by_feed.values()
    )
    return roll_back(
        build_loaded_warehouse(dataset, run_time),
        files_by_feed,
        file_names_df.filter(f"contains(file_name, {literal(delivery)})"),
    )
