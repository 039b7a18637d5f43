"""Load files into the warehouse.

Rows are written first and file names are recorded in the ledger last. Every write is idempotent, so a load that
fails before updating the ledger can safely be rerun.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adlog.feeds import EVENT_FEEDS, MATCH, Feed
from adlog.functions.names import is_loadable
from adlog.functions.times import in_date_list, time_literal
from adlog.operators.aggregates import stack
from adlog.operators.dedup import select_new_rows
from adlog.operators.joins import FILTER_CAPACITY, join_lookup, bloom_prefilter
from adlog.operators.lookups import (
    infer_schemas,
    get_latest_rows,
    lookup_rows,
    find_malformed_files,
    split_lines,
)
from adlog.operators.records import (
    filter_accepted,
    to_fact_schema,
    rejected,
    parse_records,
)
from adlog.operators.routing import route_events
from adlog.session import run_concurrently
from adlog.sources.archives import UnpackedArchives
from adlog.sources.landing import list_entries
from adlog.sources.text_files import (
    FILES_PER_READ,
    TextFiles,
    iter_path_batches,
    read_text_files,
    unhandled,
)
from adlog.storage.events import DayPartitionedTable
from adlog.storage.scratch import Scratch, checkpoint
from adlog.storage.tables import Table, create_empty_df
from adlog.storage.warehouse import Warehouse


def load_files(
    warehouse: Warehouse,
    files: Mapping[str, TextFiles],
    scratch: Scratch,
    handled: DataFrame | None = None,
) -> DataFrame:
    """Load the new files in ``files``, keyed by feed name, and return the file names to record in the ledger.

    Lookups are stored before events are routed, so a new advertiser's first events go to its own table.
    If provided, ``handled`` is used instead of the ledger to determine which files were already processed.
    """
    spark = warehouse.spark
    handled = warehouse.ledger.read() if handled is None else handled
    selected_files = run_concurrently(
        spark,
        [partial(_select_new_files, files[feed], feed, handled) for feed in files],
    )
    pending = {
        feed: new_files for feed, new_files in zip(files, selected_files) if new_files
    }
    feeds = [feed for feed in EVENT_FEEDS if feed.name in pending]

    parse_tasks = [
        partial(_parse_and_stage, pending[feed.name], feed, scratch) for feed in feeds
    ]
    lookup_tasks = (
        [partial(_store_lookups, warehouse, pending[MATCH])] if MATCH in pending else []
    )
    records = dict(zip(feeds, run_concurrently(spark, parse_tasks + lookup_tasks)))

    if records:
        write_tasks = [
            partial(
                _store_events, warehouse, feed, records[feed], pending[feed.name].origin
            )
            for feed in feeds
        ]
        run_concurrently(spark, [*write_tasks, partial(quarantine, warehouse, records)])
    file_names = (new_files.index.select("file_name") for new_files in pending.values())
    return stack([create_empty_df(spark, "file_name STRING"), *file_names])


def load_and_record(
    warehouse: Warehouse, files: Mapping[str, TextFiles], run_time: datetime
) -> None:
    """Load unpacked files and record them in the ledger, initializing the warehouse if needed."""
    warehouse.create()
    with Scratch(warehouse.spark) as scratch:
        record_processed_files(
            warehouse, load_files(warehouse, files, scratch), run_time
        )


def load_folder(
    warehouse: Warehouse,
    feed: str,
    folder: str,
    run_time: datetime,
    files_per_load: int = FILES_PER_READ,
) -> None:
    """Load one feed's new CSV files from a folder. Previously processed files are never opened.

    Files are loaded in name order, in batches of ``files_per_load``, with the same result as a single load.
    """
    warehouse.create()
    entries = list_entries(warehouse.spark, folder)
    candidates = (
        entries if feed == MATCH else entries.filter(is_loadable("file_name", feed))
    )
    for paths in iter_path_batches(
        unhandled(candidates, warehouse.ledger.read()), files_per_load
    ):
        with Scratch(warehouse.spark) as scratch:
            loaded_files = load_files(
                warehouse, {feed: read_text_files(scratch, paths)}, scratch
            )
            record_processed_files(warehouse, loaded_files, run_time)


def record_processed_files(
    warehouse: Warehouse, file_names: DataFrame, run_time: datetime
) -> None:
    """Add file names to the ledger. Existing entries keep their original timestamp."""
    entries = (
        file_names.select("file_name")
        .distinct()
        .selectExpr("file_name", f"{time_literal(run_time)} AS ts")
    )
    warehouse.ledger.append_missing(entries, ["file_name"])


def quarantine(warehouse: Warehouse, records: Mapping[Feed, DataFrame]) -> None:
    """Append rejected records and their reasons to the quarantine table, skipping those already present."""
    rejected_records = stack(rejected(df, feed) for feed, df in records.items())
    warehouse.quarantine.append_missing(
        rejected_records.hint("rebalance"),
        ["feed", "archive_name", "file_name", "line_no"],
    )


def record_corrupt_archives(warehouse: Warehouse, unpacked: UnpackedArchives) -> None:
    """Record unreadable archives, skipping those already recorded."""
    warehouse.corrupt_archives.append_missing(unpacked.corrupt, ["file_name"])


def refresh_current_lookups(warehouse: Warehouse) -> None:
    """Upsert the latest row per lookup id into the current lookups table, writing only new or changed rows."""
    current_table = warehouse.lookups.current
    current_table.upsert(
        get_latest_rows(warehouse.lookups.rows()).subtract(current_table.read())
    )


def route_accepted_records(
    warehouse: Warehouse, feed: Feed, records: DataFrame
) -> DataFrame:
    """Return the accepted records, adding the target advertiser table for the Standard feed."""
    return (
        route_events(filter_accepted(records), checkpoint(warehouse.dictionary()))
        if feed.per_advertiser
        else filter_accepted(records)
    )


def select_loadable_events(
    warehouse: Warehouse, feed: Feed, records: DataFrame
) -> DataFrame:
    """Return the accepted, routed records, excluding those of erased users."""
    events = route_accepted_records(warehouse, feed, records)
    return (
        join_erased_users(warehouse, events, "left_anti")
        if warehouse.erased_users.manifest.batches
        else events
    )


def join_erased_users(
    warehouse: Warehouse, df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows of users who requested erasure, or all other rows if ``how`` is ``left_anti``."""
    erased_ids = warehouse.erased_users.read().selectExpr("user_id AS erased_id")
    return join_lookup(
        df.selectExpr("*", "lower(user_id) AS erased_id"),
        erased_ids,
        ["erased_id"],
        how,
    ).drop("erased_id")


def possible_repeats(
    table: Table, feed: Feed, events: DataFrame, partition_sizes: pa.Table | None
) -> DataFrame:
    """Return the existing rows that ``events`` may duplicate, prefiltered to reduce the shuffle.

    For a day-partitioned table, only the partitions in ``partition_sizes`` are read. Late-arriving records add a few
    rows to nearly every stored day, so the days with the fewest incoming rows are also Bloom-filtered, up to the
    filter's capacity.
    """
    key = [column for column in feed.key if column != "adv_table"]
    if partition_sizes is None:
        return bloom_prefilter(table.read(), events, key, events.count())

    daily_counts = (
        partition_sizes.group_by("event_day")
        .aggregate([("size", "sum")])
        .sort_by("size_sum")
    )
    cumulative_counts = np.cumsum(daily_counts["size_sum"])
    dense_days = daily_counts.filter(cumulative_counts > FILTER_CAPACITY)[
        "event_day"
    ].to_pylist()
    existing = table.read_partitions(partition_sizes)
    is_dense_day = in_date_list(feed.time_column, dense_days, day="event_day")
    late_events = events.filter(f"NOT ({in_date_list(feed.time_column, dense_days)})")
    late_count = int(
        cumulative_counts[cumulative_counts <= FILTER_CAPACITY].max(initial=0)
    )
    sparse_day_candidates = bloom_prefilter(
        existing.filter(~col("event_day").isin(dense_days)),
        late_events,
        key,
        late_count,
    )
    return sparse_day_candidates.unionByName(existing.filter(is_dense_day))


def _select_new_files(
    files: TextFiles, feed: str, handled: DataFrame
) -> TextFiles | None:
    """Return this load's unprocessed files, or ``None``. For lookups, this includes files that will be skipped."""
    new_files = (
        (files if feed == MATCH else files.loadable_as(feed)).not_in(handled).pinned()
    )
    return None if new_files.index.isEmpty() else new_files


def _parse_and_stage(files: TextFiles, feed: Feed, scratch: Scratch) -> DataFrame:
    return scratch.stage(parse_records(files, feed), "records")


def _store_lookups(warehouse: Warehouse, files: TextFiles) -> None:
    store = warehouse.lookups
    files = files.loadable_as(MATCH)
    store.layouts.append_missing(infer_schemas(files), ["table_name"])
    schemas = store.layouts.read()
    lines = checkpoint(split_lines(files))
    valid_rows = checkpoint(lookup_rows(lines, schemas))
    rejected_lines = lines.join(find_malformed_files(lines, schemas), "file_name")
    write_rejected = partial(
        store.rejected.append_missing, rejected_lines, ["file_name", "line_no"]
    )
    target_tables = [
        store.tables()[name]
        for (name,) in valid_rows.select("table_name").distinct().collect()
    ]
    run_concurrently(
        warehouse.spark,
        [write_rejected, *(partial(table.add, valid_rows) for table in target_tables)],
    )


def _store_events(
    warehouse: Warehouse, feed: Feed, records: DataFrame, order: list[str]
) -> None:
    """Deduplicate and append events. Partition sizes are computed once to prune the read and balance the write."""
    table = warehouse.facts(feed)
    events = select_loadable_events(warehouse, feed, records)
    partition_sizes = (
        table.sizes_of(events) if isinstance(table, DayPartitionedTable) else None
    )
    new_rows = to_fact_schema(
        select_new_rows(
            events,
            possible_repeats(table, feed, events, partition_sizes),
            feed.key,
            order,
        ),
        feed,
    )
    if partition_sizes is None:
        table.append(new_rows)
    else:
        table.append_sized(new_rows, partition_sizes)
