"""Correct loaded data: erase users, replay quarantined records and roll back deliveries.

Each table is updated atomically, and fact tables are updated before the quarantine and the ledger. The jobs are
therefore idempotent: an interrupted job can be rerun, and rerunning a completed job is a no-op.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from adlog.feeds import EVENT_FEEDS, SOURCE_COLUMNS, Feed
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.dedup import deduplicate, build_key_columns, select_new_rows
from adlog.operators.joins import join_lookup, bloom_prefilter
from adlog.operators.records import to_fact_schema, rejected, parse_records
from adlog.plans.loading import (
    select_loadable_events,
    join_erased_users,
    possible_repeats,
    route_accepted_records,
)
from adlog.plans.retention import listing_replaced_files
from adlog.session import run_concurrently
from adlog.sources.text_files import TextFiles
from adlog.storage.events import DayPartitionedTable
from adlog.storage.scratch import checkpoint
from adlog.storage.tables import Table
from adlog.storage.warehouse import Warehouse

RECORD_KEY = ["file_name", "archive_name", "line_no"]


def erase_users(warehouse: Warehouse, requests: DataFrame) -> None:
    """Physically delete all fact rows for each requested ``user_id`` and block those users from future loads.

    Ids are trimmed and matched case-insensitively. Null and blank ids are ignored.
    """
    user_ids = (
        requests.selectExpr("lower(trim(user_id)) AS user_id")
        .filter("user_id <> ''")
        .distinct()
    )

    def erase_from_table(table: Table) -> None:
        rows_to_delete = join_erased_users(warehouse, table.read())
        if not table.manifest.adopted:
            _rewrite_affected_partitions(
                table,
                rows_to_delete,
                lambda df: join_erased_users(warehouse, df, "left_anti"),
            )
        elif not join_erased_users(warehouse, table.ever_held_since(None)).isEmpty():
            table.replace(join_erased_users(warehouse, table.read(), "left_anti"))

    with listing_replaced_files(warehouse):
        warehouse.erased_users.append_missing(user_ids, ["user_id"])
        run_concurrently(
            warehouse.spark,
            [partial(erase_from_table, warehouse.facts(feed)) for feed in EVENT_FEEDS],
        )


def replay_quarantine(
    warehouse: Warehouse, corrections: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Reprocess every quarantined record using its original header and return each record's ``outcome``.

    ``corrections`` (feed, file_name, line_no, line) replace lines, and ``defaults`` (feed, file_name, column_name,
    value) fill required columns missing from a header. In both, the highest ``fix_no`` takes precedence. The outcome
    is rejected, blocked (erased user), duplicate or loaded. Only rejected records remain in quarantine.
    """
    retry_tasks = [
        partial(_retry_quarantined_records, warehouse, feed, corrections, defaults)
        for feed in EVENT_FEEDS
    ]
    with listing_replaced_files(warehouse):
        outcomes, still_rejected = map(
            stack, zip(*run_concurrently(warehouse.spark, retry_tasks))
        )
        if not warehouse.quarantine.read().subtract(still_rejected).isEmpty():
            warehouse.quarantine.replace(still_rejected.hint("rebalance"))
    return outcomes


def roll_back(
    warehouse: Warehouse, files: Mapping[str, TextFiles], names: DataFrame
) -> DataFrame:
    """Roll back the files and archives in ``names`` so that corrected versions can be loaded.

    ``files`` holds the previously loaded raw files for each feed. If another of those files has a removed row's key,
    the first matching record replaces that row. Returns the removed rows with their replacements.
    """
    archive_indexes = [
        feed_files.index.selectExpr("archive_name", "file_name")
        for feed_files in files.values()
        if len(feed_files.key) > 1
    ]
    archives = names.selectExpr("file_name AS archive_name")
    members = (
        index.join(archives, "archive_name", "left_semi") for index in archive_indexes
    )
    names = checkpoint(stack([names, *members]).select("file_name").distinct())

    feeds = [feed for feed in EVENT_FEEDS if feed.name in files]
    with listing_replaced_files(warehouse):
        removed = run_concurrently(
            warehouse.spark,
            [
                partial(_roll_back_feed, warehouse, f, files[f.name], names)
                for f in feeds
            ],
        )
        for table in (warehouse.quarantine, warehouse.ledger):
            rows_to_delete = join_lookup(
                table.read(), names, ["file_name"], "left_semi"
            )
            _rewrite_affected_partitions(
                table,
                rows_to_delete,
                lambda df: join_lookup(df, names, ["file_name"], "left_anti"),
            )
    return stack(removed)


def _rewrite_affected_partitions(
    table: Table, affected_rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the days containing ``affected_rows``, or to the whole table if not partitioned by day."""
    if not isinstance(table, DayPartitionedTable):
        if not affected_rows.isEmpty():
            table.replace(transform(table.read()))
    elif days := [
        day for (day,) in affected_rows.select("event_day").distinct().collect()
    ]:
        table.replace_days(days, transform(table.read_days(days)))


def _record_summary_exprs(feed: Feed) -> list[str]:
    return [
        f"{feed.table_name} AS table_name",
        f"{feed.id_column} AS record_id",
        f"{feed.time_column} AS event_time",
    ]


def _retry_quarantined_records(
    warehouse: Warehouse, feed: Feed, corrections: DataFrame, defaults: DataFrame
) -> tuple[DataFrame, DataFrame]:
    feed_filter = f"feed = '{feed.name}'"
    quarantined = warehouse.quarantine.read().filter(feed_filter)
    corrected_lines = aggregate_by(
        corrections.filter(feed_filter),
        ["file_name", "line_no"],
        "max_by(line, fix_no) AS corrected",
    )
    latest_defaults = aggregate_by(
        defaults.filter(feed_filter),
        ["file_name", "column_name"],
        "max_by(value, fix_no) AS value",
    )
    file_defaults = aggregate_by(
        latest_defaults,
        ["file_name"],
        "map_from_entries(collect_list(struct(column_name, value))) AS defaults",
    )
    file_index = aggregate_by(
        quarantined,
        RECORD_KEY[:2],
        "min(line_no) - 1 AS header_line_no",
        "min(header) AS header",
    )
    lines = quarantined.join(
        corrected_lines, ["file_name", "line_no"], "left"
    ).selectExpr(*RECORD_KEY, "coalesce(corrected, line) AS line")
    records = checkpoint(
        parse_records(
            TextFiles(file_index.join(file_defaults, "file_name", "left"), lines), feed
        )
    )

    table = warehouse.facts(feed)
    accepted = route_accepted_records(warehouse, feed, records)
    loadable = join_erased_users(warehouse, accepted, "left_anti")
    partition_sizes = (
        table.sizes_of(loadable) if isinstance(table, DayPartitionedTable) else None
    )
    new_rows = checkpoint(
        select_new_rows(
            loadable,
            possible_repeats(table, feed, loadable, partition_sizes),
            feed.key,
            RECORD_KEY,
        )
    )
    table.append(to_fact_schema(new_rows, feed))

    rows_by_outcome = {
        "loaded": new_rows,
        "duplicate": loadable.join(
            new_rows.select(RECORD_KEY), RECORD_KEY, "left_anti"
        ),
        "blocked": join_erased_users(warehouse, accepted),
    }
    source_exprs = [f"'{feed.name}' AS feed", "file_name", "line_no"]
    detail_exprs = [
        "string(NULL) AS reason",
        *_record_summary_exprs(feed),
        "string(site_id) AS site_id",
    ]
    outcomes = [
        df.selectExpr(*source_exprs, f"'{outcome}' AS outcome", *detail_exprs)
        for outcome, df in rows_by_outcome.items()
    ]
    still_rejected = rejected(records, feed)
    return (
        stack(
            [
                *outcomes,
                still_rejected.selectExpr(
                    *source_exprs, "'rejected' AS outcome", "reason"
                ),
            ]
        ),
        still_rejected,
    )


def _roll_back_feed(
    warehouse: Warehouse, feed: Feed, files: TextFiles, names: DataFrame
) -> DataFrame:
    table = warehouse.facts(feed)
    source_files = names.selectExpr("file_name AS source_file")
    key, key_exprs = build_key_columns(feed.key)
    removed = checkpoint(
        join_lookup(
            table.read(), source_files, ["source_file"], "left_semi"
        ).selectExpr("*", *key_exprs)
    )

    loaded_index = files.index.join(warehouse.ledger.read(), "file_name", "left_semi")
    remaining_files = (
        TextFiles(loaded_index, files.lines).loadable_as(feed.name).not_in(names)
    )
    candidates = bloom_prefilter(
        select_loadable_events(warehouse, feed, parse_records(remaining_files, feed)),
        removed,
        feed.key,
    )
    deduplicated = deduplicate(
        candidates.selectExpr("*", *key_exprs), key, remaining_files.origin
    )
    replacements = checkpoint(deduplicated.join(removed.select(key), key, "left_semi"))

    def replace_removed_rows(df: DataFrame) -> DataFrame:
        retained = join_lookup(df, source_files, ["source_file"], "left_anti")
        return retained.select(*feed.stored_columns, *SOURCE_COLUMNS).union(
            to_fact_schema(replacements, feed)
        )

    _rewrite_affected_partitions(table, removed, replace_removed_rows)
    replacement_sources = replacements.selectExpr(
        *key, "file_name AS new_file_name", "line_no AS new_line_no"
    )
    source_exprs = [
        f"'{feed.name}' AS feed",
        "source_file AS file_name",
        "source_line AS line_no",
    ]
    return removed.join(replacement_sources, key, "left").selectExpr(
        *source_exprs, *_record_summary_exprs(feed), "new_file_name", "new_line_no"
    )
