"""Maintenance of advertiser tables and incremental refresh of summary tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from adlog.feeds import EVENT_FEEDS, FEED_NAMES, SOURCE_COLUMNS, STANDARD
from adlog.functions.names import feed_of, is_archive, is_wanted_delivery
from adlog.functions.text import literal_list, split_fields
from adlog.functions.times import in_date_range
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.dedup import deduplicate, build_key_columns
from adlog.operators.joins import bloom_prefilter
from adlog.operators.records import to_fact_schema, parse_records
from adlog.operators.routing import route_events
from adlog.plans.loading import select_loadable_events, quarantine
from adlog.plans.retention import listing_replaced_files
from adlog.session import run_concurrently
from adlog.sources.archives import unpack_archives
from adlog.sources.landing import list_entries
from adlog.sources.text_files import TextFiles, read_folder
from adlog.storage.events import TARGET_FILE_BYTES, DayRange
from adlog.storage.folders import Folder
from adlog.storage.scratch import Scratch, checkpoint
from adlog.storage.tables import KeyedTable, Table
from adlog.storage.warehouse import Warehouse


def reload_days(
    warehouse: Warehouse, files: TextFiles, first_day: date, last_day: date
) -> None:
    """Rebuild the partitions from ``first_day`` to ``last_day`` in all advertiser tables from the raw files.

    Late-arriving records can appear in files of any date, so all given files are read regardless of the ledger.
    Invalid records are quarantined.
    """
    files = files.loadable_as(STANDARD.name)
    with Scratch(warehouse.spark) as scratch:
        invalid_or_in_range = (
            f"reason IS NOT NULL OR {in_date_range('event_date', first_day, last_day)}"
        )
        records = scratch.stage(
            parse_records(files, STANDARD).filter(invalid_or_in_range), "records"
        )
        quarantine(warehouse, {STANDARD: records})
        events = select_loadable_events(warehouse, STANDARD, records)
        facts = to_fact_schema(
            deduplicate(events, STANDARD.key, files.origin), STANDARD
        )
        warehouse.standard.replace_days(
            DayRange(first_day, last_day), facts, warehouse.standard.sizes_of(events)
        )


def reload_folder(
    warehouse: Warehouse, folder: str, first_day: date, last_day: date
) -> None:
    """Reload a date range from a landing folder or a folder of unpacked files. Raise if no Standard file is valid."""
    with Scratch(warehouse.spark) as scratch, listing_replaced_files(warehouse):
        files = read_raw_files(warehouse, scratch, folder, STANDARD.name).pinned()
        required_columns = (
            f"array({literal_list(field.header for field in STANDARD.fields)})"
        )
        if files.index.filter(
            f"size(array_except({required_columns}, {split_fields('header')})) = 0"
        ).isEmpty():
            raise FileNotFoundError(
                f"{folder} holds no Standard file with all required columns"
            )
        reload_days(warehouse, files, first_day, last_day)


def read_raw_files(
    warehouse: Warehouse, scratch: Scratch, folder: str, feed: str
) -> TextFiles:
    """Read all of a feed's files, processed or not, from a landing folder (archives and subfolder) or a plain folder.

    Raises ``ValueError`` if a previously loaded archive is now corrupt, because its rows could not be rebuilt.
    """
    root = Folder(scratch.spark, folder)
    entries = list_entries(scratch.spark, folder)
    archives = entries.filter(
        f"NOT is_folder AND {is_archive('file_name')} AND {is_wanted_delivery('file_name')}"
    )
    if archives.isEmpty() and not any(map(root.has_folder, FEED_NAMES)):
        return read_folder(scratch, folder).loadable_as(feed)
    unpacked = unpack_archives(
        archives.filter(f"{feed_of('file_name')} = '{feed}'"), scratch
    )
    if corrupt_archive := unpacked.corrupt.join(
        warehouse.ledger.read(), "file_name"
    ).first():
        raise ValueError(
            f"{corrupt_archive.file_name} was loaded but can no longer be read: {corrupt_archive.error}"
        )
    subfolder_files = (
        [read_folder(scratch, root / feed)] if root.has_folder(feed) else []
    )
    files = TextFiles.combined([*subfolder_files, unpacked.files(feed)])
    return TextFiles(
        deduplicate(files.index, ["file_name"], ["archive_name"]), files.lines
    ).loadable_as(feed)


def compact_days(
    warehouse: Warehouse,
    first_day: date = date.min,
    last_day: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the ledger and any day partitions fragmented into small files by late-arriving records."""
    with listing_replaced_files(warehouse):
        for table in (warehouse.standard, warehouse.rich):
            table.compact(
                target_bytes=target_bytes, within=DayRange(first_day, last_day)
            )
        warehouse.ledger.compact()


def migrate(warehouse: Warehouse) -> None:
    """Copy the live rows of adopted fact tables into the warehouse's layout, and list the old paths for deletion."""
    with listing_replaced_files(warehouse):
        run_concurrently(
            warehouse.spark,
            [warehouse.facts(feed).end_adoption for feed in EVENT_FEEDS],
        )


def merge_advertiser_tables(warehouse: Warehouse) -> DataFrame:
    """Move events stored under a former name, or in the fallback table, to their advertiser's current table.

    Events whose key already exists in the target table are dropped as duplicates. Only the source tables are
    rewritten. Returns the misrouted events with their ``old_table``, ``new_table`` and ``outcome``.
    """
    events = warehouse.standard.read().withColumnRenamed("adv_table", "old_table")
    key, key_projections = build_key_columns(STANDARD.key)
    routed = route_events(events, warehouse.dictionary(), "advertiser_id").selectExpr(
        "*", *key_projections
    )
    misrouted = checkpoint(routed.filter("old_table <> adv_table"))
    first_day, last_day, source_advertisers, target_tables = misrouted.selectExpr(
        "min(event_day)",
        "max(event_day)",
        "collect_set(advertiser)",
        "collect_set(adv_table)",
    ).first()

    correctly_routed = routed.filter("old_table = adv_table")
    duplicate_candidates = bloom_prefilter(
        correctly_routed.filter(warehouse.standard.in_tables(target_tables)),
        misrouted,
        key,
    )
    existing_keys = aggregate_by(duplicate_candidates, key, "count(*) AS taken")
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY old_table, event_id)"
    outcome_expr = (
        f"if(taken IS NULL AND {rank_expr} = 1, 'moved', 'dropped') AS outcome"
    )
    outcomes = checkpoint(
        misrouted.join(existing_keys, key, "left").selectExpr("*", outcome_expr)
    )

    if source_advertisers:
        rewrite_range = DayRange(first_day, last_day, frozenset(source_advertisers))
        retained = correctly_routed.filter(rewrite_range.condition).select(
            *STANDARD.stored_columns, *SOURCE_COLUMNS
        )
        moved = outcomes.filter("outcome = 'moved'").select(
            *STANDARD.stored_columns, *SOURCE_COLUMNS
        )
        warehouse.standard.replace_days(rewrite_range, retained.union(moved))
    return outcomes.selectExpr(
        "old_table", "event_id", "event_date", "adv_table AS new_table", "outcome"
    )


def refresh_daily_counts(warehouse: Warehouse) -> None:
    """Refresh the event counts per advertiser table, day and event type."""
    counts = warehouse.daily_counts
    refresh_totals(
        counts,
        warehouse.standard,
        lambda df: aggregate_by(df, counts.key, "count(*) AS events"),
    )


def refresh_totals(
    summary: KeyedTable, source: Table, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh a table of additive aggregates from the unprocessed rows of ``source``.

    The new totals and the processed source version are committed atomically, so no row is counted twice. Days
    that were dropped or replaced since the last refresh are recomputed.
    """
    processed_version = summary.manifest.follows
    source_version = source.version
    if processed_version == source_version:
        return
    increments = aggregate_fn(source.added_since(processed_version or 0))
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in increments.columns
        if name not in summary.key
    ]
    is_stale = (
        "true"
        if processed_version is None
        else source.rewritten_since(processed_version)
    )
    if is_stale:
        parts = [
            summary.read().unionByName(increments).filter(f"NOT ({is_stale})"),
            aggregate_fn(source.read().filter(is_stale)),
        ]
        summary.replace(
            aggregate_by(stack(parts), summary.key, *sum_exprs), follows=source_version
        )
    else:
        affected_totals = summary.read().join(increments, summary.key, "left_semi")
        summary.upsert(
            aggregate_by(stack([affected_totals, increments]), summary.key, *sum_exprs),
            follows=source_version,
        )
