"""Individual load steps, each run in isolation over a whole snapshot.

Use these to inspect each step's output when debugging a missing, misrouted or incorrect row.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlog.audits.records import field_values
from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.feeds import (
    CONVERSION,
    EVENT_FEEDS,
    FEED_NAMES,
    MATCH,
    RICH,
    STANDARD,
    Feed,
    Field,
    Text,
)
from adlog.functions import numbers
from adlog.functions.names import (
    advertiser_table_of,
    base_name,
    file_date,
    is_wanted_delivery,
    lookup_table_of,
    parent_folder,
)
from adlog.functions.text import clean_referrer, truncate_to_width, without_apostrophes
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.dedup import deduplicate, select_new_rows
from adlog.operators.lookups import infer_schemas, find_malformed_files, split_lines
from adlog.operators.records import (
    filter_accepted,
    extract_raw_fields,
    validate_records,
    parse_records,
)
from adlog.operators.routing import route_events
from adlog.session import run_concurrently
from adlog.sources.archives import classify_archives, verify_archives
from adlog.sources.text_files import unhandled
from adlog.storage.scratch import checkpoint

RECORD_KEY = ("file_name", "line_no")


@query
def delivery_filter(spark: SparkSession, folder: str) -> DataFrame:
    """List delivered files, excluding completion markers, server notes and trial exports."""
    return (
        Dataset(spark, folder)
        .table("deliveries")
        .filter(is_wanted_delivery("file_name"))
        .drop("content")
    )


@query
def feed_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivery by file name, returning its feed or the reason it cannot be extracted."""
    classified = classify_archives(Dataset(spark, folder).table("deliveries"))
    return classified.selectExpr(
        "file_name", "feed", "coalesce(status, 'archive') AS kind"
    )


@query
def ledger_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """List the delivered and extracted files that are not recorded in the ledger."""
    data = Dataset(spark, folder)
    tables = ["deliveries", *(f"{feed.lower()}_lines" for feed in FEED_NAMES)]
    files = stack(
        data.table(name).selectExpr("file_name", f"'{name}' AS found_in")
        for name in tables
    )
    return unhandled(files.distinct(), data.ledger)


@query
def corrupt_archive_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivered archive in full, processed or not, and list the corrupt ones with their errors."""
    verification_results = verify_archives(Dataset(spark, folder).table("deliveries"))
    return verification_results.filter("status = 'corrupt'").selectExpr(
        "file_name", "feed", "error"
    )


@query
def path_basename(spark: SparkSession, folder: str) -> DataFrame:
    """Split each landed path into its parent folder and the base name used as the ledger key."""
    listing = Dataset(spark, folder).table("disk_listing")
    return listing.selectExpr(
        "path",
        f"{parent_folder('path')} AS folder",
        f"{base_name('path')} AS file_name",
    )


@query
def file_date_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the date used for retention from each landed path; a file without one never expires."""
    return (
        Dataset(spark, folder)
        .table("disk_listing")
        .selectExpr("path", f"{file_date('path')} AS file_date")
    )


@query
def match_file_select(spark: SparkSession, folder: str) -> DataFrame:
    """List the lookup files that the loader accepts by name, with their record counts."""
    return (
        Dataset(spark, folder)
        .files(MATCH)
        .loadable_as(MATCH)
        .index.selectExpr("file_name", "records")
    )


@query
def match_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the target table from each lookup file's name."""
    file_names = (
        Dataset(spark, folder).table("match_lines").select("file_name").distinct()
    )
    return file_names.selectExpr(
        "file_name", f"{lookup_table_of('file_name')} AS table_name"
    )


@query
def match_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Show the raw and cleaned text of lookup lines that are changed by cleaning."""
    lines = split_lines(Dataset(spark, folder).files(MATCH))
    return lines.selectExpr(
        *RECORD_KEY, "line", "array_join(cells, ',') AS cleaned"
    ).filter("cleaned <> line")


@query
def match_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Split the records of pending lookup files into fields, before casting or validation."""
    lines = split_lines(Dataset(spark, folder).pending_files(MATCH))
    return lines.filter("NOT is_header").selectExpr(*RECORD_KEY, "cells")


@query
def match_file_reject(spark: SparkSession, folder: str) -> DataFrame:
    """List pending lookup files rejected for a field count mismatch, with the first malformed line."""
    files = Dataset(spark, folder).pending_files(MATCH)
    return find_malformed_files(split_lines(files), infer_schemas(files))


@query
def advertiser_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Map every current or historical advertiser name to its table. Different names can share a table."""
    advertiser_names = (
        Dataset(spark, folder)
        .advertisers()
        .select("advertiser_name")
        .dropna()
        .distinct()
    )
    return advertiser_names.selectExpr(
        "*", f"{advertiser_table_of('advertiser_name')} AS adv_table"
    )


@query
def apostrophe_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Show the raw and cleaned values of Standard fields that have apostrophes stripped."""
    records = extract_raw_fields(Dataset(spark, folder).files(STANDARD.name), STANDARD)
    fields = records.unpivot(list(RECORD_KEY), STANDARD.columns, "column_name", "sent")
    return fields.selectExpr("*", f"{without_apostrophes('sent')} AS cleaned").filter(
        "cleaned <> sent"
    )


@query
def referrer_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Show each Standard and Conversion record's referrer before and after removing the query string."""
    data = Dataset(spark, folder)
    raw_referrers = stack(
        extract_raw_fields(data.files(feed.name), feed).selectExpr(
            f"'{feed.name}' AS feed", *RECORD_KEY, "referrer AS sent"
        )
        for feed in (STANDARD, CONVERSION)
    )
    return raw_referrers.selectExpr("*", f"{clean_referrer('sent')} AS cleaned")


@query
def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Show each record's raw timestamp and its parsed value, which is null if parsing fails."""
    data = Dataset(spark, folder)
    return stack(
        validate_records(data.files(feed.name), feed).selectExpr(
            f"'{feed.name}' AS feed",
            *RECORD_KEY,
            f"{feed.time_column} AS sent",
            "event_time",
        )
        for feed in EVENT_FEEDS
    )


@query
def lenient_number(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct raw strings in the numeric columns of valid records, with their parsed values."""
    return _conversions(
        Dataset(spark, folder),
        numbers.Number,
        lambda field: f"CAST({numbers.parse_lenient_number(field.name, field.kind)} AS DECIMAL(19,4))",
    )


@query
def width_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct strings in valid records that exceed their column width, with their truncated values."""
    text_values = _conversions(
        Dataset(spark, folder),
        Text,
        lambda field: truncate_to_width(field.name, field.kind.width),
    )
    return text_values.filter("stored <> sent")


@query
def standard_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid Standard records cast to their target types, before routing and deduplication."""
    return _typed_records(Dataset(spark, folder), STANDARD).drop("sent_advertiser_id")


@query
def conversion_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid Conversion records cast to their target types, before deduplication."""
    return _typed_records(Dataset(spark, folder), CONVERSION)


@query
def rich_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid Rich records cast to their target types, before deduplication."""
    return _typed_records(Dataset(spark, folder), RICH)


@query
def row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and quarantined records by file and reason, with the first line number of each group."""
    data = Dataset(spark, folder)
    validation_results = stack(
        validate_records(data.files(feed.name), feed).selectExpr(
            f"'{feed.name}' AS feed", *RECORD_KEY, "reason"
        )
        for feed in EVENT_FEEDS
    )
    return aggregate_by(
        validation_results,
        ["feed", "file_name", "coalesce(reason, 'passed') AS verdict"],
        "count(*) AS records",
        "min(line_no) AS first_line",
    )


@query
def advertiser_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid Standard record's advertiser table, and whether its advertiser is in the lookup."""
    data = Dataset(spark, folder)
    return route_events(_typed_records(data, STANDARD), data.dictionary()).selectExpr(
        *RECORD_KEY, "advertiser_id", "adv_table", "listed"
    )


@query
def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the first pending record for each deduplication key, without checking stored rows."""
    data = Dataset(spark, folder)
    return stack(
        deduplicate(_pending_records(data, feed), feed.key, RECORD_KEY).selectExpr(
            "feed", *RECORD_KEY
        )
        for feed in EVENT_FEEDS
    )


@query
def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the pending records that the next load would insert."""
    data = Dataset(spark, folder)

    def find_records_to_insert(feed: Feed) -> DataFrame:
        events = checkpoint(
            _pending_records(data, feed).select("feed", *RECORD_KEY, *feed.key_inputs)
        )
        return select_new_rows(
            events, data.possible_repeats(feed, events), feed.key, RECORD_KEY
        ).select("feed", *RECORD_KEY)

    return stack(
        run_concurrently(
            spark, [partial(find_records_to_insert, feed) for feed in EVENT_FEEDS]
        )
    )


def _typed_records(data: Dataset, feed: Feed) -> DataFrame:
    return filter_accepted(parse_records(data.files(feed.name), feed))


def _pending_records(data: Dataset, feed: Feed) -> DataFrame:
    return data.pending_records(feed).selectExpr("*", f"'{feed.name}' AS feed")


def _conversions(
    data: Dataset, field_type: type, convert: Callable[[Field], str]
) -> DataFrame:
    """Count records by raw (``sent``) and converted (``stored``) value for each column of ``field_type``."""
    values = field_values(
        data, field_type, sent=lambda field: field.name, stored=convert
    )
    return aggregate_by(values, values.columns, "count(*) AS records")
