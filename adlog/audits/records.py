"""Audits of raw event records: what a load would keep, drop or silently change."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.feeds import CONVERSION, EVENT_FEEDS, STANDARD, Feed, Field, Text
from adlog.functions.names import file_date
from adlog.functions.numbers import Number, coercion_outcome
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.dedup import build_key_columns
from adlog.operators.joins import join_lookup
from adlog.operators.records import (
    filter_accepted,
    extract_raw_fields,
    validate_records,
)
from adlog.session import run_concurrently
from adlog.storage.scratch import checkpoint


@query
def feed_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each Standard file into raw string fields using its own header, without cleaning or validation."""
    records = extract_raw_fields(Dataset(spark, folder).files(STANDARD.name), STANDARD)
    return records.selectExpr("file_name", "line_no", "field_count", *STANDARD.columns)


@query
def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count pending Standard records by source file and advertiser table, including duplicates."""
    events = Dataset(spark, folder).pending_records(STANDARD)
    return aggregate_by(
        events,
        ["file_name", "adv_table"],
        "count(*) AS records",
        "count_if(NOT listed) AS unknown_records",
    )


@query
def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the next load's record counts per file: quarantined, already stored, duplicate or loaded."""
    data = Dataset(spark, folder)
    return stack(
        run_concurrently(
            spark, [partial(_reconcile, data, feed) for feed in EVENT_FEEDS]
        )
    )


@query
def conversion_resend_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find re-sent conversions whose corrected revenue or quantity the next load would discard."""
    data = Dataset(spark, folder)
    records = data.pending_records(CONVERSION)
    incoming = checkpoint(
        records.selectExpr(
            "lower(conversion_id) AS key", "file_name", "line_no", "revenue", "quantity"
        )
    )
    # Existing rows take precedence over incoming records; ties between existing rows go to the smallest id.
    existing = data.conversions.selectExpr(
        "lower(conversion_id) AS key",
        "conversion_id AS place",
        "false AS is_sent",
        "revenue",
        "quantity",
    )
    versions = stack(
        [existing, incoming.selectExpr("*", "file_name AS place", "true AS is_sent")]
    )
    conflicts = aggregate_by(
        versions,
        ["key"],
        "min(struct(is_sent, place, line_no, revenue, quantity)) AS kept",
        "NOT min(struct(revenue, quantity)) <=> max(struct(revenue, quantity)) AS differs",
    ).filter("differs")
    return (
        join_lookup(incoming, conflicts, ["key"])
        .filter("NOT (revenue <=> kept.revenue AND quantity <=> kept.quantity)")
        .selectExpr(
            "file_name",
            "line_no",
            "key AS conversion_id",
            "if(kept.is_sent, 'load', 'store') AS kept_in",
            "kept.revenue AS kept_revenue",
            "revenue AS sent_revenue",
            "kept.quantity AS kept_quantity",
            "quantity AS sent_quantity",
        )
    )


@query
def text_truncation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count truncated values per text column, and compare distinct counts before and after truncation."""
    data = Dataset(spark, folder)
    text_values = field_values(
        data,
        Text,
        value=lambda field: field.name,
        width=lambda field: str(field.kind.width),
    )
    group_keys = ["feed", "column_name"]
    value_counts = aggregate_by(
        text_values,
        [
            *group_keys,
            "substring(value, 1, width) AS stored",
            "substring(value, width + 1) AS lost",
        ],
        "count(*) AS times",
    )
    return aggregate_by(
        value_counts,
        group_keys,
        "bigint(max(length(stored) + length(lost))) AS max_length",
        "sum(if(lost = '', 0, times)) AS cut_values",
        "count(*) AS distinct_before",
        "count(DISTINCT stored) AS distinct_after",
    )


@query
def number_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often loading coerces unparseable, fractional or out-of-range numbers."""
    data = Dataset(spark, folder)
    outcomes = field_values(
        data, Number, outcome=lambda field: coercion_outcome(field.name, field.kind)
    )
    return aggregate_by(outcomes, outcomes.columns, "count(*) AS value_count")


@query
def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the delay in days from event to delivery, to estimate when a day's data is complete."""
    data = Dataset(spark, folder)
    records = stack(
        _valid_records(data, feed).selectExpr("feed", "file_name", "event_time")
        for feed in EVENT_FEEDS
    )
    file_day_counts = aggregate_by(
        records,
        ["feed", "file_name", "to_date(event_time) AS day"],
        "count(*) AS records",
    )
    delays = aggregate_by(
        file_day_counts,
        ["feed", f"datediff({file_date('file_name')}, day) AS days_late"],
        "sum(records) AS records",
    )
    return delays.filter("days_late IS NOT NULL").selectExpr(
        "*",
        "sum(records) OVER (PARTITION BY feed ORDER BY days_late) / sum(records) OVER (PARTITION BY feed)"
        " AS cumulative_share",
    )


def field_values(
    data: Dataset, field_type: type, **expr_builders: Callable[[Field], str]
) -> DataFrame:
    """Unpivot valid records' ``field_type`` fields into ``feed``, ``column_name`` and one column per builder."""

    def build_field_struct(field: Field) -> str:
        struct_fields = ", ".join(
            f"{build_expr(field)} AS {alias}"
            for alias, build_expr in expr_builders.items()
        )
        return f"struct('{field.header}' AS column_name, {struct_fields})"

    records = (
        _valid_records(data, feed).selectExpr(
            "feed",
            f"array({', '.join(map(build_field_struct, feed.fields_of(field_type)))}) AS fields",
        )
        for feed in EVENT_FEEDS
    )
    return stack(records).selectExpr("feed", "inline_outer(fields)")


def _valid_records(data: Dataset, feed: Feed) -> DataFrame:
    """Return the valid records from all of a feed's files, cleaned but not yet cast to their target types."""
    return filter_accepted(validate_records(data.files(feed.name), feed)).selectExpr(
        "*", f"'{feed.name}' AS feed"
    )


def _reconcile(data: Dataset, feed: Feed) -> DataFrame:
    """Reconcile one feed's record counts, pre-aggregating by key and file to limit skew from hot keys."""
    files = data.pending_files(feed.name).pinned()
    key_columns, key_projections = build_key_columns(feed.key)
    events = checkpoint(
        data.pending_records(feed, files).select("file_name", *feed.key_inputs)
    )
    key_counts = aggregate_by(
        events, [*key_projections, "file_name"], "count(*) AS copies"
    )
    existing_keys = data.possible_repeats(feed, events).selectExpr(*key_projections)
    new_key_counts = key_counts.join(
        existing_keys, key_columns, "left_anti"
    ).selectExpr(
        "file_name",
        "copies AS unstored",
        f"file_name = min(file_name) OVER (PARTITION BY {', '.join(key_columns)}) AS wins",
    )
    file_counts = aggregate_by(
        stack(
            [
                files.index.selectExpr("file_name", "records"),
                key_counts.selectExpr("file_name", "copies"),
                new_key_counts,
            ]
        ),
        ["file_name"],
        "sum(records) AS records",
        "coalesce(sum(copies), 0) AS valid",
        "coalesce(sum(unstored), 0) AS unstored",
        "count_if(wins) AS loaded",
    )
    return file_counts.selectExpr(
        f"'{feed.name}' AS feed",
        "file_name",
        "records",
        "records - valid AS quarantined",
        "valid - unstored AS already_stored",
        "unstored - loaded AS repeated",
        "loaded",
    )
