"""File-level audits: delivery status, corrupt archives, header drift and missing deliveries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.defaults import KEEP_DAYS, RUN_DATE
from adlog.feeds import EVENT_FEEDS, Feed
from adlog.functions.names import (
    FEED_KEYWORDS,
    base_name,
    feed_of,
    count_feed_keywords,
    file_date,
    is_archive,
    is_loadable,
)
from adlog.functions.text import literal_list, split_fields
from adlog.functions.times import date_literal
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup
from adlog.sources.archives import classify_archives, new_deliveries, verify_archives


@query
def archive_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each new delivery by feed, and find the corrupt archives that must be fetched again."""
    data = Dataset(spark, folder)
    files = new_deliveries(data.table("deliveries"), data.ledger)
    excluded_files = (
        classify_archives(files)
        .filter("status IS NOT NULL")
        .selectExpr("file_name", "feed", "status")
    )
    return stack([verify_archives(files).drop("error"), excluded_files])


@query
def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every landed file with its base name, feed, date and next processing step."""
    data = Dataset(spark, folder)
    files = data.table("disk_listing").selectExpr(
        "path", f"{base_name('path')} AS file_name"
    )
    manifest = join_lookup(files, data.ledger, ["file_name"], "left").selectExpr(
        "path",
        "file_name",
        f"if({count_feed_keywords('file_name')} > 1, 'ambiguous', {feed_of('file_name')}) AS feed",
        f"{file_date('file_name')} AS file_date",
        "ts IS NOT NULL AS handled",
    )
    loadable_condition = " OR ".join(
        f"(feed = '{feed}' AND {is_loadable('file_name', feed)})"
        for feed in FEED_KEYWORDS
    )
    return manifest.selectExpr(
        "*",
        f"""CASE WHEN handled OR feed IS NULL OR feed = 'ambiguous' THEN 'none'
                 WHEN {is_archive("file_name")} THEN 'unpack'
                 WHEN {loadable_condition} THEN 'load'
                 ELSE 'none' END AS next_step""",
    )


@query
def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's distinct headers with their missing and extra columns."""
    data = Dataset(spark, folder)

    def summarise_headers(feed: Feed) -> DataFrame:
        required_columns = (
            f"array({literal_list(field.header for field in feed.fields)})"
        )
        return aggregate_by(
            data.files(feed.name).index,
            [f"'{feed.name}' AS feed", "header"],
            "count(*) AS files",
            "sum(records) AS records",
            "min(file_name) AS first_file",
            f"sort_array(array_except({required_columns}, {split_fields('header')})) AS missing_columns",
            f"sort_array(array_except({split_fields('header')}, {required_columns})) AS extra_columns",
        )

    return stack(map(summarise_headers, EVENT_FEEDS))


@query
def delivery_gaps(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Find date ranges in the retention period for which a feed has no processed files."""
    before_start = date_literal(run_date - timedelta(days=keep_days + 1))
    after_end = date_literal(run_date)
    ledger = Dataset(spark, folder).ledger
    covered_days = ledger.selectExpr(
        f"{feed_of('file_name')} AS feed", f"{file_date('file_name')} AS day"
    ).filter(f"feed IS NOT NULL AND day BETWEEN {before_start} AND {after_end}")
    # Add sentinel days just outside the period so leading and trailing gaps need no special handling.
    feeds = spark.sql(f"SELECT explode(array({literal_list(FEED_KEYWORDS)})) AS feed")
    sentinel_days = feeds.selectExpr(
        "feed", f"explode(array({before_start}, {after_end})) AS day"
    )
    days = covered_days.union(sentinel_days).distinct()
    return (
        days.selectExpr(
            "*", "lead(day) OVER (PARTITION BY feed ORDER BY day) AS next_day"
        )
        .selectExpr(
            "feed",
            "day + 1 AS gap_start",
            "next_day - 1 AS gap_end",
            "datediff(next_day, day) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )
