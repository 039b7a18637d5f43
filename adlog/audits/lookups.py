"""Audits of lookup files and the Advertisers lookup."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.feeds import MATCH
from adlog.functions.names import advertiser_table_of, is_loadable, lookup_table_of
from adlog.operators.aggregates import aggregate_by
from adlog.operators.lookups import (
    INTEGER_PREFIX,
    TEXT_WIDTH,
    infer_schemas,
    find_malformed_files,
    split_lines,
)
from adlog.operators.routing import filter_valid_advertisers

# Maps each foreign key column of the Standard feed to its lookup table.
LOOKUP_OF_COLUMN = {
    "advertiser_id": "Advertisers",
    "campaign_id": "Campaigns",
    "site_id": "Sites",
    "placement_id": "Placements",
    "entity_id": "Ads",
}


@query
def match_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each lookup table's schema from the header of its first file."""
    schemas = infer_schemas(Dataset(spark, folder).pending_files(MATCH))
    return schemas.selectExpr(
        "*", "posexplode(column_names) AS (position, column_name)"
    ).selectExpr(
        "table_name",
        "position + 1 AS column_no",
        "column_name",
        f"if(startswith(column_name, '{INTEGER_PREFIX}'), 'INT', 'VARCHAR({TEXT_WIDTH})') AS column_type",
        "source_file",
    )


@query
def match_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each lookup file's load status and, if rejected, its first malformed line."""
    data = Dataset(spark, folder)
    files = data.files(MATCH).pinned()
    pending_files = files.loadable_as(MATCH).not_in(data.ledger)
    malformed_files = find_malformed_files(
        split_lines(pending_files), infer_schemas(pending_files)
    )
    status = f"""CASE WHEN ts IS NOT NULL THEN 'handled'
                      WHEN NOT {is_loadable("file_name", MATCH)} THEN 'skipped'
                      WHEN first_bad_line IS NOT NULL THEN 'rejected'
                      ELSE 'loaded' END"""
    return (
        files.index.join(data.ledger, "file_name", "left")
        .join(malformed_files, "file_name", "left")
        .selectExpr(
            "file_name",
            f"{status} AS status",
            f"if({status} IN ('loaded', 'rejected'), {lookup_table_of('file_name')}, NULL) AS table_name",
            "records",
            "first_bad_line",
        )
    )


@query
def advertiser_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current name and target event table for each advertiser id."""
    return Dataset(spark, folder).dictionary()


@query
def advertiser_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of advertiser names from the append-only Advertisers lookup."""
    window_clause = "OVER (PARTITION BY advertiser_id ORDER BY row_no)"
    return (
        filter_valid_advertisers(Dataset(spark, folder).advertisers())
        .selectExpr("*", f"lag(advertiser_name) {window_clause} AS previous_name")
        .filter("NOT advertiser_name <=> previous_name")
        .selectExpr(
            "advertiser_id",
            f"bigint(row_number() {window_clause}) AS version_no",
            "advertiser_name",
            f"{advertiser_table_of('advertiser_name')} AS adv_table",
            "row_no AS from_row",
            f"lead(row_no) {window_clause} AS to_row",
        )
    )


@query
def lookup_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find advertiser, campaign, site, placement and ad ids referenced by events but missing from their lookups."""
    data = Dataset(spark, folder)
    stack_args = ", ".join(
        f"'{lookup}', {column}" for column, lookup in LOOKUP_OF_COLUMN.items()
    )
    referenced_ids = aggregate_by(
        data.standard.selectExpr(
            "event_date",
            f"stack({len(LOOKUP_OF_COLUMN)}, {stack_args}) AS (table_name, missing_id)",
        ),
        ["table_name", "missing_id"],
        "count(*) AS events",
        "min(event_date) AS first_seen",
        "max(event_date) AS last_seen",
        "string(missing_id) AS id",
    )
    advertiser_ids = data.dictionary().selectExpr(
        "'Advertisers' AS table_name", "string(advertiser_id) AS id"
    )
    other_lookup_ids = (
        data.lookup_rows()
        .filter("table_name <> 'Advertisers'")
        .selectExpr("table_name", "cells[0] AS id")
    )
    return referenced_ids.join(
        advertiser_ids.union(other_lookup_ids), ["table_name", "id"], "left_anti"
    ).drop("id")
