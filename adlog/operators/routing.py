"""Route events to their advertiser tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from adlog.functions.names import advertiser_table_of
from adlog.functions.numbers import parse_strict_integer
from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup

# Events of unknown advertisers go to the table for FALLBACK_ID, or to FALLBACK_TABLE if that id is also unknown.
FALLBACK_ID = 0
FALLBACK_TABLE = "Std_Unknown"


def filter_valid_advertisers(advertisers: DataFrame) -> DataFrame:
    """Parse ``advertiser_id`` and keep the lookup rows that have an integer id and a name."""
    parsed = advertisers.withColumn(
        "advertiser_id", expr(parse_strict_integer("advertiser_id"))
    )
    return parsed.filter("advertiser_id IS NOT NULL AND advertiser_name IS NOT NULL")


def get_current_advertisers(advertisers: DataFrame, order: str = "row_no") -> DataFrame:
    """Return the latest name for each advertiser id and the table name derived from it."""
    latest_name = f"max_by(advertiser_name, {order})"
    return aggregate_by(
        filter_valid_advertisers(advertisers),
        ["advertiser_id"],
        f"{latest_name} AS advertiser_name",
        f"{advertiser_table_of(latest_name)} AS adv_table",
    )


def route_events(
    events: DataFrame, advertisers: DataFrame, id_column: str = "sent_advertiser_id"
) -> DataFrame:
    """Add the target ``adv_table`` and a ``listed`` flag for whether the event's advertiser is in ``advertisers``."""
    fallback = (
        advertisers.filter(f"advertiser_id = {FALLBACK_ID}")
        .agg(F.max("adv_table"))
        .scalar()
    )
    routes = advertisers.selectExpr(
        "advertiser_id AS route_id", "adv_table AS listed_table"
    )
    joined = join_lookup(
        events.selectExpr("*", f"bigint({id_column}) AS route_id"),
        routes,
        ["route_id"],
        "left",
    )
    return joined.withColumns(
        {
            "adv_table": coalesce("listed_table", fallback, lit(FALLBACK_TABLE)),
            "listed": expr("listed_table IS NOT NULL"),
        }
    ).drop("route_id", "listed_table")
