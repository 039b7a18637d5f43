"""Approximate reports using mergeable, bounded-size sketches, so raw events are read once and never shuffled."""

import math

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.events import IS_IMPRESSION
from adlog.operators.aggregates import aggregate_by
from adlog.operators.users import select_user_impressions
from adlog.session import get_parallelism
from adlog.storage.scratch import checkpoint, create_result_folder
from adlog.storage.tables import Table

# Log2 of the sketch sizes. Standard errors: about 0.8% for reach and 0.3% of the union for overlaps.
REACH_PRECISION = 14
OVERLAP_PRECISION = 17

# A frequent-items sketch of this size has a count error below 0.015% of the total row count.
TRACKED_REFERRERS = 20_000
REFERRER_SHARDS = 256
# Midway between the shares that must be reported (0.1%) and those that must not (0.05%).
HEAVY_HITTER_MIN_SHARE = 0.00075


def get_reach_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the daily reach sketch table. Rows for the same day are mergeable, so late events can be appended."""
    return Table(
        spark,
        path,
        "advertiser_id INT, campaign_id INT, event_day DATE, impressions BIGINT, users BINARY",
    )


def build_daily_reach_sketches(standard: DataFrame, *key: str) -> DataFrame:
    """Count known-user impressions and build a HyperLogLog sketch of their ``users`` per key and day."""
    return aggregate_by(
        select_user_impressions(standard),
        [*key, "event_day"],
        "count(*) AS impressions",
        f"hll_sketch_agg(user_id, {REACH_PRECISION}) AS users",
    )


@query
def approx_reach_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily reach sketches and roll them up to estimate reach per advertiser and month."""
    sketch_table = get_reach_sketch_table(
        spark, output or create_result_folder(spark, "reach")
    )
    sketch_table.replace(
        build_daily_reach_sketches(
            Dataset(spark, folder).standard, "advertiser_id", "campaign_id"
        )
    )
    periods = sketch_table.read().selectExpr(
        "*", "explode(array(substring(string(event_day), 1, 7), 'all')) AS period"
    )
    return aggregate_by(
        periods,
        ["advertiser_id", "period"],
        "sum(impressions) AS impressions",
        "hll_sketch_estimate(hll_union_agg(users)) AS reach",
    )


@query
def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's rolling 7-day and 30-day reach for every day."""
    window_template = (
        "PARTITION BY campaign_id ORDER BY unix_date(event_day) RANGE {} PRECEDING"
    )
    return build_daily_reach_sketches(
        Dataset(spark, folder).standard, "campaign_id"
    ).selectExpr(
        "* EXCEPT (users)",
        *(
            f"hll_sketch_estimate(hll_union_agg(users) OVER ({window_template.format(days - 1)})) AS reach_{days}d"
            for days in (7, 30)
        ),
    )


@query
def approx_advertiser_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the audience overlap for each pair of advertisers.

    Each audience is aggregated into one theta sketch. Advertisers are hashed into blocks and each block pair forms
    a join key, so a sketch is shuffled once per block instead of once per other advertiser.
    """
    audiences = checkpoint(
        aggregate_by(
            select_user_impressions(Dataset(spark, folder).standard),
            ["advertiser_id"],
            f"theta_sketch_agg(user_id, {OVERLAP_PRECISION}) AS users",
        )
    )
    num_blocks = math.isqrt(get_parallelism(spark)) + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return audiences.selectExpr(
            f"advertiser_id AS advertiser_{side}",
            f"users AS users_{side}",
            f"pmod(hash(advertiser_id), {num_blocks}) AS block_{side}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_side}",
        ).repartition(get_parallelism(spark), "block_a", "block_b")

    advertiser_pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), ["block_a", "block_b"]
    )
    estimates = advertiser_pairs.filter("advertiser_a < advertiser_b").selectExpr(
        "advertiser_a",
        "advertiser_b",
        f"theta_sketch_estimate(theta_union(users_a, users_b, {OVERLAP_PRECISION})) AS combined_users",
        "theta_sketch_estimate(theta_intersection(users_a, users_b)) AS shared_users",
    )
    return estimates.selectExpr(
        "* EXCEPT (shared_users)", "least(shared_users, combined_users) AS shared_users"
    )


@query
def approx_top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter referrers (at least 0.1% of impressions) in a long-tailed distribution."""
    shards = aggregate_by(
        Dataset(spark, folder).standard.filter(f"{IS_IMPRESSION} AND referrer <> ''"),
        [f"spark_partition_id() % {REFERRER_SHARDS} AS shard"],
        f"approx_top_k_accumulate(referrer, {TRACKED_REFERRERS}) AS sketch",
        "count(*) AS total",
    )
    # Group by a constant so that empty input returns no rows. A global aggregate would fail on the missing sketch.
    combine_expr = f"approx_top_k_combine(sketch, {TRACKED_REFERRERS}) AS sketch"
    top_referrers = aggregate_by(
        shards, ["'all' AS scope"], combine_expr, "sum(total) AS total"
    ).selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {int(2 / HEAVY_HITTER_MIN_SHARE)})) AS (referrer, impressions)",
    )
    return top_referrers.filter(
        f"impressions >= {HEAVY_HITTER_MIN_SHARE} * total"
    ).drop("total")
