"""Reach, frequency and audience overlap reports. All counts are exact."""

from pyspark.sql import DataFrame, SparkSession

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.functions.times import DAY
from adlog.operators.aggregates import aggregate_by
from adlog.operators.sequences import with_lookback_window
from adlog.operators.users import select_known_user_rows, select_user_impressions
from adlog.session import get_parallelism

SITES_PER_BLOCK = 128


@query
def reach_frequency(
    spark: SparkSession, folder: str, top_frequency: int = 10
) -> DataFrame:
    """Count users per campaign by impression frequency. The top bucket includes all higher frequencies."""
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    per_user = aggregate_by(impressions, ["campaign_id", "user_id"], "count(*) AS seen")
    frequency_buckets = aggregate_by(
        per_user,
        ["campaign_id", f"int(least(seen, {top_frequency})) AS frequency"],
        "count(*) AS users",
        "sum(seen) AS impressions",
    )
    cumulative_users_expr = (
        "sum(users) OVER (PARTITION BY campaign_id ORDER BY frequency DESC)"
    )
    return frequency_buckets.selectExpr(
        "*", f"{cumulative_users_expr} AS users_at_least"
    )


@query
def cumulative_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's cumulative reach by day."""
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    user_days = _with_sorted_set(impressions, ["campaign_id", "user_id"], "event_day")
    daily = aggregate_by(
        user_days,
        ["campaign_id", "event_day"],
        "count(*) AS daily_users",
        "count_if(position = 0) AS new_users",
    )
    return daily.selectExpr(
        "*",
        "sum(new_users) OVER (PARTITION BY campaign_id ORDER BY event_day) AS reach",
    )


@query
def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention of user IDs, which limits the usable lookback window of any report."""
    events = select_known_user_rows(Dataset(spark, folder).standard).selectExpr(
        "user_id", "trunc(event_day, 'week') AS week"
    )
    cohorts = aggregate_by(
        _with_sorted_set(events, ["user_id"], "week"),
        ["smallest AS cohort_week", "int(datediff(week, smallest) / 7) AS weeks_later"],
        "count(*) AS active_users",
    )
    return cohorts.selectExpr(
        "*",
        "active_users / max(active_users) OVER (PARTITION BY cohort_week) AS retention",
    )


@query
def site_exclusive_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exclusive reach per site: the users a campaign would lose by dropping that site."""
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    site_reach = aggregate_by(
        _with_sorted_set(impressions, ["campaign_id", "user_id"], "site_id"),
        ["campaign_id", "site_id"],
        "count(*) AS reach",
        "count_if(set_size = 1) AS exclusive_users",
        "count_if(position = 0) AS counted_once",
    )
    return site_reach.selectExpr(
        "* EXCEPT (counted_once)",
        "exclusive_users / sum(counted_once) OVER (PARTITION BY campaign_id) AS lost_share",
    )


@query
def site_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise audience overlap between each advertiser's sites.

    To avoid a user-level self-join, users with the same site set are aggregated into one weighted row. Each sorted
    set is exploded into (site, suffix) rows, where the suffix lists the subsequent sites. Identical rows are
    aggregated again before the suffixes are exploded into site pairs. Large sets are first split into blocks and
    repartitioned to reduce skew from users who appear on many sites.
    """
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    per_user = aggregate_by(
        impressions,
        ["advertiser_id", "user_id"],
        "sort_array(collect_set(site_id)) AS sites",
    )
    site_sets = aggregate_by(per_user, ["advertiser_id", "sites"], "count(*) AS users")
    exploded_sites = site_sets.selectExpr(
        "*", "posexplode(sites) AS (position, site_id)"
    )
    block_starts = site_sets.selectExpr(
        "*", f"explode(sequence(1, size(sites), {SITES_PER_BLOCK})) AS start"
    )
    blocks = block_starts.selectExpr(
        "advertiser_id", "users", "slice(sites, start, size(sites)) AS sites"
    )
    repartitioned = blocks.repartition(get_parallelism(spark), "advertiser_id", "sites")
    suffixes = aggregate_by(
        repartitioned.selectExpr(
            "*",
            f"posexplode(slice(sites, 1, {SITES_PER_BLOCK})) AS (position, site_id)",
        ),
        [
            "advertiser_id",
            "site_id AS site_a",
            "slice(sites, position + 2, size(sites)) AS later",
        ],
        "sum(users) AS users",
    )
    overlaps = aggregate_by(
        suffixes.selectExpr(
            "advertiser_id", "site_a", "users", "explode(later) AS site_b"
        ),
        ["advertiser_id", "site_a", "site_b"],
        "sum(users) AS shared_users",
    )
    audiences = aggregate_by(
        exploded_sites, ["advertiser_id", "site_id"], "sum(users) AS users"
    )
    for side in "ab":
        audience_sizes = audiences.selectExpr(
            "advertiser_id", f"site_id AS site_{side}", f"users AS users_{side}"
        )
        overlaps = overlaps.join(audience_sizes, ["advertiser_id", f"site_{side}"])
    return overlaps.selectExpr(
        "advertiser_id",
        "site_a",
        "site_b",
        "users_a",
        "users_b",
        "shared_users",
        "shared_users / (users_a + users_b - shared_users) AS jaccard",
    )


@query
def frequency_cap_excess(spark: SparkSession, folder: str, cap: int = 3) -> DataFrame:
    """Count impressions that exceed the frequency cap per user and campaign in a rolling 24-hour window."""
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    per_second = aggregate_by(
        impressions,
        ["user_id", "campaign_id", "event_day", "second"],
        "count(*) AS served",
    )
    # Each row has at least one impression, so the previous `cap` rows are enough and no sliding sum is needed.
    lag_exprs = {
        f"earlier_{offset}": f"lag(struct(second, served), {offset})"
        for offset in range(1, cap + 1)
    }
    prior_impressions_expr = " + ".join(
        f"if(second - {name}.second < {DAY}, {name}.served, 0)" for name in lag_exprs
    )
    with_excess = with_lookback_window(
        per_second, ["user_id", "campaign_id"], DAY, **lag_exprs
    ).selectExpr(
        "*",
        f"greatest(served - greatest({cap} - ({prior_impressions_expr}), 0), 0) AS excess",
    )
    return aggregate_by(
        with_excess,
        ["campaign_id", "event_day"],
        "sum(served) AS impressions",
        "sum(excess) AS excess_impressions",
        "count(DISTINCT if(excess > 0, user_id, NULL)) AS users_over_cap",
    )


def _with_sorted_set(df: DataFrame, key: list[str], column: str) -> DataFrame:
    """Return one row per key and distinct ``column`` value, with ``position``, ``smallest`` and ``set_size``.

    The column holds a day, week or site, so set size is bounded by its cardinality rather than by event volume.
    """
    sorted_sets = aggregate_by(df, key, f"sort_array(collect_set({column})) AS members")
    with_stats = sorted_sets.selectExpr(
        "*", "members[0] AS smallest", "size(members) AS set_size"
    )
    return with_stats.selectExpr(
        *key, "smallest", "set_size", f"posexplode(members) AS (position, {column})"
    )
