"""Segments of users who see ads on similar sites."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from adlog.catalog import query
from adlog.dataset import Dataset
from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup
from adlog.operators.users import select_user_impressions
from adlog.storage.scratch import checkpoint
from adlog.storage.tables import create_empty_df

SEED = 1


@query
def audience_segments(spark: SparkSession, folder: str, segments: int = 6) -> DataFrame:
    """Cluster users with k-means on their share of impressions per site.

    ``squared_distance`` is measured to the exact centroid of the user's segment.
    """
    impressions = select_user_impressions(Dataset(spark, folder).standard)
    site_counts = checkpoint(
        aggregate_by(impressions, ["user_id", "site_id"], "count(*) AS seen")
    )
    if site_counts.isEmpty():
        return create_empty_df(
            spark,
            "user_id STRING, impressions BIGINT, segment INT, squared_distance DOUBLE",
        )
    site_indexer = StringIndexer(
        inputCol="site_id", outputCol="axis", stringOrderType="alphabetAsc"
    ).fit(site_counts)
    profiles = aggregate_by(
        site_indexer.transform(site_counts),
        ["user_id"],
        "sum(seen) AS impressions",
        "sort_array(collect_list(struct(int(axis) AS axis, seen))) AS visits",
    ).selectExpr(
        "user_id",
        "impressions",
        "visits.axis AS axes",
        "transform(visits.seen, n -> n / impressions) AS shares",
    )
    clustered = _cluster_profiles(profiles, len(site_indexer.labelsArray[0]), segments)

    site_shares = clustered.selectExpr(
        "user_id",
        "impressions",
        "segment",
        "inline(arrays_zip(axes, shares)) AS (axis, share)",
    )
    # Each user's shares sum to 1, so a segment's shares sum to its user count.
    centroids = (
        aggregate_by(site_shares, ["segment", "axis"], "sum(share) AS total")
        .selectExpr(
            "segment", "axis", "total / sum(total) OVER (PARTITION BY segment) AS mean"
        )
        .selectExpr(
            "*", "sum(mean * mean) OVER (PARTITION BY segment) AS squared_length"
        )
    )
    return aggregate_by(
        join_lookup(site_shares, centroids, ["segment", "axis"]),
        ["user_id", "impressions", "segment"],
        "greatest(sum(share * (share - 2 * mean)) + max(squared_length), 0) AS squared_distance",
    )


def _cluster_profiles(
    profiles: DataFrame, num_features: int, segments: int
) -> DataFrame:
    # Spark SQL has no sparse vector constructor, but parsing the vector from JSON keeps the work in the JVM.
    sparse_expr = f"named_struct('type', 0, 'size', {num_features}, 'indices', axes, 'values', shares)"
    vector_schema = StructType().add("vector", VectorUDT())
    vector = from_json(
        expr(f"to_json(named_struct('vector', {sparse_expr}))"), vector_schema
    )["vector"]
    features_df = checkpoint(profiles.withColumn("features", vector))
    model = KMeans(
        k=segments, seed=SEED, maxIter=40, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
