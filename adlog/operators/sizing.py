"""DataFrame size estimation and size-based repartitioning."""

from pyspark.sql import DataFrame

SPLIT_BYTES = 128 << 20
NEGLIGIBLE_BYTES = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For Parquet, this is the compressed size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialized as JSON. Requires a full scan."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def rebalance_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan that has less than one full split per core, before expensive per-row work.

    A small scan can assign a large file to one task while the other cores sit idle, and it is cheap to shuffle.
    Larger scans are already balanced across many splits and are returned unchanged, as are scans of negligible size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if NEGLIGIBLE_BYTES < estimate_size_bytes(df) < num_cores * SPLIT_BYTES:
        return df.repartition(num_cores, *key)
    return df
