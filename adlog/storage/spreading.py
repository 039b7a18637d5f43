"""Balance writes to a partitioned table across tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup
from adlog.session import get_parallelism

# Creating a file takes about as long as writing this many rows.
FILE_COST = 5_000
MAX_TASK_COST = 5_000_000


def count_partition_rows(df: DataFrame, partition_cols: Sequence[str]) -> pa.Table:
    """Count rows per partition as ``size``. Safe to collect: Spark's writer already tracks every partition folder."""
    return aggregate_by(df, partition_cols, "count(*) AS size").toArrow()


def repartition_by_day(df: DataFrame, sizes: pa.Table | None = None) -> DataFrame:
    """Repartition ``df`` to balance write cost across tasks, for output partitioned by ``event_day`` or a finer key.

    Loads are skewed: a few huge partitions, plus many tiny ones from late-arriving records. Hash partitioning would
    send a huge partition to a single task, and range partitioning by row count would send all the tiny ones to one
    task. Instead, partitions are sorted and their cumulative cost is split into equal ranges.

    ``sizes`` must list every partition with its approximate row count (``size``); if omitted, ``df`` is scanned twice.
    An optional ``files`` column caps the number of tasks that write each partition.
    """
    sizes = count_partition_rows(df, ["event_day"]) if sizes is None else sizes
    if not len(sizes):
        return df
    partition_cols = [
        name for name in sizes.column_names if name not in ("size", "files")
    ]
    sizes = sizes.sort_by([(name, "ascending") for name in partition_cols])
    row_counts = sizes["size"].to_numpy()
    num_buckets = (
        sizes["files"].to_numpy() if "files" in sizes.column_names else row_counts
    )
    cumulative_costs = np.cumsum(row_counts + FILE_COST)
    task_cost = int(
        np.clip(
            cumulative_costs[-1] // get_parallelism(df.sparkSession) + 1,
            2 * FILE_COST,
            MAX_TASK_COST,
        )
    )

    bucket_cols = {
        "start": cumulative_costs - row_counts - FILE_COST,
        "shares": num_buckets,
        "share_size": row_counts // num_buckets,
    }
    buckets_df = df.sparkSession.createDataFrame(
        pa.table({name: sizes[name] for name in partition_cols} | bucket_cols)
    )
    task_expr = (
        f"int((start + pmod(xxhash64(*), shares) * share_size) DIV {task_cost}) AS task"
    )
    assigned_df = join_lookup(df, buckets_df, partition_cols, "left").selectExpr(
        f"* EXCEPT ({', '.join(bucket_cols)})", task_expr
    )
    return assigned_df.repartitionById(
        int(cumulative_costs[-1]) // task_cost + 1, "task"
    ).drop("task")
