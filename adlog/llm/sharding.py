"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using only DataFrame operations.

Each shard has many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash.
Shards accept rows up to their capacity. Overflow rows are reassigned in another pass to the next shard with spare
capacity. Each pass fills at least one shard and processes only the overflow from the previous pass.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from adlog.llm.frames import Stages, other_columns, stored
from adlog.operators.aggregates import stack, aggregate_by

RING_BITS = 62
CELL_BITS = 12
MAX_RING_POINTS = 1 << 20

# Row numbers are computed within slices of each shard so that no task has to sort an entire shard.
ROWS_PER_SLICE = 100_000
MIN_SLICES = 1 << 10
MAX_SLICES = 1 << 20


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the contiguous zero-based row number within the shard.

    No shard holds more than ``1 + slack`` times the mean row count, rounded up. With no slack, row counts differ by
    at most one. Adding shards or rows reassigns few rows beyond the new shards' share, and more slack reduces this
    further. The result does not depend on the order or partitioning of the input.

    Null keys are hashed like any other value. Rows with the same key share a ring position and overflow as usual,
    and duplicate rows get different slots. Existing ``shard`` and ``slot`` columns are replaced and all others are
    preserved, regardless of type. Empty input produces empty output.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs from 1 to {MAX_RING_POINTS} points, and slack must not be negative"
        )
    position = shiftrightunsigned(xxhash64(key), 64 - RING_BITS).alias("position")
    keyed = df.select(
        struct(*other_columns(df, ["shard", "slot"])).alias("row"), position
    )
    with Stages(df.sparkSession) as stages:
        unassigned = stages.stage(
            keyed.selectExpr("*", "xxhash64(position, string(row)) AS turn"), "keys"
        )
        return _place_rows(unassigned, num_shards, virtual_nodes, slack).select(
            "row.*", "shard", "slot"
        )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, with file name order matching slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _place_rows(
    unassigned: DataFrame, num_shards: int, virtual_nodes: int, slack: float
) -> DataFrame:
    num_remaining = unassigned.count()
    capacities = _shard_capacities(num_remaining, num_shards, slack)
    loads = [0] * num_shards
    assigned_dfs = []
    while num_remaining or not assigned_dfs:
        available_shards = [
            shard for shard in range(num_shards) if loads[shard] < capacities[shard]
        ]
        candidates = _lookup_shards(
            unassigned,
            _build_ring_arcs(unassigned.sparkSession, available_shards, virtual_nodes),
        )
        with_slots = stored(
            _assign_slots(candidates, loads, capacities, num_remaining), "queue"
        )
        for shard, num_accepted in (
            with_slots.filter("taken").groupBy("shard").count().collect()
        ):
            loads[shard] += num_accepted
            num_remaining -= num_accepted
        assigned_dfs.append(with_slots.filter("taken"))
        unassigned = with_slots.filter("NOT taken").select(unassigned.columns)
    return stack(assigned_dfs)


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _build_ring_arcs(
    spark: SparkSession, shard_ids: list[int], virtual_nodes: int
) -> DataFrame:
    """Build each shard's hash ranges ``(after, point]``, with one row for every ring cell a range overlaps."""
    shard_col = explode(lit(shard_ids).cast("array<int>")).alias("shard")
    nodes = spark.range(virtual_nodes, numPartitions=1).select("id", shard_col)
    points = nodes.selectExpr(
        "shard", f"shiftrightunsigned(xxhash64(shard, id), {64 - RING_BITS}) AS point"
    )
    wrap_around = points.selectExpr(
        "min_by(shard, point) AS shard", f"{(1 << RING_BITS) - 1} AS point"
    )
    arcs = points.union(wrap_around).selectExpr(
        "*", "lag(point, 1, -1) OVER (ORDER BY point, shard) AS after"
    )
    cell_expr = (
        f"explode(sequence({_ring_cell('after')}, {_ring_cell('point')})) AS cell"
    )
    return arcs.selectExpr("*", cell_expr)


def _lookup_shards(df: DataFrame, arcs: DataFrame) -> DataFrame:
    join_condition = expr(
        f"{_ring_cell('position')} = cell AND position > after AND position <= point"
    )
    return df.join(broadcast(arcs), join_condition).select(*df.columns, "shard")


def _ring_cell(position: str) -> str:
    return f"shiftright({position}, {RING_BITS - CELL_BITS})"


def _assign_slots(
    candidates: DataFrame, loads: list[int], capacities: list[int], num_rows: int
) -> DataFrame:
    """Assign slots starting from each shard's current load, and flag rows within its capacity as ``taken``."""
    num_slices = math.ceil(
        min(max(num_rows // ROWS_PER_SLICE, MIN_SLICES), MAX_SLICES) / len(loads)
    )
    sliced = candidates.selectExpr("*", f"pmod(turn, {num_slices}) AS slice")
    sizes = aggregate_by(sliced, ["shard", "slice"], "count(*) AS size")
    offsets = sizes.selectExpr(
        "shard",
        "slice",
        "sum(size) OVER (PARTITION BY shard ORDER BY slice) - size AS ahead",
    )
    row_index = expr(
        "ahead + row_number() OVER (PARTITION BY shard, slice ORDER BY turn, position) - 1"
    )
    slot = lit(loads)[col("shard")] + row_index
    with_slots = sliced.join(broadcast(offsets), ["shard", "slice"]).select(
        *candidates.columns, slot.alias("slot")
    )
    return with_slots.withColumn("taken", col("slot") < lit(capacities)[col("shard")])
