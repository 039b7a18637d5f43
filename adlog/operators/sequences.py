"""Skew-resistant window operations over each key's events in time order.

A window partitioned by user sends all of a user's rows to a single task, and in ad logs one shared browser id
can account for a third of the table. These operators split a skewed key's history into time slices and carry
only the required state between them. All expect the event time in a column named ``second``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from adlog.functions.times import MINUTE, period_number
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup
from adlog.session import get_parallelism
from adlog.storage.scratch import checkpoint

SLICE_SECONDS = 15 * MINUTE
SLICE_TO_LOOKBACK_RATIO = 6

# A key's slice is oversized above CROWDED_ROWS rows. A key is skewed above HEAVY_FACTOR times that many.
CROWDED_ROWS = 10_000
HEAVY_FACTOR = 5


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min`` or ``max`` of a SQL expression over the rows strictly before or after the current row."""

    function: str
    value: str
    direction: str

    def over(self, value: str, key: Sequence[str], order: Sequence[str]) -> str:
        ordering = ", ".join(f"{column} {self.direction}" for column in order)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER (PARTITION BY {', '.join(key)} ORDER BY {ordering} {frame})"

    def combine(self, within_slice: str, across_slices: str) -> str:
        if self.function == "sum":
            return f"coalesce({within_slice}, 0) + coalesce({across_slices}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({within_slice}, {across_slices})"


def before(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over a key's preceding rows. If there are none, sum is 0 and min and max are null."""
    return RunningAggregate(function, value, "ASC")


def after(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over a key's following rows. If there are none, sum is 0 and min and max are null."""
    return RunningAggregate(function, value, "DESC")


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    ties: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's full history, ordered by ``second`` and then by ``ties``.

    Non-skewed keys use a single window. Skewed keys are split into time slices, which are pre-aggregated before the
    shuffle. A window over these partial aggregates covers the other slices and is combined with a window within
    the slice. ``df`` is scanned once in full and once more for its keys. Key columns must not be null.
    """
    order = ["second", *ties]
    non_skewed, skewed = split_skewed_keys(df, key)
    if skewed is None:
        return df.selectExpr(
            "*",
            *(
                f"{agg.combine(agg.over(agg.value, key, order), 'NULL')} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    slice_key = [*key, "slice", "part"]
    sliced = _with_time_slices(skewed, key, order)
    partial_aggs = aggregate_by(
        sliced,
        slice_key,
        *(f"{agg.function}({agg.value}) AS {name}" for name, agg in aggregates.items()),
    )
    cross_slice_aggs = partial_aggs.selectExpr(
        *slice_key,
        *(
            f"{agg.over(name, key, ['slice', 'part'])} AS far_{name}"
            for name, agg in aggregates.items()
        ),
    )
    combined = stack(
        [
            sliced.join(cross_slice_aggs, slice_key),
            non_skewed.selectExpr("*", "0L AS slice", "0L AS part"),
        ]
    )
    return combined.selectExpr(
        *df.columns,
        *(
            f"{agg.combine(agg.over(agg.value, slice_key, order), f'far_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def split_skewed_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed keys and of skewed keys (``None`` if none). Detection reads only key columns."""
    hash_expr = f"xxhash64({', '.join(key)}) AS key_hash"
    key_counts = aggregate_by(df, [hash_expr], "count(*) AS key_rows")
    skewed_keys = checkpoint(
        key_counts.filter(f"key_rows > {HEAVY_FACTOR * CROWDED_ROWS}")
    )
    if skewed_keys.isEmpty():
        return df, None
    flagged = checkpoint(
        join_lookup(df.selectExpr("*", hash_expr), skewed_keys, ["key_hash"], "left")
    )
    non_skewed, skewed = (
        flagged.filter(condition).select(df.columns)
        for condition in ("key_rows IS NULL", "key_rows > 0")
    )
    return non_skewed, checkpoint(skewed)


def with_lookback_window(
    seconds: DataFrame, key: Sequence[str], lookback: int, **functions: str
) -> DataFrame:
    """Add window ``functions`` whose window covers at least the last ``lookback`` seconds of each key's rows.

    ``seconds`` has one row per key and second, which bounds the slice size. The window may include older rows, so
    the caller must compare timestamps. Rows at the end of a slice are replicated into the next, so only one shuffle
    is needed.
    """
    slice_seconds = SLICE_TO_LOOKBACK_RATIO * lookback
    source_slice = period_number("second", slice_seconds)
    last_slice = period_number(f"second + {lookback}", slice_seconds)
    replicated = seconds.selectExpr(
        "*", f"explode(sequence({source_slice}, {last_slice})) AS slice"
    )
    window = f"PARTITION BY {', '.join(key)}, slice ORDER BY second"
    windowed = replicated.selectExpr(
        "*",
        *(
            f"{function} OVER ({window}) AS {name}"
            for name, function in functions.items()
        ),
    )
    return windowed.filter(f"slice = {source_slice}").drop("slice")


def with_run_start(periods: DataFrame, key: Sequence[str], max_gap: int) -> DataFrame:
    """Sessionize by adding ``run_start``, the first second of each run of events at most ``max_gap`` seconds apart.

    ``periods`` has one row per key and period of ``max_gap`` seconds, with its ``first_second`` and
    ``last_second``. A run cannot break within a period, so the row count per key is bounded by the time range
    rather than the event volume.
    """
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY first_second)"
    is_same_run = f"first_second - lag(last_second) {window} <= {max_gap}"
    flagged = periods.selectExpr(
        "*", f"if({is_same_run}, NULL, first_second) AS new_run"
    )
    return flagged.selectExpr(*periods.columns, f"max(new_run) {window} AS run_start")


def _with_time_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``slice`` and ``part``, a pair that is non-decreasing over a key's history and has a bounded row count.

    A slice is a time interval. Oversized slices, e.g. from many duplicates with one timestamp, are split into parts.
    """
    slice_key = [*key, "slice"]
    sliced = df.selectExpr(
        "*", f"{period_number('second', SLICE_SECONDS)} AS slice", "0L AS part"
    )
    oversized_slices = checkpoint(
        aggregate_by(sliced, slice_key, "count(*) AS size").filter(
            f"size > {CROWDED_ROWS}"
        )
    )
    if oversized_slices.isEmpty():
        return sliced

    # Row ids and range boundaries would change if recomputed after a failure, so checkpoint both.
    rows_to_split = join_lookup(sliced, oversized_slices, slice_key, "left_semi")
    with_row_ids = checkpoint(
        rows_to_split.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )
    sort_key = [*key, *order, "row_id"]
    partitioned = with_row_ids.repartitionByRange(
        4 * get_parallelism(df.sparkSession), *sort_key
    ).sortWithinPartitions(*sort_key)
    parts = partitioned.selectExpr(
        *df.columns,
        "slice",
        f"monotonically_increasing_id() DIV {CROWDED_ROWS or 1} AS part",
    )
    return join_lookup(sliced, oversized_slices, slice_key, "left_anti").unionByName(
        checkpoint(parts)
    )
