"""Deduplication for tables without enforced primary keys: keep the first row per key and never update stored keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key. ``key`` and ``order`` are SQL expressions.

    Spark also applies the rank limit before the shuffle, so each task shuffles one row per key regardless of the
    number of duplicates.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS key_rank")
        .filter("key_rank = 1")
        .drop("key_rank")
    )


def build_key_columns(key: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return column aliases for the key expressions, and the projections that define them."""
    aliases = [f"key_{index}" for index in range(len(key))]
    return aliases, [f"{expr} AS {alias}" for expr, alias in zip(key, aliases)]


def select_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``df`` and drop keys already in ``existing_df``. Both steps share one shuffle of ``df``.

    The existing keys grow with the table, so they are shuffled and never broadcast.
    """
    key_cols, projections = build_key_columns(key)
    deduplicated = deduplicate(df.selectExpr("*", *projections), key_cols, order)
    return deduplicated.join(
        existing_df.selectExpr(*projections).hint("merge"), key_cols, "left_anti"
    ).drop(*key_cols)
