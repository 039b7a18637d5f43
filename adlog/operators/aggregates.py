"""Helpers for aggregating with SQL expressions and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_by(df: DataFrame, key: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` using SQL expression strings, in the style of ``selectExpr``."""
    return df.groupBy(*map(expr, key)).agg(*map(expr, agg_exprs))


def stack(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
