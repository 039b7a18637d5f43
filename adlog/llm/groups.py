"""Group duplicate pairs into connected components, each identified by its minimum id."""

from pyspark.sql import DataFrame

from adlog.operators.aggregates import aggregate_by
from adlog.operators.components import connected_components
from adlog.operators.joins import join_lookup


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id reachable via the edges ``a, b``, and flag rows with that id as ``kept``.

    Rows with a null id have no component and are always kept.
    """
    labels = connected_components(edges)
    component_ids = join_lookup(
        labels, aggregate_by(labels, ["label"], "min(node) AS smallest"), ["label"]
    )
    return df.join(
        component_ids.selectExpr(f"node AS {id_column}", "smallest"), id_column, "left"
    ).selectExpr(
        *df.columns,
        f"coalesce(smallest, {id_column}) AS component_id",
        f"coalesce(smallest = {id_column}, true) AS kept",
    )
