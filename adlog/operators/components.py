"""Connected components via iterative graph contraction."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from adlog.operators.aggregates import aggregate_by
from adlog.storage.scratch import Scratch, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the edge columns ``a`` and ``b``.

    Each iteration ranks the nodes randomly, finds local components within bounded chunks of edges, and merges each
    node into the minimum-rank node it is connected to in any chunk. This shrinks any graph by a constant factor on
    average, so even a long path takes a logarithmic number of iterations (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Edges of high-degree nodes are distributed like any others.
    """
    with Scratch(edges.sparkSession) as scratch:
        merge_history = []
        edges = scratch.stage(edges.filter("a <> b"), "edges")
        while (num_chunks := math.ceil(edges.count() / edges_per_chunk)) > 1:
            merges = scratch.stage(
                _compute_merge_labels(
                    edges.coalesce(num_chunks), len(merge_history), edges_per_chunk
                ),
                "merges",
            )
            merge_history.append(merges)
            contracted = _relabel(_relabel(edges, "a", merges), "b", merges).filter(
                "a <> b"
            )
            edges = scratch.stage(
                contracted.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct(),
                "edges",
            )

        labels = checkpoint(
            _compute_merge_labels(
                edges.coalesce(1), len(merge_history), edges_per_chunk
            )
        )
        for merges in reversed(merge_history):
            labels = checkpoint(_relabel(merges, "label", labels))
        return labels


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``num_nodes - 1`` and edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if any. Relies on AQE to handle skew from high-degree nodes."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
    other_cols = [name for name in df.columns if name != column]
    return df.join(lookup, column, "left").selectExpr(
        *other_cols, f"coalesce(new_label, {column}) AS {column}"
    )


def _compute_merge_labels(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_chunk, _rechunk_batches(batches, edges_per_chunk))

    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = ranked_edges.mapInArrow(
        label_chunks, f"node {node_type}, rank BIGINT, label {node_type}"
    )
    return aggregate_by(
        local_labels, ["node"], "min(struct(rank, label)).label AS label"
    )


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            num_rows += len(buffer[-1])
            if num_rows >= chunk_size:
                yield pa.concat_batches(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _label_chunk(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the minimum-rank node it is connected to within the chunk."""
    endpoints = pc.dictionary_encode(pa.concat_arrays([edges["a"], edges["b"]]))
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    roots = rank_order[
        find_component_roots(len(ranks), *np.split(np.argsort(rank_order)[codes], 2))
    ]
    return pa.record_batch(
        {
            "node": endpoints.dictionary.take(rank_order),
            "rank": ranks[roots],
            "label": endpoints.dictionary.take(roots),
        }
    )
