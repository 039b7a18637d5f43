"""Group near-duplicate embeddings by cosine similarity, using range search on a robust-pruned graph.

1. Identical vectors are deduplicated into one node. Nodes are clustered hierarchically until every shard is small.
   Each node is assigned to a few nearby shards, one of which is its home shard.
2. A graph is built per shard, and each node's adjacency lists are merged across its shards.
3. Every node queries its home shard. If the search reaches nodes or short edges that belong to another shard, the
   query is routed there for the next pass. A link is counted only in its target's home shard to avoid double
   counting, and tasks emit counts and local connected components rather than pairs.
4. Recall is audited by comparing a bounded sample of nodes with all nodes by brute force.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from adlog.llm.arrays import (
    to_list_array,
    from_list_array,
    lookup,
    sizes_to_offsets,
    parent_indices,
    ranges,
    mix64,
)
from adlog.llm.frames import Stages, to_spark_schema, stored
from adlog.llm.groups import with_components
from adlog.llm.vector_graphs import (
    ROWS_PER_STEP,
    Graph,
    build_graph,
    cluster_directions,
    cosines,
    l2_normalize,
)
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.components import find_component_roots
from adlog.session import get_parallelism

SHARD_NODES = 2_048
# An oversized shard is split by clustering about SAMPLE_NODES of its nodes into at most MAX_FAN_OUT child shards.
SAMPLE_NODES = 4_096
MAX_FAN_OUT = 128
AUDIT_NODES = 1_000
MAX_ATTEMPTS = 3

# The search runs in single precision, so it uses a slightly lower threshold and verifies the candidates afterwards.
ROUNDING_TOLERANCE = 1e-4

INT64_LIST = pa.list_(pa.int64())
SPLIT_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("blocks", pa.int64()), ("frame", pa.binary())]
)
ADJACENCY_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("neighbours", INT64_LIST),
        ("exit_shards", INT64_LIST),
        ("exit_nodes", INT64_LIST),
    ]
)
# Each row is a link count (``n_links``), a local component edge (``partner``) or a route (``shard`` and ``entry``).
SEARCH_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "n_links", "partner", "shard", "entry")]
)


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    overlap: int = 3,
    shard_nodes: int = SHARD_NODES,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if the search finds them and their double-precision cosine
    similarity is at least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and only
    that vector is ``kept``. Both micro-averaged recall (``audited_recall``) and macro-averaged recall over nodes with
    true links, which gives large groups far less weight, must reach ``min_recall``. Otherwise the index is rebuilt
    with twice the ``overlap``, and the job fails after ``MAX_ATTEMPTS`` attempts. ``audited_recall`` is null if no
    audited node has a true link.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or has a null or
    non-finite element. A row with a null id has no component and is kept. Rows with the same id are treated as one
    vector, the smallest by label and embedding. Other columns are ignored, and empty input gives empty output.
    """
    if shard_nodes < 8 or overlap < 1:
        raise ValueError("shard_nodes must be at least 8 and overlap at least 1")
    ids = vectors.selectExpr("bigint(vec_id) AS vec_id")
    with Stages(vectors.sparkSession) as stages:
        valid_vectors = stages.stage(_prepare_vectors(vectors), "vectors")
        nodes = aggregate_by(
            valid_vectors,
            ["space", "digest"],
            "min(vec_id) AS node",
            "count(*) AS copies",
            "first(vector) AS vector",
        )
        nodes = stages.stage(nodes, "nodes")
        for attempt in range(MAX_ATTEMPTS):
            graph = stages.stage(
                _build_adjacency(
                    _build_shards(nodes, overlap << attempt, shard_nodes, stages),
                    min_cosine,
                ),
                "graph",
            )
            results = _search(graph, min_cosine, shard_nodes, stages)
            found = aggregate_by(
                results.filter("n_links IS NOT NULL"), ["node"], "sum(n_links) AS found"
            )
            recall, node_recall = _estimate_recall(nodes, found, min_cosine)
            if recall is None or min(recall, node_recall) >= min_recall:
                break
        else:
            raise RuntimeError(
                f"the search found {recall:.0%} of the audited links, {node_recall:.0%} per node; use larger shards"
            )

        link_counts = nodes.join(found, "node").selectExpr(
            "space", "digest", "node", "found + copies - 1 AS n_links"
        )
        members = valid_vectors.drop("vector").join(link_counts, ["space", "digest"])
        links = members.selectExpr("vec_id AS a", "node AS b").union(
            results.select("node", "partner")
        )
        rows = ids.join(members, "vec_id", "left").selectExpr(
            "vec_id", "coalesce(n_links, 0) AS n_links"
        )
        grouped = with_components(rows, "vec_id", links)
        return stored(
            grouped.withColumn("audited_recall", lit(recall).cast("double")), "similar"
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Only vectors with the same ``space`` key are compared."""
    finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)"
    )
    deduplicated = aggregate_by(
        valid, ["bigint(vec_id) AS vec_id"], "min(struct(label, embedding)) AS row"
    )
    space = "xxhash64(row.label, size(row.embedding)) AS space"
    digest = "struct(xxhash64(row), hash(row)) AS digest"
    return deduplicated.selectExpr("vec_id", space, digest, "row.embedding AS vector")


def _points(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return l2_normalize(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )


def _repartition_and_group(df: DataFrame, *key: str):
    """Repartition across all cores and group by ``key``, since the work is CPU-bound even when the data is small."""
    return df.repartition(get_parallelism(df.sparkSession), *key).groupBy(*key)


def _build_shards(
    nodes: DataFrame, overlap: int, shard_nodes: int, stages: Stages
) -> DataFrame:
    """Assign each node its shards and ``home``: ``overlap`` shards after one split, at most twice that after more."""
    columns = ["node", "copies", "vector", "shard", "distance", "rank"]
    members = nodes.selectExpr(
        *columns[:3], "space AS shard", "0D AS distance", "0L AS rank", "space AS home"
    )
    while True:
        sizes = aggregate_by(
            members,
            ["shard"],
            "count(*) AS size",
            f"ceil(count(*) / {SAMPLE_NODES}) AS blocks",
        )
        oversized = stages.stage(sizes.filter(f"size > {shard_nodes}"), "crowded")
        if oversized.isEmpty():
            return members
        to_split = members.join(oversized, "shard").selectExpr(
            "*", "pmod(xxhash64(shard, node), blocks) AS block"
        )
        splits = _repartition_and_group(
            to_split.filter("block = 0"), "shard"
        ).applyInArrow(
            lambda sample: _split_shard(sample, overlap, shard_nodes),
            to_spark_schema(SPLIT_SCHEMA),
        )
        block_splits = stages.stage(splits, "splits").selectExpr(
            "shard", "frame", "explode(sequence(0, blocks - 1)) AS block"
        )
        cogrouped = _repartition_and_group(to_split, "shard", "block").cogroup(
            _repartition_and_group(block_splits, "shard", "block")
        )
        reassigned = cogrouped.applyInArrow(
            lambda block, split: _assign_to_shards(block, split, overlap),
            members.select(columns).schema,
        )

        # Order by rank first, so a node keeps one child of each parent shard before any second choices. By distance
        # alone, all its assignments would fall under one parent, disconnecting it from nodes that chose other parents.
        unchanged = (
            members.join(oversized, "shard", "left_anti")
            .withColumn("rank", lit(0))
            .select(columns)
        )
        window = "OVER (PARTITION BY node ORDER BY rank, distance, shard)"
        ranked = unchanged.union(reassigned).selectExpr(
            "*", f"first(shard) {window} AS home", f"row_number() {window} AS place"
        )
        members = stages.stage(
            ranked.filter(f"place <= {2 * overlap}").drop("place"), "shards"
        )


def _split_shard(sample: pa.Table, overlap: int, shard_nodes: int) -> pa.Table:
    """Compute an oversized shard's ``frame``: its centroid, followed by the offsets to its child shards' centres."""
    shard, size, blocks = (
        sample[name][0].as_py() for name in ("shard", "size", "blocks")
    )
    fan_out = max(min(3 * overlap * size // shard_nodes, MAX_FAN_OUT), 3 * overlap)
    points = _points(sample.sort_by("node"))
    centroid, directions = cluster_directions(points, fan_out)
    radius = ((points - centroid) @ directions.T).max(1).mean()
    return pa.table(
        [[shard], [blocks], [np.vstack([centroid, radius * directions]).tobytes()]],
        schema=SPLIT_SCHEMA,
    )


def _assign_to_shards(block: pa.Table, split: pa.Table, overlap: int) -> pa.Table:
    points = _points(block)
    nodes = block["node"].to_numpy().view(np.uint64)
    frame = np.frombuffer(split["frame"][0].as_py()).reshape(-1, points.shape[1])
    centred = points - frame[0]
    child_offsets = frame[1:]
    shards = mix64(
        split["shard"].to_numpy().view(np.uint64)
        + np.arange(1, len(frame), dtype=np.uint64)
    )
    distances = (
        (centred**2).sum(1)[:, None]
        - 2 * centred @ child_offsets.T
        + (child_offsets**2).sum(1)
    )
    # Break ties with hash-based jitter, so that even vectors differing only in magnitude are spread across shards.
    distances += 1e-12 * mix64(nodes[:, None] ^ shards) / 2.0**64
    nearest = distances.argsort(1)[:, :overlap]
    assigned = block.select(["node", "copies", "vector"]).take(
        np.arange(len(block)).repeat(overlap)
    )
    assigned = assigned.append_column(
        "shard", pa.array(shards[nearest].ravel().view(np.int64))
    )
    assigned = assigned.append_column(
        "distance", pa.array(np.take_along_axis(distances, nearest, 1).ravel())
    )
    return assigned.append_column("rank", pa.array(np.arange(len(assigned)) % overlap))


def _build_adjacency(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add each node's ``neighbours`` from all its shards, and ``exits``: in-range neighbours with another home."""

    def build_shard_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = _points(shard)
        nodes = shard["node"].to_numpy()
        homes = shard["home"].to_numpy()
        source, target = build_graph(points)
        is_exit = (homes[source] != homes[target]) & (
            cosines(points, source, points, target) >= min_cosine - ROUNDING_TOLERANCE
        )
        indices = np.arange(len(nodes) + 1)
        exits = (
            to_list_array(
                ids[target[is_exit]], np.searchsorted(source[is_exit], indices)
            )
            for ids in (homes, nodes)
        )
        return pa.table(
            [
                nodes,
                to_list_array(nodes[target], np.searchsorted(source, indices)),
                *exits,
            ],
            schema=ADJACENCY_SCHEMA,
        )

    adjacency = aggregate_by(
        _repartition_and_group(members, "shard").applyInArrow(
            build_shard_adjacency, to_spark_schema(ADJACENCY_SCHEMA)
        ),
        ["node"],
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours",
        "sort_array(array_distinct(flatten(collect_list(arrays_zip(exit_shards, exit_nodes))))) AS exits",
    )
    return members.drop("distance", "rank").join(adjacency, "node")


def _search(
    graph: DataFrame, min_cosine: float, shard_nodes: int, stages: Stages
) -> DataFrame:
    home_rows = graph.filter("shard = home")
    frontier = visited = home_rows.selectExpr("node", "shard", "node AS entry")
    pass_results = []
    for pass_index in count():
        # Split a shard with many queries across several tasks to limit skew.
        blocks = aggregate_by(
            frontier, ["shard"], f"ceil(count(*) / {shard_nodes // 4}) AS blocks"
        )
        queries = frontier.join(home_rows.select("node", "vector"), "node").join(
            blocks, "shard"
        )
        queries = queries.selectExpr(
            "shard AS visited",
            "pmod(xxhash64(node), blocks) AS turn",
            "node",
            "entry",
            "vector",
        )
        replicas = graph.join(blocks, "shard").selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        cogrouped = _repartition_and_group(replicas, "shard", "block").cogroup(
            _repartition_and_group(stages.stage(queries, "queries"), "visited", "turn")
        )
        results = cogrouped.applyInArrow(
            lambda shard, query_table: _search_shard(shard, query_table, min_cosine),
            to_spark_schema(SEARCH_RESULT_SCHEMA),
        )
        pass_results.append(stages.stage(results, f"search-{pass_index}"))

        routes = aggregate_by(
            pass_results[-1].filter("shard IS NOT NULL"),
            ["node", "shard"],
            "min(entry) AS entry",
        )
        frontier = stages.stage(
            routes.join(visited, ["node", "shard"], "left_anti"), "visits"
        )
        if frontier.isEmpty():
            return stack(pass_results)
        visited = visited.union(frontier)


def _search_shard(
    shard: pa.Table, query_table: pa.Table, min_cosine: float
) -> pa.Table:
    shard = shard.sort_by("node").combine_chunks()
    results = [SEARCH_RESULT_SCHEMA.empty_table()]
    points = _points(shard)
    nodes = shard["node"].to_numpy()
    copies = shard["copies"].to_numpy()
    is_home = shard["home"].to_numpy() == shard["shard"].to_numpy()
    neighbours, offsets = from_list_array(shard["neighbours"].chunk(0))
    targets = lookup(nodes, np.arange(len(nodes)), neighbours, -1)
    graph = Graph(points, parent_indices(offsets)[targets >= 0], targets[targets >= 0])

    for batch in query_table.combine_chunks().to_batches(ROWS_PER_STEP):
        queries = _points(batch)
        query_ids = batch["node"].to_numpy()
        query, point = graph.range_search(
            queries,
            np.searchsorted(nodes, batch["entry"]),
            min_cosine - ROUNDING_TOLERANCE,
        )
        results.append(_route_queries(shard, query_ids, query, point))

        verified = cosines(queries, query, points, point) >= min_cosine
        verified &= is_home[point] & (nodes[point] != query_ids[query])
        query = query[verified]
        point = point[verified]
        all_ids = np.concatenate([query_ids, nodes])
        counts = np.bincount(query, copies[point], len(query_ids)).astype(np.int64)
        roots = all_ids[
            find_component_roots(len(all_ids), query, len(query_ids) + point)
        ]
        results.append(pa.table({"node": query_ids, "n_links": counts}))
        results.append(
            pa.table({"node": all_ids, "partner": roots}).filter(all_ids != roots)
        )
    return pa.concat_tables(results, promote_options="default")


def _route_queries(
    shard: pa.Table, query_ids: np.ndarray, query: np.ndarray, point: np.ndarray
) -> pa.Table:
    """Return one entry node per query for each home or exit shard of the points in its range."""
    exits = shard["exits"].chunk(0)
    homes = shard["home"].to_numpy()
    nodes = shard["node"].to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(exits).to_numpy())
    exit_shards, exit_nodes = (field.to_numpy() for field in exits.flatten().flatten())
    shards, shard_indices = np.unique(
        np.insert(exit_shards, offsets[:-1], homes), return_inverse=True
    )
    entries = np.insert(exit_nodes, offsets[:-1], nodes)
    sources = parent_indices(offsets + np.arange(len(offsets)))

    _, unique_routes = np.unique(
        sources * len(shards) + shard_indices, return_index=True
    )
    counts = np.bincount(sources[unique_routes])
    routes = unique_routes[ranges(sizes_to_offsets(counts)[point], counts[point])]
    route_matrix = np.full((len(query_ids), len(shards)), -1)
    route_matrix[query.repeat(counts[point]), shard_indices[routes]] = routes
    row, column = np.nonzero(route_matrix >= 0)
    return pa.table(
        {
            "node": query_ids[row],
            "shard": shards[column],
            "entry": entries[route_matrix[row, column]],
        }
    )


def _estimate_recall(
    nodes: DataFrame, found: DataFrame, min_cosine: float
) -> tuple[float | None, float | None]:
    """Return the overall and mean per-node recall on a sample. Both are None if the sample has no true links."""
    sample = nodes.orderBy(xxhash64("node")).limit(AUDIT_NODES)
    probes = (
        found.join(broadcast(sample), "node")
        .select("space", "node", "vector", "found")
        .toArrow()
    )
    count_links = partial(
        _count_exact_links,
        probes=nodes.sparkSession.sparkContext.broadcast(probes),
        min_cosine=min_cosine,
    )
    counts = nodes.drop("digest").mapInArrow(
        count_links, "node BIGINT, found BIGINT, links BIGINT"
    )
    totals = aggregate_by(counts, ["node", "found"], "sum(links) AS links")
    return tuple(
        totals.selectExpr("sum(found) / sum(links)", "avg(found / links)").first()
    )


def _count_exact_links(
    batches: Iterator[pa.RecordBatch], probes, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    spaces = probes.value["space"].to_numpy()
    links = np.zeros(len(probes.value), np.int64)
    for batch in batches:
        for space in np.intersect1d(batch["space"], spaces).tolist():
            candidates, queries = (
                rows.filter(pc.equal(rows["space"], space))
                for rows in (batch, probes.value)
            )
            for start in range(0, len(candidates), SHARD_NODES):
                block = candidates.slice(start, SHARD_NODES)
                not_self = (
                    queries["node"].to_numpy()[:, None] != block["node"].to_numpy()
                )
                in_range = (
                    _points(queries) @ _points(block).T >= min_cosine
                ) & not_self
                links[spaces == space] += in_range @ block["copies"].to_numpy()
    yield from probes.value.select(["node", "found"]).append_column(
        "links", [links]
    ).filter(links > 0).to_batches()
