"""Near-duplicate document detection using SetSketch LSH, with exact verification on the full shingle sets.

1. Documents with identical shingle sets are deduplicated into a single candidate.
2. Candidates are bucketed by LSH band. The most central member of each bucket is its pivot, and all buckets with the
   same pivot form a neighbourhood. Any two candidates that share a band therefore share a neighbourhood.
3. Each neighbourhood is processed in bounded blocks that all include the pivot. Pairs not yet connected are filtered
   by a maximum-likelihood similarity estimate, then verified. Tasks emit one edge per member rather than all pairs.
4. In a multi-block neighbourhood, members not connected to the pivot may have matches in other blocks. Those with
   enough non-unique shingles are compared with the rest of the neighbourhood, block by block.

The cost of a near-duplicate group is therefore linear in its size, and buckets are never truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adlog.llm.arrays import (
    to_list_array,
    iter_chunks,
    sizes_to_offsets,
    run_offsets,
    mix64,
)
from adlog.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    VERSION,
    Stages,
    join_texts,
    to_spark_schema,
    stored,
    with_arrow_columns,
)
from adlog.llm.groups import with_components
from adlog.llm.set_sketch import (
    Sets,
    band_keys,
    band_width,
    estimate_similarity,
    similarity_cutoff,
    shingle_sets,
    compute_sketches,
)
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup
from adlog.session import get_parallelism

# Target number of shingles per block. Each member adds a fixed overhead, which also bounds the member count.
BLOCK_SHINGLES = 1 << 18
MEMBER_WEIGHT = "n_shingles + 512"

SHINGLE_SET_KEY = ["n_shingles", "digest_a", "digest_b"]
SKETCH_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in SHINGLE_SET_KEY), ("bands", pa.list_(pa.int64()))]
)
SHINGLES_SCHEMA = pa.schema([("shingles", pa.list_(pa.int64()))])

# A tile compares the members of block ``own`` with those of block ``other``. The two may be the same block.
TILE_KEY = ["pivot", "own", "other"]
MEMBER_COLUMNS = ["pivot", *DOCUMENT_KEY, "n_shingles"]
LINKED_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*MEMBER_COLUMNS, "partner")),
        ("settled", pa.bool_()),
        ("bytes", pa.binary()),
    ]
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. There are no false positives, and the false negative rate at the threshold is below 1 in 100,000.

    A text that is null or has no words has an empty set and matches nothing. Long texts are not truncated. A row with
    a null ``doc_id`` matches nothing, has no component and is kept. Rows sharing an id are treated as one document
    with the union of their matches. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1 and min_percent from 1 to 100"
        )
    matcher = _Matcher(shingle_words, min_percent)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VERSION} AS version", f"{TEXT_BYTES} AS bytes"
    )
    with Stages(documents.sparkSession) as stages:
        sketches = stages.stage(
            with_arrow_columns(texts, ["bytes"], matcher.sketches, SKETCH_SCHEMA).drop(
                "bytes"
            ),
            "sketches",
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = aggregate_by(
            valid_sketches,
            SHINGLE_SET_KEY,
            "min(struct(doc_id, version, bands)) AS first",
        )
        candidates = stages.stage(
            representatives.select(*SHINGLE_SET_KEY, "first.*"), "candidates"
        )
        exact_matches = valid_sketches.join(
            candidates.selectExpr(*SHINGLE_SET_KEY, "doc_id AS partner"),
            SHINGLE_SET_KEY,
        )

        members = stages.stage(_assign_pivots(candidates, stages), "neighbourhoods")
        blocks = stages.stage(_assign_blocks(members, block_shingles), "blocks")
        block_matches = stages.stage(
            _link_members(matcher, join_texts(texts, blocks)), "linked"
        )
        match_dfs = [exact_matches, block_matches]

        multi_block_members = block_matches.filter("bytes IS NOT NULL").drop("partner")
        if not multi_block_members.filter("NOT settled").isEmpty():
            cross_block_candidates = stages.stage(
                _prune_candidates(matcher, multi_block_members), "viable"
            )
            match_dfs.append(
                _link_members(
                    matcher, _assign_tiles(cross_block_candidates, block_shingles)
                )
            )

        edges = stack(df.selectExpr("doc_id AS a", "partner AS b") for df in match_dfs)
        return stored(
            with_components(sketches.select("doc_id", "n_shingles"), "doc_id", edges),
            "near-duplicates",
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, preserving all input columns."""
    duplicate_ids = (
        find_near_duplicates(documents, shingle_words, min_percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_lookup(documents, duplicate_ids, ["doc_id"], "left_anti")


def _assign_pivots(candidates: DataFrame, stages: Stages) -> DataFrame:
    """Pair each candidate with the pivot of every bucket it shares: the member with the most LSH collisions."""
    bands = candidates.selectExpr(*DOCUMENT_KEY, "n_shingles", "explode(bands) AS band")
    shared_bands = aggregate_by(bands, ["band"], "count(*) AS size").filter("size > 1")
    buckets = stages.stage(bands.join(shared_bands, "band"), "buckets")
    centrality = aggregate_by(buckets, DOCUMENT_KEY, "sum(size - 1) AS centrality")
    pivots = aggregate_by(
        buckets.join(centrality, DOCUMENT_KEY),
        ["band"],
        "min(struct(-centrality, doc_id)).doc_id AS pivot",
    )
    return buckets.join(pivots, "band").select(MEMBER_COLUMNS).distinct()


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash each member into one block of its neighbourhood and replicate the pivot to every block."""
    block_counts = aggregate_by(
        members, ["pivot"], f"ceil(sum({MEMBER_WEIGHT}) / {block_shingles}) AS blocks"
    )
    blocks_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assigned = members.join(block_counts, "pivot").selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    return assigned.selectExpr(
        *MEMBER_COLUMNS,
        "block",
        "block AS own",
        "block AS other",
        "doc_id = pivot AS settled",
        "blocks > 1 AND doc_id <> pivot AS needed_again",
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles covering every pair in a neighbourhood, except where both members are connected to the pivot."""
    block_counts = aggregate_by(
        members,
        ["pivot"],
        f"ceil(sum(if(settled, 0, {MEMBER_WEIGHT})) / {block_shingles}) AS loose",
        f"ceil(sum(if(settled, {MEMBER_WEIGHT}, 0)) / {block_shingles}) AS firm",
    )
    block_expr = "if(settled, loose + pmod(xxhash64(doc_id), firm), pmod(xxhash64(doc_id), loose)) AS block"
    partner_expr = (
        "explode(sequence(0, if(settled, loose, loose + firm) - 1)) AS partner"
    )
    assigned = members.join(block_counts.filter("loose > 0"), "pivot").selectExpr(
        "*", block_expr, partner_expr
    )
    tile_exprs = ["least(block, partner) AS own", "greatest(block, partner) AS other"]
    return assigned.selectExpr(
        *MEMBER_COLUMNS,
        "block",
        *tile_exprs,
        "settled",
        "false AS needed_again",
        "bytes",
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side shingling, sketching and matching of Arrow batches."""

    shingle_words: int
    min_percent: int

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        width = band_width(self.min_percent / 100)
        for batch in batches:
            sets = shingle_sets(batch["bytes"], self.shingle_words)
            bands = band_keys(compute_sketches(sets), width)
            yield {
                "n_shingles": sets.sizes,
                "digest_a": _sums(sets.values, sets.offsets),
                "digest_b": _sums(mix64(sets.values), sets.offsets),
                "bands": to_list_array(
                    bands.ravel(), sizes_to_offsets([bands.shape[1]] * len(bands))
                ),
            }

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = shingle_sets(batch["bytes"], self.shingle_words)
            yield {"shingles": to_list_array(sets.values.view(np.int64), sets.offsets)}

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in _rebatch_by_tile(batches):
            sets = shingle_sets(batch["bytes"], self.shingle_words)
            registers = compute_sketches(sets)
            block, own, other = (
                batch[name].to_numpy() for name in ("block", "own", "other")
            )
            reaches_pivot = batch["settled"].to_numpy(zero_copy_only=False)
            roots = np.empty(len(batch), np.int64)
            for start, stop in pairwise(tile_offsets.tolist()):
                tile = slice(start, stop)
                block_masks = block[tile] == own[tile], block[tile] == other[tile]
                roots[tile] = start + self._connect(
                    sets.part(start, stop),
                    registers[tile],
                    *block_masks,
                    reaches_pivot[tile],
                )
            columns = [
                batch["doc_id"].take(roots),
                np.isin(roots, roots[reaches_pivot]),
            ]
            texts = batch["bytes"].take(
                pc.if_else(batch["needed_again"], np.arange(len(batch)), None)
            )
            yield pa.record_batch(
                [*batch.select(MEMBER_COLUMNS).columns, *columns, texts], LINKED_SCHEMA
            )

    def _connect(
        self,
        sets: Sets,
        registers: np.ndarray,
        is_own: np.ndarray,
        is_other: np.ndarray,
        reaches_pivot: np.ndarray,
    ) -> np.ndarray:
        """Return each tile member's component root. Members already connected to the pivot start in one component."""
        sizes = sets.sizes
        pending = is_other.copy()
        element_ids = None
        roots = np.where(reaches_pivot, reaches_pivot.argmax(), np.arange(len(sizes)))
        cutoff = similarity_cutoff(self.min_percent / 100)
        for i in np.flatnonzero(is_own).tolist():
            pending[i] = False
            candidates = np.flatnonzero(pending & (roots != roots[i]))
            if len(candidates):
                estimates = estimate_similarity(
                    registers[i], sizes[i], registers[candidates], sizes[candidates]
                )
                candidates = candidates[estimates >= cutoff]
            if not len(candidates):
                continue
            if element_ids is None:
                element_ids = (
                    pc.dictionary_encode(pa.array(sets.values))
                    .indices.to_numpy()
                    .astype(np.intp)
                )
            overlap = _intersection_sizes(
                Sets(element_ids, sets.offsets), i, candidates
            )
            matches = candidates[
                100 * overlap
                >= self.min_percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            should_merge = np.zeros(len(sizes), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[i]
        return roots


def _prune_candidates(matcher: _Matcher, members: DataFrame) -> DataFrame:
    """Drop members with too many unique shingles to reach the threshold, such as those that only share a passage."""
    sets = with_arrow_columns(
        members.dropDuplicates(DOCUMENT_KEY),
        ["bytes"],
        matcher.shingles,
        SHINGLES_SCHEMA,
    )
    shingles = sets.selectExpr(*DOCUMENT_KEY, "explode(shingles) AS shingle")
    doc_frequencies = aggregate_by(
        shingles,
        ["shingle"],
        "count(*) AS holders",
        *(f"min({c}) AS {c}" for c in DOCUMENT_KEY),
    )
    unique_counts = aggregate_by(
        doc_frequencies.filter("holders = 1"), DOCUMENT_KEY, "count(*) AS lone"
    )
    can_reach_threshold = (
        f"100 * (n_shingles - coalesce(lone, 0)) >= {matcher.min_percent} * n_shingles"
    )
    return (
        members.join(unique_counts, DOCUMENT_KEY, "left")
        .filter(can_reach_threshold)
        .drop("lone")
    )


def _link_members(matcher: _Matcher, members: DataFrame) -> DataFrame:
    """Link each tile member to its component root (``partner``) and set ``settled`` if it reaches the pivot."""
    partitioned = members.repartition(get_parallelism(members.sparkSession), *TILE_KEY)
    ordered = partitioned.sortWithinPartitions(
        *TILE_KEY, "block", partitioned["settled"].desc(), *DOCUMENT_KEY
    )
    return ordered.mapInArrow(matcher.link_tiles, to_spark_schema(LINKED_SCHEMA))


def _intersection_sizes(sets: Sets, index: int, candidates: np.ndarray) -> np.ndarray:
    """Return the size of the intersection of set ``index`` with each candidate set.

    ``candidates`` must hold ascending set indices, and elements must be encoded as dense zero-based ids.
    """
    in_set = np.zeros(len(sets.values), bool)
    in_set[sets.part(index, index + 1).values] = True
    span = sets.part(candidates[0], candidates[-1] + 1)
    return np.add.reduceat(in_set[span.values], span.offsets[:-1], dtype=np.int64)[
        candidates - candidates[0]
    ]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    buffered = []
    for chunk in iter_chunks(batches, "bytes"):
        batch = pa.concat_batches([*buffered, chunk])
        tile_offsets = run_offsets(*(batch[name].to_numpy() for name in TILE_KEY))[:-1]
        if tile_offsets[-1]:
            yield batch.slice(0, tile_offsets[-1]), tile_offsets
        buffered = [batch.slice(tile_offsets[-1])]
    for batch in buffered:
        yield batch, np.array([0, len(batch)])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets]
    ).view(np.int64)
