"""Benchmark decontamination: detect exact and edited copies of benchmark items with seed-and-extend alignment.

Each document's word n-grams are checked against a size-bounded Bloom filter of the items' n-grams (seeds). Hits are
joined to items regardless of corpus frequency: a frequent seed may be a common phrase, but also a widely copied leak.
Candidate passages are pruned by an upper bound on their score, then verified with word-level Smith-Waterman alignment.
Only documents with a candidate passage are read a second time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlog.llm.arrays import (
    CHUNK_BYTES,
    ROW_OVERHEAD,
    SpanHasher,
    to_list_array,
    iter_chunks,
    from_list_array,
    lookup,
    sizes_to_offsets,
    parent_indices,
    chunk_ranges,
    ranges,
)
from adlog.llm.characters import Words, find_words
from adlog.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    VERSION,
    Stages,
    join_texts,
    to_spark_schema,
    stored,
    with_arrow_columns,
    anti_join_findings,
)
from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup

MATCH, MISMATCH, GAP = 2, -1, -1

# The Bloom filter has one 64-bit word per seed, up to this limit. Extra seeds only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 21
FILTER_PROBES = (40, 46, 52, 58)

INT64_LIST = pa.list_(pa.int64())
ITEM_SCHEMA = pa.schema([("item_words", INT64_LIST), ("seeds", INT64_LIST)])
HIT_SCHEMA = pa.schema([(name, pa.int64()) for name in (*DOCUMENT_KEY, "at", "seed")])
ALIGNMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("passage", "points", "start", "end")]
)
ALIGNMENTS_SCHEMA = pa.schema([("alignments", pa.list_(ALIGNMENT_TYPE))])


@dataclass(frozen=True)
class LeakRules:
    """Seeding parameters and score thresholds for leak detection.

    A seed is any ``seed_words`` consecutive words of an item. Each document is evaluated independently.
    One intact seed is enough for a copy to be aligned; a copy without one is not detected.

    An alignment is a leak if it scores at least as high as a verbatim copy of ``min_share`` of the item. This threshold
    is capped at ``enough_words`` words, and is at least ``min_words`` words (or the whole item, if shorter).
    """

    seed_words: int = 3
    common_hits: int = 10
    common_rate: float = 1e-4
    max_common_share: float = 0.2
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``score``, ``start`` and ``end``.

    ``score`` is that of the best alignment, where 1 is a verbatim copy of the whole item; ``start`` and ``end`` are
    its character offsets in the document. Matching ignores case and punctuation. Documents and items that are null,
    empty or shorter than a seed never match, and long ones are not truncated. Null ids are preserved, and duplicate
    rows are reported once. Other columns are ignored. The result is empty if either input is empty.
    """
    return _detect_leaks(documents, benchmark, rules).drop("version")


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return anti_join_findings(documents, _detect_leaks(documents, benchmark, rules))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its first and last positions in ``passage``.

    Each cell packs its score in the high bits and its start position in the low bits, so one maximum propagates both.
    The gap penalty is linear, so gaps within a row can be computed as a cumulative maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP << 32
    row, best = initial_row, initial_row
    for word in item:
        cells = np.maximum(initial_row, row + (GAP << 32))
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int((best >> 32).argmax())
    return *divmod(int(best[end]), 1 << 32), end - 1


def score_bounds(items: pa.ListArray, passages: pa.ListArray) -> np.ndarray:
    """Return an upper bound on the alignment score of each item-passage pair. Passages must be non-empty.

    Only item words that occur in the passage can match, and each passage word missing from the item costs
    a mismatch or a gap. Key collisions between rows can only raise a bound.
    """
    (item_words, item_offsets), (passage_words, passage_offsets) = from_list_array(
        items
    ), from_list_array(passages)
    item_rows = parent_indices(item_offsets)
    passage_rows = parent_indices(passage_offsets)
    keys, item_codes = np.unique(item_words + item_rows, return_inverse=True)
    passage_codes = lookup(keys, np.arange(len(keys)), passage_words + passage_rows, -1)
    in_passage = np.bincount(passage_codes[passage_codes >= 0], minlength=len(keys)) > 0
    max_matches = np.bincount(item_rows[in_passage[item_codes]], minlength=len(items))

    word_scores = np.where(passage_codes >= 0, MATCH, max(MISMATCH, GAP))
    prefix_sums = sizes_to_offsets(word_scores)[:-1] - (passage_rows << 32)
    max_subarray_sums = np.maximum.reduceat(
        prefix_sums + word_scores - np.minimum.accumulate(prefix_sums),
        passage_offsets[:-1],
    )
    return np.clip(max_subarray_sums, 0, MATCH * max_matches)


def _detect_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VERSION} AS version", f"{TEXT_BYTES} AS bytes"
    )
    with Stages(documents.sparkSession) as stages:
        items = stages.stage(_prepare_items(benchmark, rules.seed_words), "items")
        seeds = aggregate_by(
            items.selectExpr(
                "item",
                "size(item_words) AS length",
                "posexplode(seeds) AS (place, seed)",
            ),
            ["seed", "item", "length"],
            "min(place) AS first_place",
            "max(place) AS last_place",
        )
        seeds = stages.stage(seeds, "seeds")
        hits = stages.stage(_find_seed_hits(texts, seeds, rules.seed_words), "hits")
        candidates = stages.stage(
            _candidate_passages(hits, seeds, items, rules), "passages"
        )
        return stored(_align_passages(join_texts(texts, candidates)), "leaks")


def _hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    return SpanHasher(words.hashes())(starts, starts + ngram_size).view(
        np.int64
    ), sizes_to_offsets(counts)


def _prepare_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_items(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for words in (find_words(chunk["bytes"]) for chunk in chunks):
            hashes = to_list_array(words.hashes().view(np.int64), words.offsets)
            yield {
                "item_words": hashes,
                "seeds": to_list_array(*_hash_ngrams(words, seed_words)),
            }

    distinct_items = benchmark.selectExpr(
        "item_id", f"{TEXT_BYTES} AS bytes"
    ).distinct()
    items = with_arrow_columns(distinct_items, ["bytes"], tokenize_items, ITEM_SCHEMA)
    return items.selectExpr(
        "xxhash64(item_id, bytes) AS item", "item_id", *ITEM_SCHEMA.names
    )


def _find_seed_hits(texts: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Return every corpus n-gram that matches a seed, plus any Bloom filter false positives."""
    filter_size = min(1 << max(seeds.count(), 1 << 15).bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_PROBES
    )
    filter_words = aggregate_by(
        seeds, [f"seed & {filter_size - 1} AS word"], f"bit_or({mask_expr}) AS bits"
    ).toArrow()
    bloom = np.zeros(filter_size, np.int64)
    bloom[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    probe = partial(
        _probe_bloom_filter,
        bloom=texts.sparkSession.sparkContext.broadcast(bloom),
        seed_words=seed_words,
    )
    return texts.mapInArrow(probe, to_spark_schema(HIT_SCHEMA))


def _probe_bloom_filter(
    batches: Iterator[pa.RecordBatch], bloom, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "bytes"):
        ngrams, offsets = _hash_ngrams(find_words(chunk["bytes"]), seed_words)
        masks = np.bitwise_or.reduce(
            [1 << (ngrams >> shift & 63) for shift in FILTER_PROBES]
        )
        hit_indices = np.flatnonzero(
            bloom.value[ngrams & len(bloom.value) - 1] & masks == masks
        )
        doc_indices = parent_indices(offsets)[hit_indices]
        yield pa.record_batch(
            [
                *chunk.select(DOCUMENT_KEY).take(doc_indices).columns,
                hit_indices - offsets[doc_indices],
                ngrams[hit_indices],
            ],
            HIT_SCHEMA,
        )


def _candidate_passages(
    hits: DataFrame, seeds: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return, per document, word ranges that contain the best alignment through each hit, paired with their items.

    A range covers the rest of the item plus as many insertions as its matches could offset. Hits that imply roughly
    the same item position share a range, which keeps each range within a small multiple of the item's length.
    """
    expansion_factor = 1 + MATCH // -GAP
    word_ranges = aggregate_by(
        hits.join(seeds, "seed"),
        [*DOCUMENT_KEY, "item", "floor((at - first_place) / length) AS band"],
        f"greatest(min(at - {expansion_factor} * last_place), 0) AS first",
        f"max(at + {expansion_factor} * (length - first_place - {rules.seed_words})) + {rules.seed_words} AS stop",
    )
    length_expr = "size(item_words)"
    threshold_expr = f"least(greatest({rules.min_share} * {length_expr}, least({length_expr}, {rules.min_words})), {rules.enough_words})"
    item_thresholds = items.selectExpr(
        "item", "item_id", "item_words", f"double({MATCH} * {threshold_expr}) AS needed"
    )
    passage_expr = "struct(item_id, item_words, needed, first, stop)"
    return aggregate_by(
        join_lookup(word_ranges, item_thresholds, ["item"]),
        DOCUMENT_KEY,
        f"collect_list({passage_expr}) AS ranges",
    )


def _align_passages(texts: DataFrame) -> DataFrame:
    """Tokenize and align candidate passages in a single UDF, since each UDF in a task needs its own Python process."""
    input_exprs = [
        "bytes",
        *(
            f"ranges.{name} AS {name}"
            for name in ("item_words", "needed", "first", "stop")
        ),
    ]
    aligned = with_arrow_columns(
        texts, input_exprs, partial(map, _align_chunk), ALIGNMENTS_SCHEMA
    )
    score_expr = f"a.points / ({MATCH} * size(ranges[a.passage].item_words))"
    leak_expr = f"struct(ranges[a.passage].item_id AS item_id, struct({score_expr} AS score, a.start, a.end) AS leak)"
    leaks = aligned.selectExpr(
        *DOCUMENT_KEY, f"inline(transform(alignments, a -> {leak_expr}))"
    )
    return aggregate_by(leaks, [*DOCUMENT_KEY, "item_id"], "max(leak) AS best").select(
        *DOCUMENT_KEY, "item_id", "best.*"
    )


def _align_chunk(part: pa.RecordBatch) -> dict:
    """Return each document's alignments that meet the score threshold, along with their passage indices."""
    words = find_words(part["bytes"])
    items = part["item_words"].flatten()
    hashes, (char_starts, char_ends) = words.hashes().view(np.int64), words.places()
    min_scores, offsets = from_list_array(part["needed"])
    doc_indices = parent_indices(offsets)
    starts, stops = (
        np.minimum(
            words.offsets[doc_indices] + from_list_array(part[name])[0],
            words.offsets[doc_indices + 1],
        )
        for name in ("first", "stop")
    )
    sizes = stops - starts
    alignments = [[] for _ in range(len(part))]
    for low, high in chunk_ranges(sizes + ROW_OVERHEAD, CHUNK_BYTES):
        passages = to_list_array(
            hashes[ranges(starts[low:high], sizes[low:high])],
            sizes_to_offsets(sizes[low:high]),
        )
        for i in (
            low
            + np.flatnonzero(
                score_bounds(items[low:high], passages) >= min_scores[low:high]
            )
        ).tolist():
            score, first, last = smith_waterman(
                items[i].values.to_numpy(), hashes[starts[i] : stops[i]]
            )
            if score >= min_scores[i]:
                alignment = (
                    i - offsets[doc_indices[i]],
                    score,
                    char_starts[starts[i] + first],
                    char_ends[starts[i] + last],
                )
                alignments[doc_indices[i]].append(tuple(map(int, alignment)))
    return {"alignments": alignments}
