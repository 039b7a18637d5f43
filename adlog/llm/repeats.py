"""Exact substring deduplication with a distributed, sparse enhanced suffix array.

One suffix in each window of ``min_length`` bytes is selected as its anchor, such that identical windows select the
same one. Spark counts anchors by prefix, fetches the context of those that occur more than once, and sorts them into
a bucketed suffix array. A stack-based scan of each bucket's longest common prefix (LCP) intervals yields the maximal
repeats and all their occurrences. Hashes are only used for bucketing; repeats are verified on the actual bytes.

A skewed bucket that is too large for one task is salted into parts. The first occurrence of each window in a part is
then reindexed with longer, more selective anchors, so that repeats across parts are also found.

Repeats that meet the word threshold but are shorter than a window are found separately by counting word n-grams.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from adlog.llm.arrays import iter_chunks, sizes_to_offsets
from adlog.llm.characters import find_word_byte_spans
from adlog.llm.frames import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    VERSION,
    Stages,
    join_findings,
    join_texts,
    to_spark_schema,
    stored,
    with_arrow_columns,
)
from adlog.llm.suffix_arrays import find_anchors, maximal_repeats
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup

PIECE_BYTES = 1 << 18
BUCKET_ROWS = 2_000
ROWS_PER_BATCH = 10_000

# About 50 four-letter words, well above the length of a line of boilerplate.
PASSAGE_BYTES = 250
# More than 50 words count as a passage regardless of byte length.
PASSAGE_WORDS = 51

# Anchor length as a fraction of the window, for the first pass and for reindexing skewed buckets.
ANCHOR_SHARES = (0.25, 0.875)

PIECE_KEY = [*DOCUMENT_KEY, "origin"]
ANCHOR_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (*PIECE_KEY, "key", "start", "before", "size", "copies")
    ]
)
# Rows with non-null ``bytes`` are pieces for the next pass; all other rows are repeated spans.
FINDING_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*DOCUMENT_KEY, "start", "end", "repeat_id")),
        ("bytes", pa.binary()),
    ]
)
WORD_RUN_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*DOCUMENT_KEY, "start", "end")),
        ("bytes", pa.binary()),
    ]
)
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("bytes", pa.binary()), ("spans", SPANS_TYPE)]
)


class Context(NamedTuple):
    """A distinct byte string around an anchor.

    ``places`` lists its occurrences as (doc_id, version, start, number of consecutive copies).
    """

    before: bytes
    suffix: bytes
    places: list[tuple]


Repeat = tuple[int, int, list[int]]
RepeatReporter = Callable[[list[Context], list[Repeat], int], Iterator[tuple]]


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    bucket_rows: int = BUCKET_ROWS,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    If ``min_words`` is set, shorter repeats of that many whole words (runs of letters, marks and digits) also count.
    All occurrences are removed, including overlapping ones and those within one document. Every row is returned, with:

    - ``removed_spans``: the merged removed spans, as ``start`` and ``end`` byte offsets into the input;
    - ``kept_bytes``: the remaining bytes;
    - ``text``: the remaining text, excluding any characters split by a span boundary.

    Existing columns with these names are replaced and all others are preserved. Null text stays null and has no
    bytes; like any text shorter than ``min_length``, it is unchanged. Long texts are searched in overlapping pieces.
    Each row is a separate document even if its ``doc_id`` is null or duplicated, so two identical rows count as
    repeats of each other. Empty input produces empty output.
    """
    spans = _find_repeated_spans(documents, min_length, bucket_rows, min_words)
    joined, temp_col = join_findings(
        documents,
        aggregate_by(spans, DOCUMENT_KEY, "collect_set(struct(start, end)) AS spans"),
    )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {
                temp_col: list(
                    map(
                        _remove_spans,
                        batch["bytes"].to_pylist(),
                        batch["spans"].to_pylist(),
                    )
                )
            }

    input_exprs = [
        f"if({temp_col} IS NULL, NULL, binary(text)) AS bytes",
        f"sort_array({temp_col}.spans) AS spans",
    ]
    cleaned = with_arrow_columns(
        joined, input_exprs, clean_batches, pa.schema([(temp_col, CLEANED_TEXT_TYPE)])
    )
    columns = {
        "text": expr(f"coalesce({temp_col}.text, text)"),
        "kept_bytes": expr(f"coalesce({temp_col}.bytes, {TEXT_BYTES})"),
        "removed_spans": expr(f"coalesce({temp_col}.spans, array())"),
    }
    return cleaned.withColumns(columns).drop(temp_col)


def documents_with_repeats(
    documents: DataFrame,
    min_length: int = 400,
    bucket_rows: int = BUCKET_ROWS,
    min_words: int | None = None,
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``version`` (text hash) of documents ``remove_repeats`` would modify."""
    spans = _find_repeated_spans(
        documents, min_length, bucket_rows, min_words, one_suffices=True
    )
    return spans.select(DOCUMENT_KEY).distinct()


def repeat_groups(
    documents: DataFrame, min_length: int = 400, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``repeat_id, doc_id, start, end`` for each occurrence of the repeats that ``remove_repeats`` finds.

    A repeated passage of any length forms one group, extended in both directions until its occurrences differ. A
    substring with additional occurrences forms its own group and may split the passage in two. In a skewed bucket,
    a string's occurrences may be spread over several groups. Edge cases are handled as in ``remove_repeats``;
    occurrences in identical rows are listed once.
    """
    with Stages(documents.sparkSession) as stages:
        fragments = stages.stage(
            _search(documents, min_length, bucket_rows, _report_occurrences).distinct(),
            "fragments",
        )
        passages = stored(_merge_fragments(fragments, stages), "passages")
        first_fragments = join_lookup(fragments, passages, ["repeat_id"])
        return stored(
            first_fragments.selectExpr(
                "repeat_id", "doc_id", "start", "start + size AS end"
            ),
            "groups",
        )


def _merge_fragments(fragments: DataFrame, stages: Stages) -> DataFrame:
    """Merge fragments into passages, returning the first fragment's ``repeat_id`` and the total ``size`` of each.

    The scan only sees the part of a repeat that lies within its anchor's contexts. Adjacent or overlapping fragments
    are merged if they have the same ``layout``, meaning they occur in the same documents at the same relative offsets.
    """
    extents = aggregate_by(
        fragments, ["repeat_id"], "min(start) AS first", "min(end) AS stop"
    )
    with_extents = join_lookup(
        fragments, stages.stage(extents, "extents"), ["repeat_id"]
    )
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, doc_id, version, start - first))"
        for seed in range(2)
    )
    layouts = aggregate_by(
        with_extents, extents.columns, f"struct({', '.join(hash_exprs)}) AS layout"
    )

    window_spec = "PARTITION BY layout ORDER BY first, stop"
    gap_expr = f"first > max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap"
    numbered = layouts.selectExpr("*", gap_expr).selectExpr(
        "*", f"count_if(after_gap) OVER ({window_spec}) AS passage"
    )
    agg_exprs = [
        "min_by(repeat_id, struct(first, stop)) AS repeat_id",
        "max(stop) - min(first) AS size",
    ]
    return aggregate_by(numbered, ["layout", "passage"], *agg_exprs).select(
        "repeat_id", "size"
    )


def _find_repeated_spans(
    documents: DataFrame,
    window: int,
    bucket_rows: int,
    words: int | None,
    one_suffices: bool = False,
) -> DataFrame:
    """Return all repeated spans or, if ``one_suffices`` is set, at least one per affected document."""
    if words is not None and words < 1:
        raise ValueError("min_words must be at least 1")
    spans = _search(documents, window, bucket_rows, _report_merged_spans).drop(
        "repeat_id"
    )
    flagged = spans if one_suffices else None
    return (
        spans.unionByName(_find_short_repeats(documents, words, window, flagged))
        if words
        else spans
    )


def _search(
    documents: DataFrame, window: int, bucket_rows: int, report: RepeatReporter
) -> DataFrame:
    if window < 1 or bucket_rows < 2:
        raise ValueError("min_length must be at least 1 and bucket_rows at least 2")
    scan = partial(_scan_buckets, window=window, report=report)
    with Stages(documents.sparkSession) as stages:
        pieces, pass_results = _split_into_pieces(documents, window), []
        for anchor_fraction in chain(ANCHOR_SHARES, repeat(1)):
            anchors = stages.stage(
                _select_anchors(pieces, window, max(1, int(anchor_fraction * window))),
                "anchors",
            )
            repeated_anchors = stages.stage(
                _filter_repeated_anchors(anchors, bucket_rows, len(pass_results)),
                "recurring",
            )
            findings = _build_suffix_array(pieces, repeated_anchors).mapInArrow(
                scan, to_spark_schema(FINDING_SCHEMA)
            )
            pass_results.append(stages.stage(findings, "findings"))
            pieces = (
                pass_results[-1]
                .filter("bytes IS NOT NULL")
                .selectExpr(*DOCUMENT_KEY, "start AS origin", "bytes")
            )
            if pieces.isEmpty():
                return stored(
                    stack(pass_results).filter("bytes IS NULL").drop("bytes"), "repeats"
                )


def _find_short_repeats(
    documents: DataFrame, words: int, window: int, flagged: DataFrame | None = None
) -> DataFrame:
    """Find repeated n-grams of ``words`` words that are shorter than ``window`` bytes.

    N-grams that occur only in already ``flagged`` documents are skipped to avoid shuffling groups of duplicates.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VERSION} AS version", f"{TEXT_BYTES} AS bytes"
    )
    ngrams = texts.mapInArrow(
        partial(_extract_short_runs, words=words, window=window),
        to_spark_schema(WORD_RUN_SCHEMA),
    )
    ngrams = ngrams.withColumn("key", xxhash64("bytes"))
    with Stages(documents.sparkSession) as stages:
        if flagged is not None:
            ngrams, document_expr = (
                stages.stage(ngrams, "runs"),
                "struct(doc_id, version) AS document",
            )
            flagged_keys = stages.stage(
                flagged.selectExpr(document_expr).distinct(), "settled"
            )
            unflagged = join_lookup(
                ngrams.selectExpr("key", document_expr),
                flagged_keys,
                ["document"],
                "left_anti",
            )
            ngrams = join_lookup(
                ngrams,
                stages.stage(unflagged.select("key").distinct(), "wanted"),
                ["key"],
                "left_semi",
            )
        # Filter by hash count first to avoid shuffling the bytes of most n-grams.
        for column in ("key", "bytes"):
            ngrams = stages.stage(ngrams, "runs")
            duplicates = aggregate_by(
                ngrams, [column], "count(*) AS occurrences"
            ).filter("occurrences > 1")
            ngrams = join_lookup(
                ngrams, stages.stage(duplicates, "recurring"), [column], "left_semi"
            )
        return stored(ngrams.select(*DOCUMENT_KEY, "start", "end"), "repeats")


def _extract_short_runs(
    batches: Iterator[pa.RecordBatch], words: int, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "bytes"):
        texts = chunk["bytes"].to_pylist()
        data, offsets = b"\n".join(texts), sizes_to_offsets(
            [len(text) + 1 for text in texts]
        )
        starts, ends = find_word_byte_spans(data)
        ends = ends[words - 1 :]
        starts = starts[: len(ends)]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        short_indices = np.flatnonzero(
            (ends - starts < window) & (ends < offsets[text_indices + 1])
        )
        for i in range(0, len(short_indices), ROWS_PER_BATCH):
            rows, start, end = (
                column[short_indices[i : i + ROWS_PER_BATCH]]
                for column in (text_indices, starts, ends)
            )
            ngrams = [data[lo:hi] for lo, hi in zip(start.tolist(), end.tolist())]
            spans = start - offsets[rows], end - offsets[rows]
            yield pa.record_batch(
                [*chunk.select(DOCUMENT_KEY).take(rows).columns, *spans, ngrams],
                WORD_RUN_SCHEMA,
            )


def _split_into_pieces(documents: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size pieces that overlap so each window is contained in exactly one."""
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VERSION} AS version", f"{TEXT_BYTES} AS bytes"
    )
    origins_expr = f"sequence(0L, length(bytes) - {window}, {PIECE_BYTES})"
    piece_expr = f"struct(origin AS origin, substring(bytes, origin + 1, {PIECE_BYTES + window - 1}) AS bytes)"
    split_expr = f"inline(transform({origins_expr}, origin -> {piece_expr}))"
    return texts.filter(f"length(bytes) >= {window}").selectExpr(
        *DOCUMENT_KEY, split_expr
    )


def _select_anchors(pieces: DataFrame, window: int, key_length: int) -> DataFrame:
    def choose_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bytes"):
            texts = chunk["bytes"].to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            text_indices, *anchor_columns = find_anchors(
                data, sizes_to_offsets(list(map(len, texts))), window, key_length
            )
            yield pa.record_batch(
                [*chunk.select(PIECE_KEY).take(text_indices).columns, *anchor_columns],
                ANCHOR_SCHEMA,
            )

    return pieces.mapInArrow(choose_anchors, to_spark_schema(ANCHOR_SCHEMA))


def _filter_repeated_anchors(
    anchors: DataFrame, bucket_rows: int, seed: int
) -> DataFrame:
    """Collect each piece's anchors with repeated keys. ``part`` is a 1-based salt in skewed buckets, otherwise 0."""
    counts = aggregate_by(
        anchors, ["key"], "count(*) AS rows", "sum(copies) AS occurrences"
    ).filter("occurrences > 1")
    salt_expr = f"pmod(xxhash64({seed}, doc_id, version, origin + start), ceil(rows / {bucket_rows}))"
    anchor_expr = f"struct(key, if(rows > {bucket_rows}, 1 + {salt_expr}, 0) AS part, start, before, size, copies)"
    return aggregate_by(
        anchors.join(counts, "key"), PIECE_KEY, f"collect_set({anchor_expr}) AS anchors"
    )


def _build_suffix_array(pieces: DataFrame, anchors: DataFrame) -> DataFrame:
    context_expr = """struct(
        a.key, a.part, origin + a.start AS start, a.copies,
        substring(bytes, a.start + 1, a.before) AS before,
        substring(bytes, a.start + a.before + 1, a.size - a.before) AS suffix)"""
    contexts = join_texts(pieces, anchors, PIECE_KEY).selectExpr(
        *DOCUMENT_KEY, f"inline(transform(anchors, a -> {context_expr}))"
    )
    sort_columns = ["key", "part", "suffix", "before"]
    columns = [*sort_columns, *DOCUMENT_KEY, "start", "copies"]
    return (
        contexts.select(columns)
        .repartition("key", "part")
        .sortWithinPartitions(sort_columns)
    )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], window: int, report: RepeatReporter
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    buckets = groupby(rows, itemgetter(0, 1))
    findings = chain.from_iterable(
        _scan(bucket, part > 0, window, report) for (_, part), bucket in buckets
    )
    while output_rows := list(islice(findings, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*output_rows)), FINDING_SCHEMA)


def _scan(
    bucket: Iterator[tuple], is_salted: bool, window: int, report: RepeatReporter
) -> Iterator[tuple]:
    rows_by_context = groupby(bucket, itemgetter(2, 3))
    contexts = [
        Context(before, suffix, [row[4:] for row in rows])
        for (suffix, before), rows in rows_by_context
    ]
    # Identical contexts collapse into one suffix tree leaf, so record them as repeats directly.
    repeats = [
        (len(before), len(suffix), [i])
        for i, (before, suffix, occurrences) in enumerate(contexts)
        if len(occurrences) > 1 or occurrences[0][-1] > 1
    ]
    if len(contexts) > 1:
        repeats += maximal_repeats(
            [ctx.suffix for ctx in contexts],
            [ctx.before[::-1] for ctx in contexts],
            window,
        )
    yield from report(contexts, repeats, window)
    if is_salted:
        yield from _report_first_occurrences(contexts, repeats, window)


def _report_occurrences(
    contexts: list[Context], repeats: list[Repeat], window: int
) -> Iterator[tuple]:
    for left, right, context_indices in repeats:
        for before, suffix, occurrences in map(contexts.__getitem__, context_indices):
            offset = len(before) - left
            period = len(before) + len(suffix) - window + 1
            repeat_id = xxhash.xxh3_64_intdigest(before[offset:] + suffix[:right]) - (
                1 << 63
            )
            for doc_id, version, start, copies in occurrences:
                for position in range(
                    start + offset, start + offset + copies * period, period
                ):
                    yield doc_id, version, position, position + left + right, repeat_id, None


def _report_merged_spans(
    contexts: list[Context], repeats: list[Repeat], window: int
) -> Iterator[tuple]:
    """Yield repeated spans, merged before the shuffle. All repeats in a context contain its anchor, so they overlap."""
    max_left = [0] * len(contexts)
    max_right = [0] * len(contexts)
    for left, right, context_indices in repeats:
        for i in context_indices:
            if left > max_left[i]:
                max_left[i] = left
            if right > max_right[i]:
                max_right[i] = right
    for (before, suffix, occurrences), left, right in zip(
        contexts, max_left, max_right
    ):
        period = len(before) + len(suffix) - window + 1
        for doc_id, version, start, copies in occurrences if right else ():
            anchor = start + len(before)
            yield doc_id, version, anchor - left, anchor + right + (
                copies - 1
            ) * period, None, None


def _report_first_occurrences(
    contexts: list[Context], repeats: list[Repeat], window: int
) -> Iterator[tuple]:
    """Yield pieces that together contain each distinct window in the contexts exactly once."""
    keep_masks = [
        (1 << len(before) + len(suffix) - window + 1) - 1
        for before, suffix, _ in contexts
    ]
    for left, right, context_indices in repeats:
        repeat_mask = (1 << left + right - window + 1) - 1
        for i in context_indices[1:]:
            keep_masks[i] &= ~(repeat_mask << len(contexts[i].before) - left)
    for (before, suffix, occurrences), mask in zip(contexts, keep_masks):
        doc_id, version, start, _ = occurrences[0]
        for run in re.finditer("1+", f"{mask:b}"[::-1]):
            piece = (before + suffix)[run.start() : run.end() + window - 1]
            yield doc_id, version, start + run.start(), None, None, piece


def _remove_spans(data: bytes | None, spans: list[dict] | None) -> dict | None:
    """Remove sorted, possibly overlapping spans and return the remaining text and bytes with the merged spans."""
    if data is None:
        return None
    merged = spans[:1]
    for span in spans:
        if span["start"] > merged[-1]["end"]:
            merged.append(span)
        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    starts = [0, *(span["end"] for span in merged)]
    ends = [*(span["start"] for span in merged), len(data)]
    segments = [data[start:end] for start, end in zip(starts, ends)]
    return {
        "text": "".join(seg.decode(errors="ignore") for seg in segments),
        "bytes": b"".join(segments),
        "spans": merged,
    }
