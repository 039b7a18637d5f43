import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adlog.llm.queries import repeated_substrings
from adlog.llm.repeats import PIECE_BYTES, remove_repeats, repeat_groups
from adlog.llm.suffix_arrays import find_anchors, maximal_repeats
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the kept bytes and removed spans of each text by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                removed_mask[i : i + window] = b"1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"1+", removed_mask)])
        )
    return results


def flag_repeated_passages(texts: list[str]) -> list[bool]:
    """Return whether each text contains a repeated 250-byte or 51-word passage, using brute-force counts."""
    word_spans = [
        [word.span() for word in re.finditer(r"[^\W_]+", text)] for text in texts
    ]
    ngrams_per_text = [
        [text[start:end] for (start, _), (_, end) in zip(spans, spans[50:])]
        for text, spans in zip(texts, word_spans)
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    ngram_flags = [
        any(counts[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_per_text
    ]
    return [
        has_repeated_ngram or bool(spans)
        for has_repeated_ngram, (_, spans) in zip(
            ngram_flags, brute_force_remove_repeats(texts, 250)
        )
    ]


def assert_matches_brute_force(result_rows, input_rows, window):
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            input_rows,
            brute_force_remove_repeats([text for _, text in input_rows], window),
        )
    ]
    actual = [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


SHORT_BYTES_STRATEGY = st.text("ab", max_size=5).map(str.encode)


@given(
    st.sets(
        st.tuples(SHORT_BYTES_STRATEGY, SHORT_BYTES_STRATEGY), min_size=2, max_size=12
    ),
    st.integers(1, 6),
)
def test_reports_each_maximal_repeat_once_with_all_occurrences(contexts, min_length):
    suffixes, left_contexts = zip(*sorted(contexts))
    expected = set()
    for a, b in combinations(range(len(suffixes)), 2):
        left, right = commonprefix([left_contexts[a], left_contexts[b]]), commonprefix(
            [suffixes[a], suffixes[b]]
        )
        if len(left) + len(right) >= min_length:
            occurrences = (
                i
                for i in range(len(suffixes))
                if left_contexts[i].startswith(left) and suffixes[i].startswith(right)
            )
            expected.add((len(left), len(right), tuple(occurrences)))
    actual = [
        (left, right, tuple(members))
        for left, right, members in maximal_repeats(suffixes, left_contexts, min_length)
    ]
    assert sorted(actual) == sorted(expected)


def test_anchor_index_is_sparse_for_periodic_text():
    data = np.frombuffer(b"a" * 50_000 + b"xyz" * 20_000, np.uint8)
    assert len(find_anchors(data, np.array([0, len(data)]), 400, 100).key) < 1_000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cross_doc_repeat = generate_text(30, 1)
    within_doc_repeat = generate_text(12, 2)
    rows = [
        (1, f"{generate_text(20, 3)} {cross_doc_repeat} {generate_text(20, 4)}"),
        (2, f"{cross_doc_repeat}{generate_text(9, 5)}"),
        (2, generate_text(40, 6)),
        (3, f"{within_doc_repeat} | {within_doc_repeat}"),
        (4, "ab" * 500 + generate_text(20, 7) + "é" * 21),
        (5, None),
        (6, ""),
        (7, "short"),
        (8, "short"),
        (None, f"{generate_text(10, 8)} {cross_doc_repeat}"),
        (None, generate_text(30, 9)),
        (9, generate_text(25, 10)),
        (9, generate_text(25, 10)),
        (10, "z" * 40),
        (11, "y" * 41),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "version", "bytes", "spans", "start", "KEPT_BYTES"
    )
    actual = remove_repeats(input_df, 40).collect()
    assert_matches_brute_force(actual, rows, 40)
    assert {(row.version, row.spans, row["a.b c"]) for row in actual} == {
        ("clutter",) * 3
    }
    assert [row.text for row in actual if row.doc_id == 5] == [None]


def test_splitting_multibyte_character_leaves_valid_text(spark):
    shared = generate_text(20, 1)
    actual = remove_repeats(
        documents(spark, [(1, f"a{shared}é"), (2, f"b{shared}è")]), 40
    ).collect()
    assert sorted((row.text, bytes(row.kept_bytes)) for row in actual) == [
        ("a", b"a\xa9"),
        ("b", b"b\xa8"),
    ]


def test_splits_oversized_buckets_without_missing_repeats(spark):
    line = generate_text(4, 1)[:24]
    passage = generate_text(40, 2)
    texts = [
        f"{generate_text(6, 100 + i % 45)} {line} {generate_text(6, 200 + i % 50)}"
        for i in range(60)
    ]
    texts += [replace_random_words(passage, 2, seed) for seed in range(40)] + [
        generate_text(30, 3)
    ] * 30
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows), 32, bucket_rows=12).collect(), rows, 32
    )


def test_finds_repeat_across_chunk_boundary(spark):
    long_text = generate_text(
        100_000, 1, ["ka", "lo", "mi", "ren", "tus", "zor", "pha"]
    )
    rows = [
        (1, long_text),
        (2, long_text[PIECE_BYTES - 200 : PIECE_BYTES + 200]),
        (3, long_text[-399:]),
    ]
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows)).collect(), rows, 400
    )


def test_repeat_group_lists_all_occurrences(spark):
    passage = generate_text(20, 1, ["ka", "lo", "mi", "ren"])[:40]
    texts = [
        f"{'-' * i}{delimiter}{passage}{delimiter}"
        for i, delimiter in enumerate("ABCDE")
    ]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, enumerate(texts)), 40).collect():
        groups[row.repeat_id].append((row.doc_id, row.start, row.end))
    assert list(map(sorted, groups.values())) == [
        [(i, i + 1, i + 41) for i in range(5)]
    ]


def test_long_passage_and_more_frequent_substring_each_form_one_group(spark):
    ascii_syllables = ["ka", "lo", "mi", "ren", "tus", "zor", "pha"]
    first = generate_text(400, 1, ascii_syllables)
    second = generate_text(200, 2, ascii_syllables)
    texts = [
        f"A{first}B{second}C",
        f"-D{first}E{second}F",
        f"G{second}H{second}I",
        f"J{first[900:950]}K",
    ]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, enumerate(texts)), 40).collect():
        groups[row.repeat_id].append((row.doc_id, row.start, row.end))
    expected = [
        [
            (doc_id, *match.span())
            for doc_id, text in enumerate(texts)
            for match in re.finditer(passage, text)
        ]
        for passage in (first, second, first[900:950])
    ]
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_handles_empty_input_and_rejects_zero_min_length(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_length=0)


def test_query_matches_brute_force_on_sample_data(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (kept_bytes, spans) in zip(
            rows, brute_force_remove_repeats([row.text for row in rows], 400)
        )
    ]
    expected = [
        (*row, has_repeat)
        for row, has_repeat in zip(
            expected, flag_repeated_passages([row.text for row in rows])
        )
    ]
    assert sorted(repeated_substrings(spark, small).collect()) == sorted(expected)


def test_query_flags_repeats_over_fifty_words_but_removal_requires_400_bytes(
    spark, tmp_path
):
    def make_passage(prefix: str, word_count: int) -> str:
        return " ".join(f"{prefix}{i:02d}" for i in range(word_count))

    # Synthetic passages of 199, 203, 359 and 479 bytes.
    passages = [
        make_passage("a", 50),
        make_passage("b", 51),
        make_passage("cde", 60),
        make_passage("fghij", 60),
    ]
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "+-"
    ]
    duplicate_text = f"{make_passage('k', 51)}, {generate_text(80, 1)}"
    rows = [
        *enumerate(texts),
        (2, generate_text(80, 2)),
        (8, None),
        (9, duplicate_text),
        (9, duplicate_text),
        (None, make_passage("k", 51)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = repeated_substrings(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "has_repeated_passage"
    )
    expected = [(doc_id, 0, False) for doc_id in (0, 1, 2, 8)] + [
        (doc_id, 0, True) for doc_id in (2, 3, 4, 5, None)
    ]
    expected += [(6, 479, True), (7, 479, True)] + [
        (9, len(duplicate_text.encode()), True)
    ] * 2
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
