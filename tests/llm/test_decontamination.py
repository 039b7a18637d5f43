import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adlog.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    decontaminate,
    find_leaks,
    score_bounds,
    smith_waterman,
)
from adlog.llm.frames import Stages
from adlog.llm.queries import benchmark_leaks
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_alignment_score(a: list[int], b: list[int]) -> int:
    scores = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = scores[i][j] + (MATCH if x == y else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


def replace_words_at(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=20)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, first, last = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 8), min_size=1, max_size=20)] * 2),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_alignment_score_never_exceeds_upper_bound(pairs):
    arrays = (
        pa.array([[word << 40 for word in words] for words in sequences])
        for sequences in zip(*pairs)
    )
    assert (
        score_bounds(*arrays) >= [reference_alignment_score(*pair) for pair in pairs]
    ).all()


def test_finds_verbatim_edited_and_partial_copies(spark):
    item = generate_text(40, 1)
    words = item.split()
    texts = [
        f"{generate_text(50, 2)} {item} {generate_text(50, 3)}",
        f"{generate_text(50, 4)} {', '.join(words).upper()}",
        f"{replace_random_words(item, 9, 5)} {generate_text(50, 6)}",
        " ".join(
            [*words[:6], "put", "in", *words[6:15], *words[18:27], "too", *words[27:]]
        ),
        f"{generate_text(60_000, 7)} {' '.join(words[10:24])}",
        f"{generate_text(50, 8)} {' '.join(words[10:16])} {generate_text(50, 9)}",
        " ".join(sorted(words)),
        generate_text(300, 10),
    ]
    benchmark_df = spark.createDataFrame(
        [(7, item), (8, generate_text(30, 11))], ITEMS_SCHEMA
    )
    leaks_by_doc = {
        row.doc_id: row
        for row in find_leaks(
            documents(spark, enumerate(texts)), benchmark_df
        ).collect()
    }
    assert {
        doc_id: row.item_id for doc_id, row in leaks_by_doc.items()
    } == dict.fromkeys(range(5), 7)
    assert texts[0][leaks_by_doc[0].start : leaks_by_doc[0].end] == item
    assert leaks_by_doc[0].score == leaks_by_doc[1].score == 1 > leaks_by_doc[2].score


def test_finds_item_present_in_most_documents(spark):
    item = generate_text(15, 1)
    texts = [
        f"{generate_text(20, seed)} {item if seed % 4 else ''}"
        for seed in range(100, 300)
    ]
    clean_df = decontaminate(
        documents(spark, enumerate(texts)),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 200, 4))


def test_finds_edited_and_partial_copies_in_hundreds_of_documents(spark):
    short_item = generate_text(17, 1)
    long_item = generate_text(60, 2)
    edited_copy = replace_words_at(short_item, (3, 7, 11, 15))
    excerpt = " ".join(long_item.split()[20:33])
    texts = [edited_copy] * 300 + [
        f"{generate_text(20, seed)} {excerpt} {generate_text(20, seed + 300)}"
        for seed in range(100, 400)
    ]
    texts += [
        f"{generate_text(20, seed)} {' '.join(long_item.split()[:4])}"
        for seed in range(700, 900)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        spark.createDataFrame([(0, short_item), (1, long_item)], ITEMS_SCHEMA),
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == [
        (doc_id, doc_id // 300) for doc_id in range(600)
    ]


def test_single_intact_seed_finds_copy_at_any_offset(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    one_seed = replace_words_at(item, range(3, 40, 3))
    two_shifted_seeds = replace_words_at(item, range(3, 37, 3)).replace(
        "w20", "put w20"
    )
    with_insertions = " ".join([*words[:3], *(f"put {word}" for word in words[3:])])
    texts = [
        f"{generate_text(offset, offset)} {variant}"
        for variant in (one_seed, two_shifted_seeds, with_insertions)
        for offset in range(41)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
    )
    expected = {
        doc_id: reference_alignment_score(words, text.split()) / (MATCH * 40)
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.score for row in leaks_df.collect()} == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = generate_text(20, 1)
    clean_text = generate_text(20, 2)
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, item),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "version", "item_id", "seed", "score"
    )
    benchmark_df = spark.createDataFrame(
        [(None, item), (None, item), (2, None), (3, ""), (4, "two words")], ITEMS_SCHEMA
    )
    clean_df = decontaminate(
        input_df, with_conflicting_columns(benchmark_df, "doc_id", "item")
    )
    assert clean_df.columns == input_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == sorted(
        (r for r in rows if r[1] != item), key=repr
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []),
            spark.createDataFrame([(1, generate_text(20, 1))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, generate_text(20, 1))]),
            spark.createDataFrame([], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_finds_exactly_the_items_quoted_in_sample_data(spark, medium):
    def load_normalized_texts(table_name: str) -> dict[int, str]:
        rows = spark.read.parquet(f"{medium}/{table_name}.parquet").collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    texts = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert (
        expected
        and {row[:2] for row in benchmark_leaks(spark, medium).collect()} == expected
    )


def test_each_stage_has_at_most_one_python_operator(spark, monkeypatch):
    operator_counts, original_stage = [], Stages.stage

    def stage_spy(self, rows, purpose):
        operator_counts.append(
            len(
                re.findall(
                    r"^\(\d+\) \w*(?:EvalPython|InArrow)",
                    get_physical_plan(rows),
                    re.MULTILINE,
                )
            )
        )
        return original_stage(self, rows, purpose)

    monkeypatch.setattr(Stages, "stage", stage_spy)
    item = " ".join(f"w{i}" for i in range(20))
    benchmark_df = spark.createDataFrame([(7, item)], "item_id BIGINT, text STRING")
    leaks_df = find_leaks(
        documents(spark, [(1, "clean"), (2, f"ahead {item} behind")]), benchmark_df
    )
    assert leaks_df.select("doc_id", "item_id", "score", "start", "end").collect() == [
        (2, 7, 1.0, 6, 6 + len(item))
    ]
    assert max(operator_counts) == 1
