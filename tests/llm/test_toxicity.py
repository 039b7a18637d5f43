import math
from itertools import product

import numpy as np
import pytest

from adlog.llm.crf import Chain, Tagger
from adlog.llm.queries import toxicity_scores
from adlog.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_tagger,
    fit_from_documents,
    score_toxicity,
    tag_tokens,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnik", "snarfle", "blurgh"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def example(seed: int) -> list[str]:
    tokens = words(60, seed)
    if seed % 3 == 0:
        tokens[seed % 50 : seed % 50] = [
            TOXIC_WORDS[seed // 3 % 3],
            TOXIC_WORDS[seed // 9 % 3],
        ][: 1 + seed % 2]
    return tokens


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (tokens, [token in TOXIC_WORDS for token in tokens])
        for tokens in map(example, range(600))
    ]
    rows += [(None, None), ([], []), (["one"], []), ([None], [True])]
    return fit_tagger(
        spark.createDataFrame(rows, "tokens ARRAY<STRING>, tags ARRAY<BOOLEAN>")
    )


def test_marginals_match_brute_force_enumeration():
    lengths = [1, 9, 2, 7, 8] * 12
    scores = np.random.default_rng(1).normal(0, 3, sum(lengths))
    chain = Chain(
        np.arange(len(scores))[None],
        np.concatenate([np.arange(length) == 0 for length in lengths]),
    )
    unary_marginals, pairwise_marginals = [], []
    for emission_scores in np.split(scores - 0.5, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(emission_scores))))
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(tag_sequences @ emission_scores + 1.7 * pairs.sum(1))
        unary_marginals += list(weights @ tag_sequences / weights.sum())
        pairwise_marginals += [0, *weights @ pairs / weights.sum()]
    assert np.allclose(
        Tagger(scores, -0.5, 1.7).marginals(chain),
        [unary_marginals, pairwise_marginals],
    )


def test_span_offsets_match_toxic_words(spark, tagger):
    texts = [
        f"é👋 {generate_text(30, 1)} GROBNIK, snarfle! {generate_text(30, 2)} blurgh",
        "Blurgh.",
        generate_text(100_000, 3) + " snarfle",
    ]
    for row, expected in zip(
        score_toxicity(documents(spark, enumerate(texts)), tagger).collect(),
        [["GROBNIK, snarfle", "blurgh"], ["Blurgh"], ["snarfle"]],
    ):
        assert [row.text[span.start : span.end] for span in row.toxic_spans] == expected
        assert (
            max(span.probability for span in row.toxic_spans) > 0.9
            and TOXICITY_THRESHOLD <= row.toxicity <= 1
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tagger):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ka"),
        (None, "ka"),
        (4, generate_text(100_000, 1)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (4, "grobnik"), (None, "snarfle")]),
        "toxicity",
        "row",
        "bytes",
    )
    clean_df = drop_toxic(input_df, tagger)
    assert clean_df.columns == input_df.columns and [
        row[:3] for row in clean_df.collect()
    ] == [(*r, "clutter") for r in clean_rows]
    assert [row.toxicity for row in score_toxicity(input_df, tagger).take(3)] == [
        0,
        0,
        0,
    ]
    assert score_toxicity(documents(spark, []), tagger).collect() == []


def test_infers_token_tags_from_document_labels(spark):
    texts = [" ".join(example(seed)) for seed in [*range(300), 0, 0, 0]]
    rows = [
        (doc_id, text, any(word in text for word in TOXIC_WORDS))
        for doc_id, text in enumerate(texts)
    ]
    tagged_rows = tag_tokens(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic BOOLEAN")
    ).collect()
    assert all(
        row.tags == [token in TOXIC_WORDS for token in row.tokens]
        for row in tagged_rows
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 1), (9, 1)]]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    input_df = documents(
        spark, [(1, generate_text(50, 1)), (2, "grobnik"), (3, None), (None, "snarfle")]
    )
    assert (
        drop_toxic(
            input_df,
            fit_from_documents(input_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
        ).count()
        == 4
    )


def test_precision_and_recall_on_held_out_sample_data(spark, large):
    scores = (
        toxicity_scores(spark, large)
        .join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id")
        .collect()
    )
    held_out = [row for row in scores if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.toxic for row in held_out)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
    assert math.isclose(len(held_out) / len(scores), 0.25, abs_tol=0.03)
