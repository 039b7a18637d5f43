import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from adlog.llm.arrays import SpanHasher
from adlog.llm.characters import to_code_points
from adlog.llm.languages import (
    LanguageModels,
    hash_ngram_levels,
    identify_languages,
    train_language_models,
)
from adlog.llm.queries import document_languages
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

LANGUAGES = {
    "aa": ["ka", "lo", "mi", "ren", "vé"],
    "bb": ["sch", "ung", "ei", "tz", "lo"],
    "cc": ["да", "нет", "ко"],
}
LABELLED_SCHEMA = "text STRING, lang STRING"
TRAINING_ROWS = [
    (generate_text(40, seed, syllables), lang)
    for lang, syllables in LANGUAGES.items()
    for seed in range(300)
]


@pytest.fixture(scope="module")
def models(spark) -> LanguageModels:
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        ("123", "dd"),
        (generate_text(40, 1, ["xyz"]), None),
    ]
    return train_language_models(
        with_conflicting_columns(
            spark.createDataFrame(TRAINING_ROWS + edge_case_rows, LABELLED_SCHEMA),
            "gram",
            "held_back",
        )
    )


@pytest.fixture(scope="module")
def large_models(spark) -> LanguageModels:
    return train_language_models(
        spark.createDataFrame(TRAINING_ROWS, LABELLED_SCHEMA), max_grams=300
    )


def reference_cross_entropy(
    training_texts: list[str], text: str, order: int, alphabet_size: int
) -> float:
    def extract_ngrams(line: str) -> list[str]:
        padded = " " * (order - 1) + line + " "
        return [padded[i : i + order] for i in range(len(line) + 1)]

    counts = {
        order: Counter(
            ngram for line in training_texts for ngram in extract_ngrams(line)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def kneser_ney_probability(ngram: str) -> float:
        if not ngram:
            return 1 / alphabet_size
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = kneser_ney_probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -np.mean(
        [math.log2(kneser_ney_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropies_match_reference_implementation(models):
    text = "kalomi ungtz renq да"
    _, entropies = models.cross_entropies(
        pa.array([b"", "  Kalomi, UNGTZ 12 renq\n\nДа!".encode()])
    )
    texts_per_language = (
        [line for line, label in TRAINING_ROWS if label == lang] for lang in LANGUAGES
    )
    assert entropies[1] == pytest.approx(
        [
            reference_cross_entropy(lines, text, 4, models.alphabet)
            for lines in texts_per_language
        ]
    )


def test_broadcast_part_of_large_models_is_bounded_and_normalized(large_models):
    assert 0 < sum(len(model.grams) for model in large_models.models.values()) <= 300
    alphabet = [*{character for text, _ in TRAINING_ROWS for character in text}, "?"]
    for context in (" ka", "lo ", "zzz"):
        code_points, offsets = to_code_points(
            [context + character for character in alphabet]
        )
        levels = hash_ngram_levels(SpanHasher(code_points), offsets[1:] - 1, 4)
        assert large_models.models["aa"].probabilities(
            levels, large_models.alphabet
        ).sum() == pytest.approx(1)


def test_models_too_large_to_broadcast_match_broadcast_results(
    spark, models, large_models
):
    assert models.table is None and large_models.table is not None
    assert (
        large_models.limits == pytest.approx(models.limits)
        and large_models.sharpness == models.sharpness
    )

    syllable_sets = [*LANGUAGES.values(), ["wy", "ka"]]
    texts = [
        None,
        "",
        "12",
        "д",
        *(
            generate_text(30, seed, syllables)
            for syllables in syllable_sets
            for seed in (700, 701, 701)
        ),
    ]
    input_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "digest", "entropies", "score"
    )
    expected, actual = (
        identify_languages(input_df, language_models).orderBy("doc_id").toPandas()
        for language_models in (models, large_models)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=0)


def test_accepts_known_languages_and_rejects_unknown(spark, models):
    known = [
        (lang, generate_text(40, seed, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(500, 550)
    ]
    unknown = [
        ("other", generate_text(40, seed, ["wy", "ox", "ka", "jub"]))
        for seed in range(20)
    ]
    predictions = identify_languages(
        spark.createDataFrame(known + unknown, "truth STRING, text STRING"), models
    ).collect()
    assert all(
        row.lang_pred == row.truth and row.score > 0.99 for row in predictions[:150]
    )
    assert sum(row.rejected for row in predictions[:150]) < 15 and all(
        row.rejected for row in predictions[150:]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, models):
    mostly_bb_text = f"{generate_text(2_000, 1, LANGUAGES['aa'])} {generate_text(300_000, 1, LANGUAGES['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "д"),
        (None, "д"),
        (4, mostly_bb_text),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang", "bytes"),
        models,
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
    ]
    assert [
        (row.score, row.cross_entropy, row.rejected) for row in predictions[:3]
    ] == [(0, None, True)] * 3
    assert identify_languages(documents(spark, []), models).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_data_and_tied_scores(spark, rows, expected):
    trained_models = train_language_models(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "same")]), trained_models)
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_accuracy_on_held_out_sample_data(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, medium)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
