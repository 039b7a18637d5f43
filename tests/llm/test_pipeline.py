import pytest

import corpus_pipeline
from adlog.llm.bpe import encode_texts
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
ITEM = generate_text(20, 1)
PASSAGE = generate_text(55, 2)
ORIGINAL = generate_text(300, 3)

# "grobnik" is a synthetic placeholder for a toxic word.
CLEAN_DOCS = {
    **{doc_id: generate_text(80, 100 + doc_id) for doc_id in range(60)},
    60: None,
    61: "",
    62: generate_text(60_000, 4),
    None: generate_text(80, 5),
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(40, doc_id)} grobnik {generate_text(40, -doc_id - 1000)}"
    for doc_id in range(200, 240)
}
INJECTED_DOCS = {
    300: ORIGINAL,
    301: ORIGINAL,
    302: replace_random_words(ORIGINAL, 2, 6),
    303: f"{generate_text(80, 7)}.{PASSAGE}",
    304: f"{PASSAGE}!{generate_text(80, 8)}",
    305: PASSAGE,
    306: f"{generate_text(80, 9)} {replace_random_words(ITEM, 2, 10)}",
}


def table(spark, texts: dict):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, CORPUS_SCHEMA),
        "toxicity",
        "kept",
        "removed_spans",
        "version",
        "row",
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id in range(50)] + [
        (doc_id, 1) for doc_id in range(200, 235)
    ]
    table(spark, CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus):
    expected_docs = CLEAN_DOCS | {
        300: ORIGINAL,
        303: f"{generate_text(80, 7)}.",
        304: f"!{generate_text(80, 8)}",
    }
    expected_df = encode_texts(table(spark, expected_docs)).drop("text")
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.dtypes == expected_df.dtypes
    assert {row.doc_id: row for row in result_df.collect()} == {
        row.doc_id: row for row in expected_df.collect()
    }


def test_removes_repeats_over_fifty_words_regardless_of_word_length(spark, corpus):
    over_limit, at_limit = (
        " ".join((letters * 8)[:count])
        for letters, count in (("abcdéfg", 51), ("hijklmn", 50))
    )
    unique_text = " ".join(map(str, range(70)))
    texts = {
        1: f"één.{over_limit}",
        2: f"{over_limit}!two",
        3: "three" + " an" * 60,
        4: over_limit,
    }
    unchanged_texts = {
        5: f"five {at_limit}",
        6: f"{at_limit} six",
        7: unique_text,
        8: None,
    }
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, texts | unchanged_texts), corpus
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: "één.",
        2: "!two",
        3: "three ",
    } | unchanged_texts


def test_stages_preserve_schema_on_empty_input(spark, corpus):
    empty_df = table(spark, {})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, corpus)
        assert result_df.dtypes == empty_df.dtypes and result_df.collect() == []
