"""Corpus pipeline: remove toxic documents, near-duplicates, repeated passages and benchmark leaks, then tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus folder containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts are treated as clean, pass every stage and produce no tokens. Long texts are not truncated.
Extra columns are passed through regardless of name or content, and empty input produces empty output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from adlog.llm import bpe, decontamination, near_duplicates, repeats, toxicity
from adlog.llm.frames import read_documents, read_table, stored
from adlog.llm.queries import train_toxicity_model
from adlog.llm.repeats import PASSAGE_BYTES, PASSAGE_WORDS


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows that share an id are kept or dropped together."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and update ``n_chars``. Drop documents left blank by the removal."""
    struct_name = f"row_{uuid4().hex}"
    passthrough = (
        struct("*").withField("text", lit(None).cast("string")).alias(struct_name)
    )
    deduped_df = repeats.remove_repeats(
        docs.select(passthrough, "doc_id", "text"),
        PASSAGE_BYTES,
        min_words=PASSAGE_WORDS,
    )
    is_modified = size("removed_spans") > 0
    updated_row = col(struct_name).withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col(struct_name)["n_chars"]),
        )
    return (
        deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
        .select(updated_row.alias(struct_name))
        .select(f"{struct_name}.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return bpe.encode_texts(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's output as Parquet to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
