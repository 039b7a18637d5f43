"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "vé",
    "zor",
    "pha",
    "ni",
    "qu",
    "ül",
    "dra",
]


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def replace_random_words(text: str, count: int, seed: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), count), words(count, -seed)
    ):
        tokens[index] = word + "x"
    return " ".join(tokens)


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*column_names, "a.b c"))
    )
