"""Skew-tolerant joins, and a Bloom filter that drops non-matching rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from adlog.operators.aggregates import aggregate_by
from adlog.operators.sizing import estimate_size_bytes, measure_size_bytes
from adlog.storage.scratch import checkpoint

# Planner estimates count compressed bytes, so they get a lower broadcast threshold than measured sizes.
MAX_ESTIMATED_BYTES = 8 << 20
MAX_MEASURED_BYTES = 64 << 20

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 100_000

# The Bloom filter has at most this many 64-bit words, and stays selective up to about 16 keys per word.
FILTER_WORDS = 1 << 21
FILTER_CAPACITY = 16 * FILTER_WORDS
# Sizing the filter at this density keeps the false positive rate below 1%.
BLOOM_KEYS_PER_WORD = 4
MIN_BLOOM_WORDS = 1 << 14


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup``, which has one row per key.

    The lookup is broadcast only if it passes a size check; otherwise a shuffle join is used, with the skewed
    keys salted. ``how`` must be an inner, left, left semi or left anti join.
    """
    if estimate_size_bytes(lookup) > MAX_ESTIMATED_BYTES:
        lookup = checkpoint(lookup)
        if measure_size_bytes(lookup) > MAX_MEASURED_BYTES:
            return _salted_join(df, lookup, list(key), how)
    return df.join(broadcast(lookup), list(key), how)


def bloom_prefilter(
    df: DataFrame,
    build_df: DataFrame,
    key: Sequence[str],
    expected_rows: int = FILTER_CAPACITY,
) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``build_df``, plus some false positives, without shuffling ``df``.

    Use this before an exact join or filter; it never changes that step's result. The keys of ``build_df`` are
    inserted into a bounded-size Bloom filter, so saturation only raises the false positive rate. The key's SQL
    expressions must have the same types on both sides.

    ``expected_rows`` is the approximate row count of ``build_df``. It keeps the broadcast small, since a heavily
    oversized filter stores one row per key.
    """
    num_words = min(
        max(expected_rows // BLOOM_KEYS_PER_WORD, MIN_BLOOM_WORDS), FILTER_WORDS
    )
    hash_expr = f"xxhash64({', '.join(key)}) AS key_hash"
    word_expr = f"pmod(key_hash, {num_words}) AS filter_word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = aggregate_by(
        build_df.selectExpr(hash_expr),
        [word_expr],
        f"bit_or({mask_expr}) AS filter_bits",
    )
    probed = (
        df.selectExpr("*", hash_expr)
        .selectExpr("*", word_expr)
        .join(broadcast(bloom_filter), "filter_word")
    )
    return probed.filter(f"({mask_expr}) & ~filter_bits = 0").drop(
        "key_hash", "filter_word", "filter_bits"
    )


def bloom_prefilter_if_small(
    df: DataFrame, build_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``bloom_prefilter`` if ``build_df`` fits the filter's capacity; otherwise return ``df`` unchanged.

    ``build_df`` should be cheap to count.
    """
    return (
        bloom_prefilter(df, build_df, key)
        if build_df.count() <= FILTER_CAPACITY
        else df
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join with the most skewed keys salted in proportion to their row counts, replicating only their lookup rows."""
    salt_ranges = aggregate_by(
        df, key, f"int(count(*) DIV {ROWS_PER_SALT}) AS last_salt"
    ).filter("last_salt > 0")
    skewed_keys = broadcast(
        checkpoint(salt_ranges.orderBy(desc("last_salt")).limit(MAX_SALTED_KEYS))
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return input_df.join(skewed_keys, key, "left").selectExpr(
            "* EXCEPT (last_salt)", f"{salt_expr} AS salt"
        )

    salted = with_salt(df, "coalesce(pmod(hash(*), last_salt + 1), 0)")
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(last_salt, 0)))"
    )
    return salted.join(replicated_lookup.hint("merge"), [*key, "salt"], how).drop(
        "salt"
    )
