"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Tasks count the character n-grams of all training texts, from which Spark derives continuation counts, discounts
and back-off weights. Each language's model is a pair of sorted hash arrays. A text is assigned the language with
the lowest cross-entropy per character. A second set of models is trained without a 10% holdout and evaluated on it
to calibrate the confidence score and the cross-entropy rejection threshold.

Scoring always uses every n-gram. If the models are too large to broadcast, only their frequent contexts are broadcast,
and the remaining n-grams are scored by joining against the full model table. The result is the same either way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    get,
    lit,
    md5,
    unhex,
)

from adlog.llm.arrays import (
    SpanHasher,
    to_list_array,
    iter_chunks,
    from_list_array,
    lookup,
    sizes_to_offsets,
    mix64,
)
from adlog.llm.characters import to_code_points, decoded, fold_case
from adlog.llm.frames import (
    TEXT_BYTES,
    BroadcastModel,
    Stages,
    other_columns,
    to_spark_schema,
    stored,
    with_arrow_columns,
)
from adlog.operators.aggregates import stack, aggregate_by
from adlog.operators.joins import join_lookup

UNDETERMINED = "und"
SPACE = 0x20

MAX_LANGUAGES = 2_000
CHUNK_BYTES = 1 << 20
COUNTS_PER_TASK = 1 << 20

# Candidate inverse temperatures. Confidence is softmax(-cross_entropy * sqrt(length) * sharpness).
SHARPNESS_GRID = [2.0**power for power in range(-5, 3)]
MIN_CALIBRATION_TEXTS = 10

# Each language has one model trained on all texts and one that excludes the calibration holdout.
MODEL_KEY = ["complete", "lang"]

COUNTS_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        ("held_back", pa.bool_()),
        ("gram", pa.string()),
        ("count", pa.int64()),
    ]
)
ENTROPIES_SCHEMA = pa.schema(
    [("characters", pa.int64()), ("entropies", pa.list_(pa.float64()))]
)
PARTIAL_ENTROPIES_SCHEMA = ENTROPIES_SCHEMA.append(
    pa.field("open_grams", pa.list_(pa.string()))
)
PREDICTION_SCHEMA = pa.schema(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("cross_entropy", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


class Hashes(NamedTuple):
    """Dictionary-encoded hashes. Looking up only the sorted distinct values in a sorted array is much faster."""

    distinct: np.ndarray
    which: np.ndarray

    def look_up(
        self, keys: np.ndarray, values: np.ndarray, default: float
    ) -> np.ndarray:
        return lookup(keys, values, self.distinct, default)[self.which]


def hash_ngram_levels(
    hasher: SpanHasher, ends: np.ndarray, order: int
) -> list[tuple[Hashes, Hashes]]:
    """Hash the n-grams ending at ``ends``, and their contexts, for each length from 1 to ``order``."""

    def hash_spans(starts: np.ndarray, stops: np.ndarray) -> Hashes:
        return Hashes(*np.unique(hasher(starts, stops), return_inverse=True))

    return [
        (hash_spans(ends - size, ends), hash_spans(ends - size, ends - 1))
        for size in range(1, order + 1)
    ]


class TextNgrams(NamedTuple):
    """Normalized texts and the hash levels of their distinct n-grams; ``which`` maps each occurrence to its n-gram."""

    symbols: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    which: np.ndarray
    levels: list[tuple[Hashes, Hashes]]

    @classmethod
    def of(cls, texts: pa.BinaryArray, order: int) -> Self:
        symbols, ends, offsets = _normalize_texts(texts, order)
        hasher = SpanHasher(symbols)
        ngram_ids, distinct_ends = _index_distinct_ngrams(hasher, ends, order)
        return cls(
            symbols,
            ends,
            offsets,
            ngram_ids,
            hash_ngram_levels(hasher, distinct_ends, order),
        )


class CharacterModel(NamedTuple):
    """One language's model: discounted n-gram probabilities and context back-off weights, keyed by sorted hashes."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def probabilities(
        self, levels: list[tuple[Hashes, Hashes]], alphabet_size: int
    ) -> np.ndarray:
        """Return probabilities for the output of ``hash_ngram_levels``, interpolated up from a uniform distribution."""
        probability = 1 / alphabet_size
        for ngrams, contexts in levels:
            backoff_term = (
                contexts.look_up(self.contexts, self.backoff, 1.0) * probability
            )
            probability = (
                ngrams.look_up(self.grams, self.discounted, 0.0) + backoff_term
            )
        return probability


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models with calibrated cross-entropy thresholds (``limits``) and softmax ``sharpness``.

    If ``table`` is set, it holds the full models and ``models`` holds only their frequent contexts.
    """

    order: int
    alphabet: int
    models: dict[str, CharacterModel]
    limits: dict[str, float]
    sharpness: float = 1.0
    table: DataFrame | None = None

    def cross_entropies(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's character count (0 if it has no letters) and its bits per character under each model."""
        return self._entropies(TextNgrams.of(texts, self.order), True)

    def partial_entropies(
        self, texts: pa.BinaryArray, known_contexts: np.ndarray
    ) -> dict:
        """Score n-grams whose contexts are all in the sorted hashes ``known_contexts``; return the rest unscored."""
        ngrams = TextNgrams.of(texts, self.order)
        present = np.ones(len(known_contexts), bool)
        is_covered = np.logical_and.reduce(
            [
                contexts.look_up(known_contexts, present, False)
                for _, contexts in ngrams.levels
            ]
        )
        unscored_indices = np.flatnonzero(~is_covered[ngrams.which])
        unscored_strings = pa.array(
            _ngram_strings(
                ngrams.symbols, ngrams.ends[unscored_indices], self.order
            ).tolist(),
            pa.string(),
        )
        unscored_ngrams = to_list_array(
            unscored_strings, np.searchsorted(unscored_indices, ngrams.offsets)
        )
        return self.measure(*self._entropies(ngrams, is_covered)) | {
            "open_grams": unscored_ngrams
        }

    def _entropies(
        self, ngrams: TextNgrams, include_mask: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        char_counts = np.diff(ngrams.offsets)
        bits = np.zeros((len(char_counts), len(self.models)))
        for model_index, model in enumerate(self.models.values()):
            surprisal = (
                -np.log2(model.probabilities(ngrams.levels, self.alphabet))
                * include_mask
            )
            bits[char_counts > 0, model_index] = np.add.reduceat(
                surprisal[ngrams.which], ngrams.offsets[:-1][char_counts > 0]
            )
        return char_counts, bits / np.maximum(char_counts, 1)[:, None]

    def measure(self, char_counts: np.ndarray, entropies: np.ndarray) -> dict:
        offsets = sizes_to_offsets([len(self.models)] * len(char_counts))
        return {
            "characters": char_counts,
            "entropies": to_list_array(entropies.ravel(), offsets),
        }

    def predict(self, char_counts: np.ndarray, entropies: np.ndarray) -> dict:
        if not self.models:
            return dict(
                zip(
                    PREDICTION_SCHEMA.names,
                    (
                        [value] * len(char_counts)
                        for value in (UNDETERMINED, 0.0, None, True)
                    ),
                )
            )
        best_index = entropies.argmin(1)
        min_entropy = entropies.min(1)
        is_blank = char_counts == 0
        softmax_weights = np.exp(
            self.sharpness
            * np.sqrt(char_counts)[:, None]
            * (min_entropy[:, None] - entropies)
        )
        thresholds = np.array([self.limits.get(lang, math.inf) for lang in self.models])
        return {
            "lang_pred": np.where(
                is_blank, UNDETERMINED, np.array(list(self.models), object)[best_index]
            ),
            "score": np.where(is_blank, 0, 1 / softmax_weights.sum(1)),
            "cross_entropy": pa.array(min_entropy, mask=is_blank),
            "rejected": is_blank | (min_entropy > thresholds[best_index]),
        }


def train_language_models(
    documents: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    rejection_rate: float = 0.01,
) -> LanguageModels:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    At most ``max_grams`` n-grams are broadcast. Larger models are also backed by a table in the shared directory,
    which adds joins but does not change results. About ``rejection_rate`` of a language's own texts will be rejected,
    or none if it has too few texts to calibrate. Without training data, every prediction is "und".
    """
    texts = documents.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang",
        "pmod(xxhash64(text), 10) = 0 AS held_back",
        f"{TEXT_BYTES} AS bytes",
    )
    with Stages(documents.sparkSession) as stages:
        partial_counts = texts.mapInArrow(
            partial(_count_ngrams, order=order), to_spark_schema(COUNTS_SCHEMA)
        )
        model_counts = partial_counts.selectExpr(
            "*", "explode(if(held_back, array(true), array(true, false))) AS complete"
        )
        counts = stages.stage(
            aggregate_by(
                model_counts, ["complete", "lang", "gram"], "sum(count) AS count"
            ),
            "counts",
        )
        num_languages, num_symbols = counts.selectExpr(
            "count(DISTINCT lang)", "count(DISTINCT right(gram, 1))"
        ).first()
        if num_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {num_languages} values; at most {MAX_LANGUAGES} are supported"
            )
        ngrams = stages.stage(_add_continuation_counts(counts, order), "grams")
        if ngrams.filter("complete").count() <= max_grams:
            table, entries = None, _kneser_ney(ngrams).drop("context").toArrow()
        else:
            table = stored(_kneser_ney(ngrams), "language-models")
            entries = _prune_model_table(table, counts, order, max_grams).toArrow()

    def build_models(complete: bool) -> LanguageModels:
        model_entries = entries.filter(pc.field("complete") == complete)
        languages = sorted(model_entries["lang"].unique().to_pylist())
        models_by_lang = {
            lang: _build_character_model(model_entries.filter(pc.field("lang") == lang))
            for lang in languages
        }
        model_table = (
            None if table is None else table.filter(col("complete") == complete)
        )
        return LanguageModels(
            order, num_symbols + 1, models_by_lang, {}, table=model_table
        )

    return replace(
        build_models(True),
        **_fit_calibration(
            build_models(False), texts.filter("held_back"), rejection_rate
        ),
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on each row's full ``text``.

    ``score`` is the confidence, from 0 to 1, relative to the other trained languages; ``rejected`` flags texts that
    fit even the best language poorly. Ties are broken alphabetically. A text that is null or has no letters is
    "und", scores 0 and is rejected. Rows are scored independently, so duplicates and null ids have no effect.
    Existing columns with these four names are replaced, and empty input gives an empty result.
    """
    return _score_texts(documents, models, LanguageModels.predict, PREDICTION_SCHEMA)


def _score_texts(
    df: DataFrame,
    models: LanguageModels,
    report: Callable[..., dict],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns that ``report``, a ``LanguageModels`` method, computes from text lengths and cross-entropies."""
    broadcast_models = BroadcastModel(df.sparkSession, replace(models, table=None))

    def score_single_pass(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_models = broadcast_models.load()
        return (
            report(local_models, *local_models.cross_entropies(chunk["bytes"]))
            for chunk in chunks
        )

    def compute_partial_scores(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_models = broadcast_models.load()
        known_contexts = np.unique(
            np.concatenate([model.contexts for model in local_models.models.values()])
        )
        return (
            local_models.partial_entropies(chunk["bytes"], known_contexts)
            for chunk in chunks
        )

    def finalize_scores(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_models = broadcast_models.load()
        for chunk in chunks:
            entropies, _ = from_list_array(chunk["entropies"])
            yield report(
                local_models,
                chunk["characters"].to_numpy(),
                entropies.reshape(len(chunk), -1),
            )

    if models.table is None:
        return with_arrow_columns(
            df, [f"{TEXT_BYTES} AS bytes"], score_single_pass, schema, CHUNK_BYTES
        )

    digest = unhex(md5(expr(TEXT_BYTES)))
    join_key = f"digest_{uuid4().hex}"
    with Stages(df.sparkSession) as stages:
        partial_scores = with_arrow_columns(
            df.select("text"),
            [f"{TEXT_BYTES} AS bytes"],
            compute_partial_scores,
            PARTIAL_ENTROPIES_SCHEMA,
            CHUNK_BYTES,
        )
        partial_scores = stages.stage(
            partial_scores.withColumn("digest", digest)
            .drop("text")
            .dropDuplicates(["digest"]),
            "entropies",
        )
        results = with_arrow_columns(
            _complete_entropies(partial_scores, models, stages),
            ["entropies", "characters"],
            finalize_scores,
            schema,
        )
        results = stored(
            results.select(col("digest").alias(join_key), *schema.names), "languages"
        )
    return join_lookup(
        df.select(*other_columns(df, schema.names), digest.alias(join_key)),
        results,
        [join_key],
    ).drop(join_key)


def _complete_entropies(
    partial_scores: DataFrame, models: LanguageModels, stages: Stages
) -> DataFrame:
    """Add the contribution of each text's unscored n-grams (``open_grams``) to its partial ``entropies``."""
    text_keys = ["digest", "characters"]
    ngram_counts = aggregate_by(
        partial_scores.selectExpr(*text_keys, "explode(open_grams) AS whole"),
        [*text_keys, "whole"],
        "count(*) AS uses",
    )
    surprisals = stages.stage(
        _compute_surprisals(ngram_counts.select("whole").distinct(), models, stages),
        "surprises",
    )
    contribution_expr = "posexplode(transform(bits, each -> each * uses / characters)) AS (place, share)"
    remaining_scores = join_lookup(ngram_counts, surprisals, ["whole"]).selectExpr(
        *text_keys, contribution_expr
    )
    contributions = remaining_scores.union(
        partial_scores.selectExpr(*text_keys, "posexplode(entropies)")
    )
    totals = aggregate_by(contributions, [*text_keys, "place"], "sum(share) AS entropy")
    return aggregate_by(
        totals,
        text_keys,
        "sort_array(collect_list(struct(place, entropy))).entropy AS entropies",
    )


def _compute_surprisals(
    ngrams: DataFrame, models: LanguageModels, stages: Stages
) -> DataFrame:
    """Compute the per-language surprisal (``bits``) of each n-gram (``whole``), interpolated from the full model table."""
    lookup_exprs = []
    probability_expr = f"1D / {models.alphabet}"
    for size in range(1, models.order + 1):
        for is_context in (False, True):
            ngram_expr = f"left(right(whole, {size}), {size - is_context})"
            lookup_exprs.append(
                f"struct({size} AS size, {is_context} AS is_context, {ngram_expr} AS gram)"
            )
        discounted_expr = (
            f"coalesce(max(value) FILTER (WHERE size = {size} AND NOT is_context), 0)"
        )
        backoff_expr = (
            f"coalesce(max(value) FILTER (WHERE size = {size} AND is_context), 1)"
        )
        probability_expr = f"{discounted_expr} + {backoff_expr} * ({probability_expr})"

    join_keys = ["is_context", "gram"]
    entries = stages.stage(
        aggregate_by(
            models.table, join_keys, "collect_list(struct(lang, value)) AS by_lang"
        ),
        "entries",
    )
    lookups = ngrams.selectExpr("whole", f"inline(array({', '.join(lookup_exprs)}))")
    matched_entries = join_lookup(lookups, entries, join_keys).selectExpr(
        "whole", "size", "is_context", "inline(by_lang)"
    )
    surprisals = aggregate_by(
        matched_entries, ["whole", "lang"], f"-log2({probability_expr}) AS bits"
    )
    return aggregate_by(
        surprisals,
        ["whole"],
        "sort_array(collect_list(struct(lang, bits))).bits AS bits",
    )


def _normalize_texts(
    texts: pa.BinaryArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase letters, with one space after each word and ``order - 1`` before each text.

    Return the symbols, the end position of each n-gram, and each text's offset into those positions.
    """
    code_points, starts = to_code_points(
        [text if any(map(str.isalpha, text)) else "" for text in decoded(texts)]
    )
    letters = fold_case(code_points, "LM")
    symbol_indices = np.flatnonzero((letters > 0) | (np.roll(letters, 1) > 0))
    offsets = np.searchsorted(symbol_indices, starts)
    symbols = np.insert(
        np.maximum(letters[symbol_indices], SPACE), offsets[:-1].repeat(order - 1), 0
    )
    return np.maximum(symbols, SPACE), np.flatnonzero(symbols) + 1, offsets


def _index_distinct_ngrams(
    hasher: SpanHasher, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the n-grams; return each occurrence's id and one representative end position per id."""
    encoded = pc.dictionary_encode(pa.array(mix64(hasher.sliding(order)[ends - order])))
    ngram_ids = encoded.indices.to_numpy()
    distinct_ends = np.empty(len(encoded.dictionary), np.int64)
    distinct_ends[ngram_ids] = ends
    return ngram_ids, distinct_ends


def _ngram_strings(symbols: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    return symbols[ends[:, None] - np.arange(order, 0, -1)].view(f"U{order}").ravel()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams with map-side aggregation, flushing the buffer as it fills to bound memory use."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(COUNTS_SCHEMA.names[:3], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(COUNTS_SCHEMA.names)

    buffer = [COUNTS_SCHEMA.empty_table()]
    for chunk in iter_chunks(batches, "bytes", CHUNK_BYTES):
        groups = (
            pa.table(chunk)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([("bytes", "list")])
        )
        for lang, is_holdout, texts in zip(*groups.columns):
            symbols, ends, _ = _normalize_texts(texts.values, order)
            ngram_ids, distinct_ends = _index_distinct_ngrams(
                SpanHasher(symbols), ends, order
            )
            ngrams = _ngram_strings(symbols, distinct_ends, order)
            labels = pa.repeat(lang, len(ngrams)), pa.repeat(is_holdout, len(ngrams))
            buffer.append(
                pa.table(
                    [*labels, ngrams, np.bincount(ngram_ids)], schema=COUNTS_SCHEMA
                )
            )
        if sum(map(len, buffer)) > COUNTS_PER_TASK:
            yield from sum_counts(buffer).to_batches()
            buffer = buffer[:1]
    yield from sum_counts(buffer).to_batches()


def _add_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add every suffix of the highest-order n-grams, counted by its number of distinct preceding characters."""
    levels = [counts]
    for _ in range(order - 1):
        levels.append(
            aggregate_by(
                levels[-1],
                [*MODEL_KEY, "substring(gram, 2) AS gram"],
                "count(*) AS count",
            )
        )
    return stack(levels).selectExpr(
        "*", "length(gram) AS size", "left(gram, length(gram) - 1) AS context"
    )


def _kneser_ney(ngrams: DataFrame) -> DataFrame:
    """Build the model table, where ``value`` is an n-gram's discounted probability or a context's back-off weight."""
    discount_expr = "(count_if(count = 1) + 1) / (count_if(count = 1) + 2 * count_if(count = 2) + 2) AS discount"
    discounts = broadcast(aggregate_by(ngrams, [*MODEL_KEY, "size"], discount_expr))
    discounted_counts = ngrams.join(discounts, [*MODEL_KEY, "size"]).selectExpr(
        "*", "count - discount AS mass"
    )
    context_keys = [*MODEL_KEY, "context"]
    totals = aggregate_by(
        discounted_counts, context_keys, "sum(count) AS total", "sum(mass) AS spent"
    )
    probabilities = discounted_counts.join(totals, context_keys).selectExpr(
        *context_keys, "false AS is_context", "gram", "mass / total AS value"
    )
    return probabilities.union(
        totals.selectExpr(*context_keys, "true", "context AS gram", "1 - spent / total")
    )


def _prune_model_table(
    table: DataFrame, counts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Return all languages' entries for the most frequent contexts, limited to ``max_grams`` n-grams."""
    contexts_expr = f"explode(transform(sequence(0, {order - 1}), n -> right(left(gram, {order - 1}), n))) AS context"
    context_counts = counts.filter("complete").selectExpr("count", contexts_expr)
    binned = table.join(
        aggregate_by(context_counts, ["context"], "int(8 * log2(sum(count))) AS grade"),
        "context",
    )
    bin_sizes = aggregate_by(
        binned.filter("complete AND NOT is_context"), ["grade"], "count(*) AS size"
    )
    bins_within_limit = bin_sizes.selectExpr(
        "grade", "sum(size) OVER (ORDER BY grade DESC) AS held"
    ).filter(f"held <= {max_grams}")
    min_bin = bins_within_limit.selectExpr("min(grade)").first()[0]
    if min_bin is None:
        raise ValueError(f"max_grams of {max_grams} does not even hold the alphabets")
    return binned.filter(f"grade >= {min_bin}").drop("context", "grade")


def _build_character_model(entries: pa.Table) -> CharacterModel:
    arrays = []
    for is_context in (False, True):
        subset = entries.filter(pc.field("is_context") == is_context)
        code_points, starts = to_code_points(subset["gram"].to_pylist())
        hashes = SpanHasher(code_points)(starts[:-1], starts[1:] - 1)
        sort_indices = np.argsort(hashes)
        arrays += [hashes[sort_indices], subset["value"].to_numpy()[sort_indices]]
    return CharacterModel(*arrays)


def _fit_calibration(
    models: LanguageModels, holdout: DataFrame, rejection_rate: float
) -> dict:
    """Fit the rejection thresholds and the sharpness that minimizes log loss, using texts held out from ``models``."""
    if not models.models:
        return {}
    true_lang_entropy = get(
        "entropies",
        (array_position(lit(list(models.models)), col("lang")) - 1).cast("int"),
    )
    labelled = holdout.selectExpr("lang", "bytes AS text")
    scored = _score_texts(
        labelled, models, LanguageModels.measure, ENTROPIES_SCHEMA
    ).withColumn("own", true_lang_entropy)
    loss_exprs = (
        f"sum(ln(aggregate(entropies, 0D, (sum, each) -> sum + exp(least({sharpness} * sqrt(characters) * (own - each), 20)))))"
        for sharpness in SHARPNESS_GRID
    )
    lang_stats = aggregate_by(
        scored.filter("characters > 0 AND own IS NOT NULL"),
        ["lang"],
        "count(*) AS texts",
        f"percentile_approx(own, {1 - rejection_rate}) AS highest",
        f"array({', '.join(loss_exprs)}) AS losses",
    ).collect()
    if not lang_stats:
        return {}
    return {
        "limits": {
            row.lang: row.highest
            for row in lang_stats
            if row.texts >= MIN_CALIBRATION_TEXTS
        },
        "sharpness": SHARPNESS_GRID[
            np.sum([row.losses for row in lang_stats], 0).argmin()
        ],
    }
