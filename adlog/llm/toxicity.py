"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity.

The tagger trains on token-level labels. If only document-level labels are available, ``tag_tokens`` derives weak
token labels from them. Training uses a bounded sample; scoring reads every text in full and needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from adlog.llm import crf
from adlog.llm.arrays import (
    to_list_array,
    iter_chunks,
    from_list_array,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from adlog.llm.characters import find_words, words_from_tokens
from adlog.llm.crf import Chain, Tagger
from adlog.llm.frames import (
    TEXT_BYTES,
    BroadcastModel,
    Stages,
    stored,
    with_arrow_columns,
)
from adlog.operators.aggregates import aggregate_by
from adlog.session import get_parallelism

TOXICITY_THRESHOLD = 0.3
# Marginals below this are treated as noise, which would otherwise accumulate in long texts.
EVIDENCE = 0.1

SAMPLE_DOCUMENTS = 4_000
SAMPLE_BYTES = 12 << 20
WORDS_PER_BATCH = 20_000
CALIBRATION_PENALTY = 0.3
NEWTON_STEPS = 30

# A cue is a word or a prefix. Its strength is its log-scaled count in toxic documents minus that in non-toxic ones.
MIN_STEM = 4
MIN_STRENGTH = 4.5
MIN_TOXIC_DOCUMENTS = 2
MIN_TOXIC_SHARE = 0.4
# Minimum strength of a cue relative to the document's strongest cue, averaged over the toxic documents it occurs in.
MIN_STANDING = 0.4

SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]
)
SCORES_SCHEMA = pa.schema(
    [("toxicity", pa.float64()), ("toxic_spans", pa.list_(SPAN_TYPE))]
)


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic regression weights that map a text's marginals to its score."""

    tagger: Tagger
    calibration: np.ndarray


def fit_from_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a tagger from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Whole documents are sampled in id hash order, up to ``max_documents`` and ``max_bytes``, with each class capped
    at half of both limits. Null ids, labels and texts are skipped, and a document with conflicting labels counts
    as toxic. Without toxic examples, the tagger flags nothing.
    """
    doc_labels = aggregate_by(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL"),
        ["doc_id"],
        "max(toxic) > 0 AS toxic",
    )
    class_samples = (
        doc_labels.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents // 2)
        for condition in ("toxic", "!toxic")
    )
    class_bytes = max_bytes // 2
    with Stages(documents.sparkSession) as stages:
        sampled_labels = broadcast(DataFrame.union(*class_samples))
        labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        texts = aggregate_by(
            labelled.filter(f"octet_length(text) <= {class_bytes}"),
            ["doc_id", "toxic"],
            "min(text) AS text",
        )
        sample = stages.stage(
            texts.selectExpr("*", "octet_length(text) AS size"), "sample"
        )
        cumulative_size = (
            "sum(size) OVER (PARTITION BY toxic ORDER BY xxhash64(doc_id)) AS so_far"
        )
        within_budget = broadcast(
            sample.selectExpr("doc_id", cumulative_size).filter(
                f"so_far <= {class_bytes}"
            )
        )
        return fit_tagger(
            tag_tokens(sample.join(within_budget, "doc_id", "left_semi")),
            max_tokens=max_bytes,
        )


def tag_tokens(labelled: DataFrame) -> DataFrame:
    """Convert documents (unique ``doc_id``, ``text``, boolean ``toxic``) into ``tokens`` with boolean ``tags``.

    A token in a toxic document is tagged if it matches a cue: a word or prefix that occurs mainly in toxic documents.
    Rare words can pass that test by chance, as can every word of a duplicated toxic document. These false positives
    are filtered out because they are much weaker than the strongest cue of the documents they occur in.
    """
    tokens_expr = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0) AS tokens"
    repartitioned = labelled.repartition(
        get_parallelism(labelled.sparkSession), "doc_id"
    )
    tokens = repartitioned.selectExpr("doc_id", "toxic", tokens_expr)
    with Stages(labelled.sparkSession) as stages:
        exploded = tokens.selectExpr("doc_id", "toxic", "explode(tokens) AS token")
        occurrences = exploded.selectExpr(
            "doc_id", "toxic", f"explode({_extract_cues('token')}) AS cue"
        )
        weights = stages.stage(
            aggregate_by(
                occurrences, ["doc_id", "toxic", "cue"], "1 + ln(count(*)) AS weight"
            ),
            "cues",
        )
        cues = aggregate_by(
            weights,
            ["cue"],
            "count_if(toxic) AS hits",
            "count(*) AS texts",
            "sum(if(toxic, weight, -weight)) AS strength",
        ).filter(
            f"hits >= greatest({MIN_TOXIC_DOCUMENTS}, {MIN_TOXIC_SHARE} * texts) AND strength >= {MIN_STRENGTH}"
        )
        relative_strength = (
            "strength / max(strength) OVER (PARTITION BY doc_id) AS standing"
        )
        candidates = (
            weights.filter("toxic")
            .join(cues, "cue")
            .selectExpr("doc_id", "cue", relative_strength)
        )
        strong_cues = aggregate_by(
            candidates, ["cue"], "avg(standing) AS usual"
        ).filter(f"usual >= {MIN_STANDING}")
        doc_cues = aggregate_by(
            candidates.join(strong_cues, "cue"), ["doc_id"], "collect_list(cue) AS cues"
        )
        tags_expr = f"transform(tokens, token -> cues IS NOT NULL AND arrays_overlap({_extract_cues('token')}, cues)) AS tags"
        return stored(
            tokens.join(doc_cues, "doc_id", "left").selectExpr(
                "doc_id", "tokens", tags_expr
            ),
            "tagged",
        )


def fit_tagger(examples: DataFrame, max_tokens: int = 2_000_000) -> ToxicityModel:
    """Fit a tagger on ``tokens``, an array of words, and ``tags``, a parallel boolean array marking the toxic ones.

    If the input exceeds ``max_tokens`` tokens, whole examples are sampled by hash down to roughly that many.
    Examples whose arrays are null, contain nulls or differ in length are skipped.
    """
    is_valid = "size(tokens) = size(tags) AND size(array_compact(tokens)) + size(array_compact(tags)) = 2 * size(tags)"
    valid = examples.filter(is_valid).selectExpr(
        "tokens", "tags", "xxhash64(tokens, tags) AS draw"
    )
    fraction = max_tokens / (valid.selectExpr("sum(size(tokens))").first()[0] or 1)
    sample = (
        valid.filter(f"shiftrightunsigned(draw, 11) / {1 << 53} < {fraction}")
        .toArrow()
        .sort_by("draw")
    )

    batches, bounds = [], []
    for chunk in iter_chunks(sample.to_batches(), "tokens", WORDS_PER_BATCH):
        tags, offsets = from_list_array(chunk["tags"])
        if len(tags):
            batches.append(
                (
                    Chain.of(
                        words_from_tokens(
                            chunk["tokens"].flatten().to_pylist(), offsets
                        )
                    ),
                    tags,
                )
            )
            bounds.append(offsets)
    tagger = crf.train(batches)
    features = [
        _calibration_features(tagger.marginals(chain)[0], offsets)
        for (chain, _), offsets in zip(batches, bounds)
    ]
    labels = [
        np.diff(sizes_to_offsets(tags)[offsets]) > 0
        for (_, tags), offsets in zip(batches, bounds)
    ]
    return ToxicityModel(tagger, _fit_calibration(features, labels))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    span_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_spans``, computed over the full ``text``.

    The score combines the expected number of toxic words, their share of the text, and the maximum marginal. A span
    is a run of words whose marginals reach ``span_threshold``, given as character offsets ``start`` and ``end`` and
    its highest ``probability``. A text that is null or has no words scores 0. Rows are scored independently, so
    duplicates and null ids have no effect. Existing output columns are replaced, and empty input gives empty output.
    """
    broadcast_model = BroadcastModel(documents.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        local_model = broadcast_model.load()
        return (
            _score_texts(local_model, batch["bytes"], span_threshold)
            for batch in batches
        )

    return with_arrow_columns(
        documents, [f"{TEXT_BYTES} AS bytes"], score_batches, SCORES_SCHEMA
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    scored = score_toxicity(documents.selectExpr("struct(*) AS row", "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def _extract_cues(token: str) -> str:
    prefixes = (
        f"left({token} || ' ', {length})"
        for length in crf.PREFIX_LENGTHS
        if length >= MIN_STEM
    )
    return f"array_distinct(array({token} || ' ', {', '.join(prefixes)}))"


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, and log-scaled expected toxic word count, percentage and max marginal."""
    text_index = parent_indices(offsets)
    sizes = np.diff(offsets)
    expected = np.bincount(text_index, marginals * (marginals >= EVIDENCE), len(sizes))
    max_marginal = np.zeros(len(sizes))
    np.maximum.at(max_marginal, text_index, marginals)
    percentage = 100 * expected / np.maximum(sizes, 1)
    return np.stack(
        [
            np.ones(len(sizes)),
            np.log1p(expected),
            np.log1p(percentage),
            -np.log(1.0001 - max_marginal),
        ],
        1,
    )


def _fit_calibration(
    feature_batches: list[np.ndarray], label_batches: list[np.ndarray]
) -> np.ndarray:
    """Fit logistic regression by Newton's method. Synthetic negatives keep scores low for texts without evidence."""
    negatives = _calibration_features(np.zeros(0), np.zeros(11, np.int64))
    inputs = np.vstack([negatives, *feature_batches])
    labels = np.concatenate([np.zeros(len(negatives)), *label_batches])
    weights = np.zeros(inputs.shape[1])
    penalty = CALIBRATION_PENALTY * np.eye(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def _score_texts(
    model: ToxicityModel, texts: pa.BinaryArray, span_threshold: float
) -> dict:
    words = find_words(texts)
    marginals, _ = model.tagger.marginals(Chain.of(words))
    scores = 1 / (
        1 + np.exp(-_calibration_features(marginals, words.offsets) @ model.calibration)
    )

    flagged = np.flatnonzero(marginals >= span_threshold)
    runs = run_offsets(
        parent_indices(words.offsets)[flagged], flagged - np.arange(len(flagged))
    )
    first = flagged[runs[:-1]]
    last = flagged[runs[1:] - 1]
    starts, ends = words.places()
    max_marginals = np.maximum.reduceat(marginals[flagged], runs[:-1])
    spans = pa.StructArray.from_arrays(
        [starts[first], ends[last], max_marginals], type=SPAN_TYPE
    )
    return {
        "toxicity": np.where(np.diff(words.offsets) > 0, scores, 0),
        "toxic_spans": to_list_array(spans, np.searchsorted(first, words.offsets)),
    }
