"""Queries that run each operator with its production settings on the full tables of a corpus folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label), each as
``<name>.parquet``. When an operator's output is as large as the corpus, the query returns digests instead.
"""

from pyspark.sql import DataFrame, SparkSession

from adlog.llm import (
    bpe,
    chats,
    decontamination,
    languages,
    near_duplicates,
    repeats,
    sharding,
    token_files,
    toxicity,
)
from adlog.llm.frames import TEXT_BYTES, VERSION, read_documents, read_table
from adlog.llm.similar_vectors import find_similar_vectors
from adlog.storage.scratch import create_result_folder

# Hold out 25% of the documents from all training so they can be used to evaluate model accuracy.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 <=> 2"

NUM_SHARDS = 16
END_OF_DOCUMENT = 1


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing all repeated substrings of at least 400 bytes.

    Passages of over 50 words are often shorter than that and are not removed. ``has_repeated_passage`` flags every
    document containing a repeated span of 51 words or 250 bytes, whether or not the span is removed.
    """
    key_expr = f"struct(bigint(doc_id) AS doc_id, {VERSION} AS version) AS document"
    documents = read_documents(spark, folder).selectExpr("doc_id", "text", key_expr)
    flagged_documents = repeats.documents_with_repeats(
        documents, repeats.PASSAGE_BYTES, min_words=repeats.PASSAGE_WORDS
    )
    cleaned = repeats.remove_repeats(documents, min_length=400)
    removed_bytes_expr = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    digests = cleaned.selectExpr(
        "document",
        "doc_id",
        f"length(kept_bytes) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    flags = flagged_documents.selectExpr(
        "struct(doc_id, version) AS document", "true AS mark"
    ).hint("merge")
    joined = digests.join(flags, "document", "left")
    return joined.selectExpr(
        "* EXCEPT (document, mark)", "mark IS NOT NULL AS has_repeated_passage"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing a verbatim or edited benchmark item, with the item and the match location."""
    return decontamination.find_leaks(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    metadata_exprs = [
        f"length({TEXT_BYTES}) + 1L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
    ]
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id", *metadata_exprs
    )
    assigned = sharding.assign_shards(documents, "doc_id", NUM_SHARDS)
    return assigned.selectExpr(
        *documents.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def token_file_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    output = output or create_result_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output, END_OF_DOCUMENT
    )
    reloaded = token_files.read_token_files(spark, output)
    return reloaded.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, formatted for training."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and an 80% Jaccard similarity threshold."""
    return near_duplicates.find_near_duplicates(
        read_documents(spark, folder), shingle_words=2, min_percent=80
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out split."""
    labels = read_table(spark, folder, "labels").filter(f"NOT {IS_HELD_OUT}")
    return toxicity.fit_from_documents(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    scored = toxicity.score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    prediction_exprs = [
        "toxicity AS score",
        f"int(toxicity >= {toxicity.TOXICITY_THRESHOLD}D) AS predicted",
        "toxic_spans",
    ]
    return scored.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", *prediction_exprs)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label, using a cosine similarity threshold of 0.93."""
    return find_similar_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.93
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out split."""
    documents = read_documents(spark, folder)
    predictions = languages.identify_languages(
        documents,
        languages.train_language_models(documents.filter(f"NOT {IS_HELD_OUT}")),
    )
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", *languages.PREDICTION_SCHEMA.names
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    decoded = bpe.decode_ids(bpe.encode_texts(read_documents(spark, folder)))
    digest_exprs = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return decoded.selectExpr("doc_id", "n_tokens", *digest_exprs)
