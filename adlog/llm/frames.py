"""Shared Spark helpers for reading tables, staging results, and joining findings back to documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from adlog.llm.arrays import CHUNK_BYTES, iter_chunks
from adlog.operators.joins import join_lookup, bloom_prefilter_if_small
from adlog.operators.sizing import estimate_size_bytes
from adlog.storage.scratch import Scratch

# The text as UTF-8 bytes, with null treated as empty.
TEXT_BYTES = "coalesce(binary(text), X'')"

# The join key includes this content hash, so rows with null or duplicate ids don't match each other's findings.
VERSION = "xxhash64(text)"
DOCUMENT_KEY = ["doc_id", "version"]

MIN_SPLIT_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


class Stages(Scratch):
    """Scratch space that cleans up shuffle files after each table is written, since they hold copies of the corpus."""

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage(df, label)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


class BroadcastModel:
    """Broadcast wrapper for a model of bounded size. Unlike a plain broadcast, it also serializes the model's classes."""

    def __init__(self, spark: SparkSession, model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self):
        return cloudpickle.loads(self._pickled.value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory. The table is not cleaned up, so the caller can read it later."""
    return Stages(df.sparkSession).stage(df, label)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    Also limits the session's Arrow batch size unless a limit is already configured. Spark's default allows
    batches of up to 64 MB, and each task holds several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is too small for Spark to split."""
    documents = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(documents) < parallelism * MIN_SPLIT_BYTES:
        return documents.repartition(parallelism)
    return documents


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` whose names are not in ``exclude``, ignoring case."""
    excluded_names = {name.lower() for name in exclude}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def with_arrow_columns(
    df: DataFrame,
    input_exprs: Sequence[str],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    Only the values of the SQL expressions ``input_exprs`` are sent to Python. ``compute`` receives a partition's rows
    in chunks bounded by the size of the first input, and yields the new columns for each chunk.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            iter_chunks(map(pa.RecordBatch.from_struct_array, batches), 0, chunk_bytes)
        ):
            yield pa.record_batch(columns, schema).to_struct_array()
        # Python workers are reused across jobs, and their memory pools would otherwise retain what this task freed.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    result_col = arrow_udf(evaluate, to_spark_schema(schema))(
        struct(*map(expr, input_exprs))
    )
    # Wrap the UDF in a generator so a downstream filter on its result does not evaluate it again.
    return df.select(*other_columns(df, schema.names), inline(array(result_col)))


def join_texts(
    texts: DataFrame, candidates: DataFrame, join_keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Inner join ``texts`` to the staged table ``candidates`` using null-safe equality.

    If ``candidates`` is small enough, a Bloom filter prunes non-matching texts before the shuffle.
    """
    texts = bloom_prefilter_if_small(texts, candidates, join_keys)
    renamed = candidates.withColumnsRenamed(
        {name: f"wanted_{name}" for name in join_keys}
    )
    join_condition = " AND ".join(f"{name} <=> wanted_{name}" for name in join_keys)
    return texts.join(renamed.hint("merge"), expr(join_condition)).drop(
        *(f"wanted_{name}" for name in join_keys)
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings`` to ``documents`` as a struct column; return the result and the generated column name."""
    struct_col = f"findings_{uuid4().hex}"
    nested_findings = findings.selectExpr(f"struct(*) AS {struct_col}").hint("merge")
    return (
        documents.join(
            nested_findings,
            expr(
                f"doc_id <=> {struct_col}.doc_id AND {VERSION} = {struct_col}.version"
            ),
            "left",
        ),
        struct_col,
    )


def anti_join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents that have no matching row in ``findings``."""
    key_col = f"document_{uuid4().hex}"
    keyed = documents.withColumn(
        key_col, expr(f"struct(bigint(doc_id) AS doc_id, {VERSION} AS version)")
    )
    return join_lookup(
        keyed,
        findings.selectExpr(f"struct(doc_id, version) AS {key_col}"),
        [key_col],
        "left_anti",
    ).drop(key_col)
