"""Intermediate results, written to shared cluster storage so that they survive executor loss."""

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from adlog.session import is_local
from adlog.storage.folders import Folder

# Small row groups allow parallel reads of data written by a single task, such as one very large archive member.
STAGED_ROW_GROUP_BYTES = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="adlog-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Temporary folders under the checkpoint directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._names: list[str] = []

    def folder(self, label: str) -> str:
        name = self._shared.new_name(f"adlog-{label}")
        self._names.append(name)
        return self._shared / name

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` as Parquet so that multiple consumers can reuse it with column pruning."""
        path = self.folder(label)
        df.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for name in self._names:
            self._shared.remove_own(name)


def create_result_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder path that is not cleaned up automatically, so the caller can read the result later."""
    return Scratch(spark).folder(label)
