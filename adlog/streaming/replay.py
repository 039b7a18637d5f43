"""Replay stored tables as streams to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from adlog.functions.text import literal
from adlog.storage.folders import Folder
from adlog.storage.scratch import Scratch
from adlog.streaming.sinks import Progress


class StreamReplay:
    """Feeds tables to a streaming job in chunks (``waves``), restarting it from its checkpoint between chunks."""

    def __init__(self, scratch: Scratch, waves: int):
        self.scratch = scratch
        self.waves = waves
        self._sources: list[Folder] = []

    def shuffled(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Stream ``df`` out of event-time order, assigning rows to waves by a hash of ``key_columns``."""
        return self._stream(
            df, f"pmod(xxhash64({', '.join(key_columns)}), {self.waves})"
        )

    def whole_files(self, lines_df: DataFrame) -> DataFrame:
        """Stream ``lines_df`` in file name order, keeping each file within a single wave."""
        file_names_df = (
            lines_df.select("file_name")
            .distinct()
            .repartitionByRange(self.waves, "file_name")
        )
        upper_bounds = (
            file_names_df.groupBy(spark_partition_id())
            .agg(F.max("file_name"))
            .collect()
        )
        exceeds_bound_exprs = [
            f"int(file_name > {literal(name)})" for _, name in upper_bounds
        ]
        return self._stream(lines_df, " + ".join(["0", *exceeds_bound_exprs]))

    def run(self, start_query: Callable[[Progress], StreamingQuery]) -> None:
        config = Progress(self.scratch.folder("progress"))
        for wave in range(self.waves):
            for source in self._sources:
                if source.exists(f"waiting/wave={wave}"):
                    source.rename(f"waiting/wave={wave}", f"arrived/{wave}")
            start_query(config).awaitTermination()

    def _stream(self, df: DataFrame, wave_expr: str) -> DataFrame:
        spark = self.scratch.spark
        source = Folder(spark, self.scratch.folder("replay"))
        df.selectExpr("*", f"{wave_expr} AS wave").write.partitionBy("wave").parquet(
            source / "waiting"
        )
        Folder(spark, source / "arrived").create()
        self._sources.append(source)
        return (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(source / "arrived")
        )
