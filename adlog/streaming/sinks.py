"""``foreachBatch`` sinks that write streams to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlog.storage.tables import KeyedTable, Table


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"5 minutes"``), the query processes all available data and stops.
    Restarting it with the same ``folder`` resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", str(self.folder)).start()

    def repeat(self, spark: SparkSession, action: Callable[[], None]) -> StreamingQuery:
        """Start a query that calls ``action`` on every trigger, for jobs that discover their own input."""
        rate_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return self.start(rate_df, lambda *_: action())


def upsert_changes(
    aggregated_df: DataFrame, table: KeyedTable, config: Progress
) -> StreamingQuery:
    """Upsert a streaming aggregation's updates into ``table``. A replayed micro-batch rewrites the same values."""
    return config.start(
        aggregated_df, lambda updates_df, _: table.upsert(updates_df), mode="update"
    )


def append_idempotently(
    table: Table, build_df: Callable[[], DataFrame], batch_id: int
) -> None:
    """Append a micro-batch unless it is already committed. ``batch_id`` is committed atomically with the rows."""
    last_batch_id = table.manifest.follows
    if last_batch_id is None or last_batch_id < batch_id:
        table.append(build_df(), follows=batch_id)
