"""Streaming tests: output is unaffected by micro-batch boundaries or by replaying a batch after a crash."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from adlog.catalog import all_queries
from adlog.feeds import STANDARD
from adlog.storage.tables import Table
from adlog.streaming.monitors import BurstAlerts
from adlog.streaming.sinks import Progress
from tests.compare import assert_same_rows, connect_duckdb, query_expected_rows, rows_of
from tests.snapshots import make_event, write_snapshot

STREAMING_QUERIES = [
    "stream_standard_ingest",
    "stream_conversion_revenue",
    "stream_hourly_delivery",
    "stream_user_frequency",
    "stream_click_bursts",
    "stream_rich_impression_join",
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_crash_after_any_commit_preserves_exactly_once_output(
    spark, awkward, monkeypatch, name
):
    """Crash the second of four batches right after its first commit to each table, restarting it each time."""
    original_start = Progress.start
    original_commit = Table._commit
    start_calls, crashed_paths = [], set()

    def commit_then_crash(table, base, **changes):
        original_commit(table, base, **changes)
        if len(start_calls) == 2 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("rehearsed crash")

    def start_with_retries(stream_config, *args, **kwargs):
        start_calls.append(stream_config)
        while True:
            query = original_start(stream_config, *args, **kwargs)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "rehearsed crash" in str(exc)

    monkeypatch.setattr(Table, "_commit", commit_then_crash)
    monkeypatch.setattr(Progress, "start", start_with_retries)
    result = all_queries()[name](spark, awkward, waves=4)

    assert crashed_paths
    assert_same_rows(result, query_expected_rows(connect_duckdb(awkward), name))


def test_late_click_merges_two_bursts_and_retracts_their_alerts(spark, tmp_path):
    start = datetime(2024, 3, 1)
    alerts = BurstAlerts(spark, tmp_path / "alerts")

    def process_batch(batch_id: int, offset_seconds: list[int]) -> list[tuple]:
        times = (start + timedelta(seconds=offset) for offset in offset_seconds)
        clicks = [
            make_event(
                str(ts),
                "u",
                ts,
                event_type_id=2,
                ip="192.0.2.1",
                advertiser_id=batch_id,
            )
            for ts in times
        ]
        write_snapshot(tmp_path / "in" / str(batch_id), standard_store=clicks)
        stream = spark.readStream.schema(STANDARD.schema).parquet(
            f"{tmp_path}/in/*/standard_store.parquet"
        )
        alerts.track(stream, Progress(tmp_path / "progress")).awaitTermination()
        return [
            ((row[1] - start).seconds, (row[2] - start).seconds, *row[3:])
            for row in rows_of(alerts.current())
        ]

    assert process_batch(1, [1, 2, 3, 4, 5, 125, 126, 127, 128, 129, 10**9]) == [
        (1, 5, 5, 1),
        (125, 129, 5, 1),
    ]
    assert process_batch(2, [0, 65]) == [(0, 129, 12, 2)]
