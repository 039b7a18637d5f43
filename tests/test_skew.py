"""Skew tests: one synthetic user has a third of all events across thousands of sites, yet no task is overloaded."""

import json
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from adlog.catalog import all_queries
from adlog.operators import sequences
from tests.snapshots import conversion, make_event, write_snapshot

EVENTS = 45_000
SITES = 2_003
START = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def skewed(tmp_path_factory) -> str:
    users = ["shared" if i % 3 == 0 else f"u{i // 9}" for i in range(EVENTS)]
    timestamps = [START + timedelta(seconds=10 * i) for i in range(EVENTS)]
    events = [
        make_event(str(i), users[i], timestamps[i], site_id=i % SITES)
        for i in range(EVENTS)
    ]
    conversions = [
        conversion(str(i), users[i], timestamps[i]) for i in range(0, EVENTS, 50)
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("skewed"),
        standard_store=events,
        conversion_store=conversions,
    )


def get_shuffle_row_counts(
    spark, log_dir: Path, job: Callable[[], None]
) -> list[list[tuple[int, int]]]:
    """Run a job and return each task's shuffle (read, written) row counts from the event log, grouped by stage."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.addSparkListener(listener)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        sc.removeSparkListener(listener)
        listener.stop()

    stages = defaultdict(list)
    for entry in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if metrics := entry.get("Task Metrics"):
            read = metrics["Shuffle Read Metrics"]
            written = metrics["Shuffle Write Metrics"]
            stages[entry["Stage ID"]].append(
                (read["Total Records Read"], written["Shuffle Records Written"])
            )
    return list(stages.values())


def run(spark, query_name: str, snapshot_dir: str) -> Callable[[], None]:
    return lambda: all_queries()[query_name](spark, snapshot_dir).write.save(
        format="noop", mode="append"
    )


@pytest.mark.parametrize(
    "name", ["user_sessions", "user_timeline", "last_touch_attribution"]
)
def test_shuffle_reads_stay_balanced_with_hot_user(
    spark, skewed, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 1_000)
    stages = get_shuffle_row_counts(spark, tmp_path, run(spark, name, skewed))
    avg_partition_rows = EVENTS / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        0
        < max(read for tasks in stages for read, _ in tasks)
        < 1.5 * avg_partition_rows
        < EVENTS / 3
    )


def test_hot_user_site_pairs_are_distributed_across_tasks(spark, skewed, tmp_path):
    stages = get_shuffle_row_counts(spark, tmp_path, run(spark, "site_overlap", skewed))
    assert max(written for tasks in stages for _, written in tasks) < 0.4 * SITES**2 / 2
