"""Check that a load's Bloom filter is sized to its records and misses no duplicates. Records are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from adlog.feeds import EVENT_FEEDS
from adlog.plans.loading import possible_repeats
from adlog.storage.events import DayPartitionedTable
from adlog.storage.warehouse import Warehouse


@pytest.mark.parametrize("feed", EVENT_FEEDS, ids=lambda feed: feed.name)
def test_duplicate_prefilter_does_not_broadcast_one_row_per_record(
    spark, tmp_path, monkeypatch, feed
):
    def make_records(start: int, stop: int):
        literals = [
            "'u' AS user_id",
            "'Std_A' AS adv_table",
            f"TIMESTAMP_NTZ'2024-07-04 13:00:00' AS {feed.time_column}",
        ]
        return spark.range(start, stop).selectExpr(
            f"string(id) AS {feed.id_column}", *literals
        )

    table = Warehouse(spark, tmp_path).facts(feed)
    incoming_df = make_records(49_000, 149_000)
    table.append(make_records(0, 50_000))
    sizes = (
        table.sizes_of(incoming_df) if isinstance(table, DayPartitionedTable) else None
    )

    broadcast_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    candidate_ids = {
        int(key)
        for (key,) in possible_repeats(table, feed, incoming_df, sizes)
        .select(feed.id_column)
        .collect()
    }
    assert (
        candidate_ids >= set(range(49_000, 50_000))
        and len(candidate_ids) < 1_000 + 0.01 * 49_000
    )
    assert 0 < sum(broadcast_counts) <= 25_000
