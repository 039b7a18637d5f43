import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import takewhile

import pyarrow.parquet as pq

from adlog.llm.queries import balanced_shards
from adlog.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, with_conflicting_columns


def get_validated_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(map(len, slots_by_shard.values()))


def test_consistent_hashing_skips_only_full_shards_and_adding_shard_moves_few_rows(
    spark,
):
    input_df = spark.range(4_000).selectExpr(
        "id", "shiftrightunsigned(xxhash64(id), 2) AS position"
    )
    assignments = assign_shards(
        input_df, "id", 8, virtual_nodes=16, slack=0.125
    ).collect()
    assert max(get_validated_shard_sizes(assignments)) == 563

    nodes_df = spark.range(8 * 16).selectExpr(
        "int(id DIV 16) AS shard", "id % 16 AS node"
    )
    ring = sorted(
        nodes_df.selectExpr(
            "shiftrightunsigned(xxhash64(shard, node), 2)", "shard"
        ).collect()
    )
    shard_sizes = Counter(row.shard for row in assignments)
    for row in assignments:
        successors = (ring * 2)[bisect_left(ring, (row.position,)) :]
        assert all(
            shard_sizes[node.shard] == 563
            for node in takewhile(lambda node: node.shard != row.shard, successors)
        )

    new_shard_by_id = dict(
        assign_shards(input_df, "id", 9, virtual_nodes=16, slack=0.125)
        .select("id", "shard")
        .collect()
    )
    assert (
        sum(new_shard_by_id[row.id] != row.shard for row in assignments) < 2 * 4_000 / 9
    )


def test_balances_edge_case_rows_and_skewed_key_regardless_of_order(spark):
    rows = (
        [(7, f"text {i}") for i in range(40)]
        + [(None, None)] * 10
        + [(1, ""), (2, "x" * 1_000_000), (None, "a")]
    )
    input_df = with_conflicting_columns(
        documents(spark, rows), "row", "turn", "position", "SHARD"
    )
    assignments = assign_shards(input_df, "doc_id", 3).collect()
    assert get_validated_shard_sizes(assignments) == [17, 18, 18]
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert {(row.row, row.turn, row["a.b c"]) for row in assignments} == {
        ("clutter",) * 3
    }
    assert Counter(
        assign_shards(input_df.repartition(5), "doc_id", 3).collect()
    ) == Counter(assignments)


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert get_validated_shard_sizes(
        assign_shards(spark.range(3), "id", 16).collect()
    ) == [1, 1, 1]
    assert assign_shards(documents(spark, []), "doc_id", 16).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), "id", 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_query_balances_shards_on_sample_data(spark, small):
    assignments = balanced_shards(spark, small).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in spark.read.parquet(f"{small}/documents.parquet").collect()
    }
    assert sorted(row[:3] for row in assignments) == [
        (doc_id, len(texts[doc_id]) + 1, zlib.crc32(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert (
        len(get_validated_shard_sizes(assignments)) == 16
        and get_validated_shard_sizes(assignments)[-1]
        - get_validated_shard_sizes(assignments)[0]
        <= 1
    )
