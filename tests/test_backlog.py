"""Test that processing scales with backlog size, not backlog size times ledger size. All file names are synthetic."""

from itertools import chain

import pytest

from adlog.defaults import RUN_TIME
from adlog.operators.dedup import select_new_rows
from adlog.plans import daily
from adlog.plans.loading import record_processed_files
from adlog.sources import archives, text_files
from adlog.storage.warehouse import Warehouse
from tests.compare import get_physical_plan, rows_of

ARCHIVE_NAMES = [f"MM_Standard_{index:02d}.zip" for index in range(22)]


def entries(spark, file_names: list[str]):
    rows = [(name, f"/in/{name}", False) for name in file_names]
    return spark.createDataFrame(
        rows, "file_name STRING, path STRING, is_folder BOOLEAN"
    )


def names_of(files) -> list[str]:
    return [name for (name,) in rows_of(files.select("file_name"))]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path).create()
    record_processed_files(warehouse, entries(spark, ARCHIVE_NAMES[:1]), RUN_TIME)
    return warehouse


def test_large_backlog_increases_batch_size_not_batch_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(daily, "ARCHIVES_PER_LOAD", 2)
    batches = list(
        map(
            names_of,
            daily.iter_new_archive_batches(
                warehouse, entries(spark, ARCHIVE_NAMES[::-1])
            ),
        )
    )
    assert list(map(len, batches)) == [6, 6, 6, 3]
    assert list(chain(*batches)) == ARCHIVE_NAMES[1:]


@pytest.mark.parametrize("choose", [text_files.unhandled, archives.new_deliveries])
def test_ledger_is_not_broadcast(spark, warehouse, choose):
    new_files_df = choose(entries(spark, ARCHIVE_NAMES), warehouse.ledger.read())
    assert sorted(row.file_name for row in new_files_df.collect()) == ARCHIVE_NAMES[1:]
    assert "Broadcast" not in get_physical_plan(new_files_df)


def test_record_processed_files_is_idempotent_and_does_not_broadcast(
    spark, warehouse, monkeypatch
):
    plans = []
    original_append = warehouse.ledger.append

    def spy_append(df) -> None:
        plans.append(get_physical_plan(df))
        original_append(df)

    monkeypatch.setattr(warehouse.ledger, "append", spy_append)
    for _ in range(2):
        record_processed_files(warehouse, entries(spark, ARCHIVE_NAMES), RUN_TIME)
    assert names_of(warehouse.ledger.read()) == ARCHIVE_NAMES
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_subsequent_run_batches_only_unprocessed_archives(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(daily, "ARCHIVES_PER_LOAD", 2)
    record_processed_files(warehouse, entries(spark, ARCHIVE_NAMES[::2]), RUN_TIME)
    batches = list(
        map(
            names_of,
            daily.iter_new_archive_batches(warehouse, entries(spark, ARCHIVE_NAMES)),
        )
    )
    assert len(batches) == 4 and list(chain(*batches)) == ARCHIVE_NAMES[1::2]


def test_recording_every_batch_leaves_no_backlog_for_next_trigger(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(daily, "ARCHIVES_PER_LOAD", 2)
    initial_version = warehouse.ledger.version
    for batch_df in daily.iter_new_archive_batches(
        warehouse, entries(spark, ARCHIVE_NAMES)
    ):
        record_processed_files(warehouse, batch_df, RUN_TIME)
    assert warehouse.ledger.version == initial_version + 4
    assert (
        list(daily.iter_new_archive_batches(warehouse, entries(spark, ARCHIVE_NAMES)))
        == []
    )


def test_existing_keys_are_not_broadcast(spark):
    incoming_df = spark.range(20).selectExpr("id % 10 AS id", "id AS line_no")
    new_rows_df = select_new_rows(incoming_df, spark.range(7), ["id"], ["line_no"])
    assert rows_of(new_rows_df) == [(7, 7), (8, 8), (9, 9)]
    assert "Broadcast" not in get_physical_plan(new_rows_df)
