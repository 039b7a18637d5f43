"""Storage tests: table writes are atomic, and a run only deletes data that it wrote itself."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from adlog.dataset import Dataset
from adlog.storage.events import DayRange, EventTable
from adlog.storage.folders import Folder
from adlog.storage.scratch import Scratch, get_checkpoint_dir
from adlog.storage.spreading import repartition_by_day
from adlog.storage.tables import KeyedTable, Table
from adlog.storage.warehouse import Warehouse
from tests.compare import get_file_mtimes, rows_of
from tests.snapshots import make_event, write_snapshot


@pytest.fixture
def events(spark, tmp_path):
    rows = [
        make_event(f"{name}{day}", "u", datetime(2024, 1, day), adv_table=name)
        for name in "AB"
        for day in (1, 2, 3)
    ]
    return Dataset(
        spark, write_snapshot(tmp_path / "snapshot", standard_store=rows)
    ).standard


def ids(table: EventTable) -> str:
    return " ".join(
        event_id for (event_id,) in rows_of(table.read().select("event_id"))
    )


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path / "t [1]", "id BIGINT")
    assert table.read().dtypes == [("id", "bigint")] and table.read().count() == 0
    table.create()
    table.append(spark.range(3))
    Table(spark, table.path, "id BIGINT").create()
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, "id BIGINT")
    table.append(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert Table(spark, tmp_path, "id BIGINT").read().count() == 3


def test_uncommitted_batch_is_ignored(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", fail_publish)
        Table(spark, tmp_path, "id BIGINT").append(spark.range(5))
    (orphaned_batch,) = tmp_path.glob("batch=*")

    table = Table(spark, tmp_path, "id BIGINT")
    table.append(spark.range(2))
    assert table.read().count() == 2
    assert table.obsolete_folders() == [f"file:{orphaned_batch}"]


def test_later_commit_fails_on_concurrent_write(spark, tmp_path):
    class ConflictingTable(Table):
        def _arrange(self, df):
            Table(spark, tmp_path, "id BIGINT").append(spark.range(1))
            return df

    with pytest.raises(FileExistsError):
        ConflictingTable(spark, tmp_path, "id BIGINT").append(spark.range(5))
    assert Table(spark, tmp_path, "id BIGINT").read().count() == 1


def test_empty_append_does_not_affect_concurrent_write(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id BIGINT")
    started = tmp_path / "started"
    released = tmp_path / "released"

    def block_writer(batches):
        yield from batches
        started.touch()
        while not released.exists():
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            table.append,
            spark.range(100_000, numPartitions=1).mapInArrow(block_writer, "id BIGINT"),
        )
        while not (started.exists() or future.done()):
            time.sleep(0.05)
        try:
            Table(spark, table.path, "id BIGINT").append(spark.range(0))
        finally:
            released.touch()
        future.result()
    assert table.read().count() == 100_000


def test_read_fails_when_batch_is_missing(spark, tmp_path):
    table = Table(spark, tmp_path / "t", "id BIGINT")
    for _ in range(2):
        table.append(spark.range(3))
    shutil.copytree(
        table.path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(table.manifest.batches[0]),
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "copy", "id BIGINT").read()


def test_drop_days_deletes_current_run_partitions_without_rewriting_others(
    spark, tmp_path, events
):
    table = EventTable(spark, tmp_path / "t")
    table.append(events)
    retained = {
        path: mtime
        for path, mtime in get_file_mtimes(table.path).items()
        if "2024-01-01" not in str(path)
    }

    table.drop_days(DayRange(last=date(2024, 1, 1)))

    assert ids(table) == "A2 A3 B2 B3"
    assert not list(Path(table.path).glob("*/event_day=2024-01-01"))
    mtimes_after = get_file_mtimes(table.path)
    assert retained.items() <= mtimes_after.items()
    table.drop_days(DayRange(last=date(2024, 1, 1)))
    assert get_file_mtimes(table.path) == mtimes_after


def test_drop_days_only_marks_earlier_run_partitions_obsolete(spark, tmp_path, events):
    EventTable(spark, tmp_path / "t").append(events)
    mtimes_before = get_file_mtimes(tmp_path)

    table = EventTable(spark, tmp_path / "t")
    table.drop_days(DayRange(last=date(2024, 1, 1)))
    table.drop_days(DayRange(last=date(2024, 1, 2)))

    assert ids(table) == "A3 B3" and len(table.manifest.drops) == 1
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [Path(path).name for path in table.obsolete_folders()] == [
        "event_day=2024-01-01",
        "event_day=2024-01-02",
    ]


def test_table_is_readable_after_obsolete_folders_are_deleted(spark, tmp_path, events):
    earlier_run = EventTable(spark, tmp_path / "t")
    earlier_run.append(events.filter("event_id IN ('A1', 'B1')"))
    earlier_run.append(events.filter("event_id NOT IN ('A1', 'B1')"))
    (partition_a,) = (
        earlier_run.read().filter("adv_table = 'A'").select("advertiser").first()
    )

    table = EventTable(spark, tmp_path / "t")
    table.drop_days(DayRange(last=date(2024, 1, 1)))
    table.drop_days(
        DayRange(last=date(2024, 1, 2), advertisers=frozenset([partition_a]))
    )

    obsolete = {Path(path.removeprefix("file:")) for path in table.obsolete_folders()}
    assert sorted(path.name.partition("=")[0] for path in obsolete) == [
        "advertiser",
        "batch",
    ]
    shutil.copytree(
        table.path,
        tmp_path / "copy",
        ignore=lambda parent, names: [n for n in names if Path(parent, n) in obsolete],
    )
    assert ids(EventTable(spark, tmp_path / "copy")) == ids(table) == "A3 B2 B3"


def test_repartition_by_day_splits_only_skewed_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id", "DATE '2024-01-01' + int(if(id < 200, id % 20, 20)) AS event_day"
    )
    partition_counts = (
        repartition_by_day(df).groupBy("event_day", spark_partition_id()).count()
    )
    assert partition_counts.filter("event_day < '2024-01-21'").count() == 20
    assert partition_counts.selectExpr(
        "max(count) < 60000 AND sum(count) = 300000"
    ).first()[0]


def test_adopted_table_files_are_never_modified(spark, tmp_path, events):
    mtimes_before = get_file_mtimes(tmp_path / "snapshot")
    table = EventTable(spark, tmp_path / "t")
    table.create(adopt=f"{tmp_path}/snapshot/standard_store.parquet")

    table.replace_days(
        DayRange(date(2024, 1, 2), date(2024, 1, 3)), events.filter("event_id = 'B2'")
    )
    table.append(events.filter("event_id = 'A3'"))

    assert ids(table) == "A1 A3 B1 B2"
    assert get_file_mtimes(tmp_path / "snapshot") == mtimes_before


def test_adopting_invalid_path_or_unknown_table_is_rejected(spark, tmp_path):
    for adopt in (
        {"standard_store": tmp_path / "missing"},
        {"standard_store": tmp_path},
        {"typo": tmp_path},
    ):
        with pytest.raises((FileNotFoundError, ValueError)):
            Warehouse(spark, tmp_path / "warehouse").create(adopt)
    assert not get_file_mtimes(tmp_path)


def test_read_prunes_partitions_by_day_and_advertiser(spark, tmp_path, events):
    table = EventTable(spark, tmp_path / "t")
    table.append(events)
    for path in Path(table.path).rglob("*.parquet"):
        if "event_day=2024-01-02/advertiser=A-" not in str(path):
            # Corrupt the file so the read fails unless its partition is pruned.
            path.write_bytes(b"unreadable")
    filtered_df = table.read_days([date(2024, 1, 2)]).filter(table.in_tables(["A"]))
    assert rows_of(filtered_df.select("event_id")) == [("A2",)]


def test_upsert_keeps_latest_row_and_compacts_old_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_BATCHES", 2)
    table = KeyedTable(spark, tmp_path, "id BIGINT, turn INT", key=["id"])
    for i in range(4):
        table.upsert(spark.range(i, i + 2).selectExpr("id", f"{i} AS turn"))
    assert rows_of(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert len(list(tmp_path.glob("batch=*"))) == 2


def test_only_reserved_names_can_be_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, tmp_path)
    reserved_name = folder.new_name("mine")
    for name in ("theirs", "", f"{reserved_name}/../theirs"):
        with pytest.raises(PermissionError):
            folder.remove_own(name)
    assert (tmp_path / "theirs").exists()


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with Scratch(spark) as scratch:
        path = scratch.folder("trial")
        spark.range(1).write.parquet(path)
        assert path.startswith(
            Folder(spark, get_checkpoint_dir(spark)).uri
        ) and get_file_mtimes(path)
    assert not get_file_mtimes(path)


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
