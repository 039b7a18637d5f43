"""Test archive handling and full runs against a reference model that extracts with Python and loads with SQL."""

import io
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

import pytest

from adlog.audits.files import archive_status
from adlog.audits.steps import corrupt_archive_detect
from adlog.catalog import get_reference_sql
from adlog.dataset import Dataset
from adlog.defaults import RUN_DATE, RUN_TIME
from adlog.feeds import FEED_NAMES, STANDARD
from adlog.plans.daily import (
    FILES_RECORDED,
    ROWS_STORED,
    extract_archives,
    run_daily,
    sync_deliveries,
)
from adlog.sources import archives
from adlog.sources.landing import list_entries
from adlog.storage.scratch import Scratch
from adlog.storage.warehouse import Warehouse
from adlog.trials import loads
from adlog.trials.streams import stream_delivery_ingest, stream_ingest
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    query_expected_rows,
    get_file_mtimes,
    rows_of,
)
from tests.snapshots import (
    make_line_rows,
    make_csv_text,
    read_snapshot,
    write_snapshot,
    make_zip,
)


@dataclass
class Archive:
    name: str
    feed: str | None
    status: str
    entries: list[tuple[str, bytes]]

    @property
    def members(self) -> dict[str, str]:
        return {
            name.split("/")[-1]: data.decode(errors="replace")
            for name, data in self.entries
        }


def open_archive(name: str, content: bytes) -> Archive:
    matching_feeds = [feed_name for feed_name in FEED_NAMES if feed_name in name]
    feed = matching_feeds[0] if len(matching_feeds) == 1 else None
    if not name.endswith("zip"):
        return Archive(name, feed, "not_archive", [])
    if not feed:
        return Archive(name, feed, "ambiguous" if matching_feeds else "no_feed", [])
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        files = [
            entry for entry in zip_file.infolist() if not entry.filename.endswith("/")
        ]
        return Archive(
            name,
            feed,
            "ok",
            [(entry.filename, zip_file.read(entry)) for entry in files],
        )
    except Exception:
        return Archive(name, feed, "corrupt", [])


def open_new_archives(tables: dict) -> list[Archive]:
    excluded_names = {row["file_name"] for row in tables["handled_files"]} | {"info"}
    files = sorted((row["file_name"], row["content"]) for row in tables["deliveries"])
    return [
        open_archive(name, content)
        for name, content in files
        if name not in excluded_names
        and "test" not in name
        and not name.endswith("done")
    ]


def with_loaded_advertisers(folder: Path, tables: dict) -> dict:
    """Return the tables with Advertisers rows from the lookup files appended to the existing advertisers."""
    lookup_rows = query_expected_rows(
        connect_duckdb(write_snapshot(folder, **tables)), "match_load"
    )
    new_advertisers = [
        {
            "row_no": 10**9 + index,
            "advertiser_id": values[0],
            "advertiser_name": values[1],
        }
        for index, (_, _, table, values) in enumerate(sorted(lookup_rows))
        if table == "Advertisers"
    ]
    return tables | {"advertisers": tables["advertisers"] + new_advertisers}


def build_loaded_database(folder: Path, tables: dict):
    """Build a DuckDB database whose ``facts`` table is the union of existing and newly loaded rows."""
    database = connect_duckdb(write_snapshot(folder, **tables))
    queries = [
        f"SELECT {table_expr} table_name, {time_column} moment, user_id, {revenue_expr} revenue, {is_new} added FROM ({source})"
        for feed, table_expr, time_column, revenue_expr in [
            ("standard", "adv_table", "event_date", "NULL"),
            (
                "conversion",
                "'MM_Conversion'",
                "conversion_date",
                "coalesce(revenue, 0)",
            ),
            ("rich", "'MM_Rich'", "interaction_date", "NULL"),
        ]
        for source, is_new in [
            (f"FROM {feed}_store", False),
            (get_reference_sql(f"{feed}_load"), True),
        ]
    ]
    database.execute("CREATE TABLE facts AS " + " UNION ALL ".join(queries))
    return database


@pytest.fixture(scope="module", params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def simulate_daily_run(root: Path, tables: dict, run_date: date):
    """Simulate one daily run and return the reference database and the file names expected in the ledger."""
    tables = tables | {f"{feed.lower()}_lines": [] for feed in FEED_NAMES}
    ledger = {row["file_name"] for row in tables["handled_files"]}
    seen_members = set()
    for archive in open_new_archives(tables):
        ledger |= {archive.name} if archive.status == "ok" else set()
        for name in archive.members.keys() - seen_members:
            seen_members.add(name)
            tables[f"{archive.feed.lower()}_lines"] += make_line_rows(
                name, archive.members[name]
            )
            is_event_file = name.endswith("csv") and "Standard" not in name
            if {"Match": True, "Standard": "Standard" in name}.get(
                archive.feed, is_event_file
            ):
                ledger.add(name)
    database = build_loaded_database(
        root / "loaded", with_loaded_advertisers(root / "unpacked", tables)
    )
    database.execute(
        "DELETE FROM facts WHERE table_name NOT LIKE 'MM%' AND moment::DATE + 1 < ? - 180",
        [run_date],
    )
    return database, ledger


def count_lookup_rows(database) -> Counter:
    return Counter(
        f"match:{table}"
        for _, _, table, _ in query_expected_rows(database, "match_load")
    )


def expected_table_sizes(root: Path, tables: dict, run_date: date) -> list[tuple]:
    database, ledger = simulate_daily_run(root, tables, run_date)
    row_counts = count_lookup_rows(database)
    row_counts.update(
        dict(
            database.execute(
                "SELECT table_name, count(*) FROM facts GROUP BY ALL"
            ).fetchall()
        )
    )
    row_counts["match:Advertisers"] += len(tables["advertisers"])
    row_counts["quarantine"] = sum(
        row[3] for row in query_expected_rows(database, "load_reconciliation")
    )
    row_counts["ledger"] = len(ledger)
    return list((+row_counts).items())


def test_archive_status(spark, folder):
    expected = [
        (archive.name, archive.feed, archive.status)
        + (
            (len(archive.entries), sum(len(data) for _, data in archive.entries))
            if archive.status == "ok"
            else (None, None)
        )
        for archive in open_new_archives(read_snapshot(folder))
    ]
    assert_same_rows(archive_status(spark, folder), expected)


def test_detects_corrupt_archives_across_all_deliveries(spark, folder):
    all_archives = [
        open_archive(row["file_name"], row["content"])
        for row in read_snapshot(folder)["deliveries"]
    ]
    expected = [
        (archive.name, archive.feed)
        for archive in all_archives
        if archive.status == "corrupt"
    ]
    assert_same_rows(corrupt_archive_detect(spark, folder).drop("error"), expected)


def test_archive_extract(spark, folder):
    expected = [
        (archive.name, name, row["line_no"], archive.feed, row["line"])
        for archive in open_new_archives(read_snapshot(folder))
        for name, text in archive.members.items()
        for row in make_line_rows(name, text)
    ]
    assert_same_rows(loads.archive_extract(spark, folder), expected)


def test_daily_run(spark, folder, tmp_path):
    database, _ = simulate_daily_run(tmp_path, read_snapshot(folder), RUN_DATE)
    expected = database.execute(
        "SELECT table_name, moment::DATE, count(*), count(DISTINCT nullif(lower(user_id), '')), sum(revenue) "
        "FROM facts GROUP BY ALL"
    )
    assert_same_rows(loads.daily_run(spark, folder), expected.fetchall())


def test_daily_run_restart(spark, folder, tmp_path):
    expected = expected_table_sizes(tmp_path, read_snapshot(folder), RUN_DATE)
    assert_same_rows(loads.daily_run_restart(spark, folder), expected)


def test_in_order_incremental_runs_match_single_run(spark, awkward, tmp_path):
    tables = read_snapshot(awkward)
    early_deliveries = [
        row
        for row in tables["deliveries"]
        if row["file_name"].startswith(("A_", "MM_Match", "Rich", "cut"))
    ]
    for row in early_deliveries:
        row["posted_at"] = datetime(2024, 7, 8, 23, 59, 59)

    result_df = loads.incremental_run(
        spark, write_snapshot(tmp_path / "posted", **tables)
    )

    for run_date, deliveries in [
        (date(2024, 7, 9), early_deliveries),
        (RUN_DATE, tables["deliveries"]),
    ]:
        expected = expected_table_sizes(
            tmp_path / str(run_date), tables | {"deliveries": deliveries}, run_date
        )
        assert_same_rows(
            result_df.filter(f"run_date = '{run_date}'").drop("run_date"), expected
        )


def test_first_run_bootstrap(spark, folder, tmp_path):
    tables = read_snapshot(folder) | {name: [] for name in loads.STORED_TABLES}
    database = build_loaded_database(
        tmp_path / "loaded", with_loaded_advertisers(tmp_path / "bare", tables)
    )
    fact_stats = database.execute(
        "SELECT table_name, count(*), min(moment), max(moment) FROM facts GROUP BY ALL"
    ).fetchall()
    lookup_stats = [
        (name, row_count, None, None)
        for name, row_count in count_lookup_rows(database).items()
    ]
    assert_same_rows(
        loads.first_run_bootstrap(spark, folder), fact_stats + lookup_stats
    )


@pytest.mark.parametrize("ingest", [stream_delivery_ingest, stream_ingest])
def test_streaming_ingestion(spark, folder, tmp_path, ingest):
    tables = read_snapshot(folder) | {
        f"{feed.lower()}_lines": [] for feed in FEED_NAMES
    }
    processed_files = {row["file_name"] for row in tables["handled_files"]}
    for index, archive in enumerate(open_new_archives(tables)):
        for name in archive.members.keys() - processed_files:
            tables[f"{archive.feed.lower()}_lines"] += make_line_rows(
                f"{index}/{name}", archive.members[name]
            )
    expected = build_loaded_database(tmp_path, tables).execute(
        "SELECT table_name, count(*), count(*) FILTER (added) FROM facts GROUP BY ALL"
    )
    assert_same_rows(ingest(spark, folder), expected.fetchall())


def test_sync_copies_bytes_without_overwriting_existing_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "old.zip").write_bytes(b"landed before")
    files = [
        ("old.zip", b"new"),
        ("new.gz", bytes(range(256))),
        ("../escape", b"x"),
        ("空" * 80, b""),
    ]
    deliveries_df = spark.createDataFrame(files, "file_name STRING, content BINARY")
    ledger_df = Warehouse(spark, tmp_path / "warehouse").ledger.read()

    synced_df = sync_deliveries(deliveries_df, ledger_df, landing_dir)

    assert dict(rows_of(synced_df)) == {
        "old.zip": 13,
        "new.gz": 256,
        "../escape": 1,
        "空" * 80: 0,
    }
    assert (landing_dir / "old.zip").read_bytes() == b"landed before"
    assert (landing_dir / "new.gz").read_bytes() == bytes(range(256))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert_same_rows(
        list_entries(spark, landing_dir).select("file_name", "size_bytes"), synced_df
    )


def test_extraction_is_idempotent_and_records_only_valid_archives(
    spark, awkward, tmp_path
):
    deliveries_df = Dataset(spark, awkward).table("deliveries")
    extract_archives(Warehouse(spark, tmp_path), deliveries_df, RUN_TIME)
    mtimes_before = get_file_mtimes(tmp_path)

    extract_archives(Warehouse(spark, tmp_path), deliveries_df, datetime(2024, 7, 15))

    assert get_file_mtimes(tmp_path) == mtimes_before
    valid_names = [
        archive.name
        for archive in open_new_archives(read_snapshot(awkward) | {"handled_files": []})
        if archive.status == "ok"
    ]
    assert_same_rows(
        Warehouse(spark, tmp_path).ledger.read(),
        [(name, RUN_TIME) for name in valid_names],
    )
    assert {path.name for path in tmp_path.glob("unpacked_lines/batch=*/*")} == {
        f"feed={feed}" for feed in FEED_NAMES
    }


def test_large_archive_is_split_across_tasks_and_read_in_chunks(
    spark, tmp_path, monkeypatch
):
    members = [
        (f"m{index}.csv", "".join(f"{index}-{line}\n" for line in range(300)))
        for index in range(7)
    ]
    (tmp_path / "Rich.zip").write_bytes(make_zip(members))
    monkeypatch.setattr(archives, "ARCHIVE_BYTES_PER_TASK", 1500)
    monkeypatch.setattr(archives, "CHUNK_BYTES", 256)
    with Scratch(spark) as scratch:
        unpacked = archives.unpack_archives(list_entries(spark, tmp_path), scratch)
        expected = [
            row.values() for name, text in members for row in make_line_rows(name, text)
        ]
        assert_same_rows(
            unpacked.lines.select("file_name", "line_no", "line"), expected
        )
        assert rows_of(unpacked.verdicts.select("status", "members")) == [("ok", 7)]


@pytest.mark.parametrize("last_step", [ROWS_STORED, FILES_RECORDED])
def test_daily_runs_recover_from_crash_and_load_refetched_archive(
    spark, tmp_path, last_step
):
    def inject_failure(step: str) -> None:
        if step == last_step:
            raise loads.SimulatedInterruption

    landing_dir = tmp_path / "landing"
    root = tmp_path / "warehouse"
    (landing_dir / "Standard").mkdir(parents=True)
    old_event = {"EventID": "old", "EventDate": "1/15/2024 1:00:00 AM"}
    (landing_dir / "Standard" / "loose_Standard_240116.csv").write_text(
        make_csv_text(STANDARD, old_event)
    )
    (landing_dir / "Standard_1.zip").write_bytes(
        make_zip([("a_Standard.csv", make_csv_text(STANDARD, {"EventID": "a"}))])
    )
    (landing_dir / "Match.zip").write_bytes(
        make_zip([("MM_CLD_Match_AdvertisersMatchFile.csv", "Id,Name\n1,Acme Toys\n")])
    )
    # Simulate a truncated download.
    (landing_dir / "Standard_2.zip").write_bytes(b"PK")

    with pytest.raises(loads.SimulatedInterruption):
        run_daily(spark, landing_dir, root, RUN_DATE, on_progress=inject_failure)
    warehouse = run_daily(spark, landing_dir, root, RUN_DATE)
    stored_df = warehouse.standard.read().select("event_id", "adv_table")
    assert rows_of(stored_df) == [("a", "Std_Acme_Toys"), ("old", "Std_Unknown")]
    pending_deletions = rows_of(warehouse.to_delete.read().select("path", "reason"))
    assert pending_deletions == [(f"file:{landing_dir}/Standard_2.zip", "corrupt")]

    (landing_dir / "Standard_2.zip").write_bytes(
        make_zip([("b_Standard.csv", make_csv_text(STANDARD, {"EventID": "b"}))])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    warehouse = run_daily(spark, landing_dir, root, date(2024, 7, 15))
    assert rows_of(spark.sql("SELECT event_id FROM MM_Standard")) == [("a",), ("b",)]
    expired, obsolete = rows_of(warehouse.to_delete.read().select("reason", "path"))
    assert expired == (
        "expired",
        f"file:{landing_dir}/Standard/loose_Standard_240116.csv",
    )
    assert obsolete[0] == "obsolete" and rows_of(
        spark.read.parquet(obsolete[1]).select("event_id")
    ) == [("old",)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
