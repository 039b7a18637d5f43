"""Warehouse lifecycle tests: partition pruning on load, published views and correction jobs. All data is synthetic."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from adlog.catalog import get_reference_sql
from adlog.dataset import SCHEMAS, Dataset
from adlog.defaults import RUN_TIME
from adlog.feeds import CONVERSION, EVENT_FEEDS, RICH, STANDARD
from adlog.plans import retention
from adlog.plans.corrections import erase_users, replay_quarantine, roll_back
from adlog.plans.loading import load_and_record
from adlog.plans.publishing import publish, run_sql, build_sql_names
from adlog.plans.upkeep import compact_days, migrate
from adlog.sources.text_files import LINES_SCHEMA, TextFiles
from adlog.storage.events import DayRange
from adlog.storage.warehouse import Warehouse
from adlog.trials.corrections import quarantine_replay
from adlog.trials.publishing import warehouse_publish
from adlog.trials.upkeep import standard_compaction
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    query_expected_rows,
    get_file_mtimes,
    get_physical_plan,
    rows_of,
)
from tests.snapshots import (
    TABLE_NAMES,
    make_line_rows,
    make_csv_text,
    make_event,
    read_snapshot,
    write_snapshot,
)

ADVERTISERS = {"MM_CLD_Match_AdvertisersMatchFile.csv": "ID,Name\n1,One\n2,Two & Co\n"}
JULY_5 = "7/5/2024 1:00:00 PM"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, tmp_path / "ware house [1]", re.sub(r"\W", "_", tmp_path.name)
    ).create()


def load(warehouse: Warehouse, **feeds: dict[str, str]) -> dict[str, TextFiles]:
    files = {}
    for feed, texts in feeds.items():
        lines = [
            line for name, text in texts.items() for line in make_line_rows(name, text)
        ]
        files[feed] = TextFiles.from_lines(
            warehouse.spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1)
        )
    load_and_record(warehouse, files, RUN_TIME)
    return files


def corrupt_data_files(folder: str, unless: str) -> None:
    """Corrupt every Parquet file whose path does not contain `unless`, so that reading it fails."""
    for path in get_file_mtimes(folder):
        if path.suffix == ".parquet" and unless not in str(path):
            path.write_bytes(b"unreadable")


def test_load_reads_only_target_partitions(warehouse):
    records = [
        {"AdvertiserID": advertiser} | day
        for advertiser in "12"
        for day in ({}, {"EventDate": JULY_5})
    ]
    rich = {"1.csv": make_csv_text(RICH, {}, {"InteractionDate": JULY_5})}
    load(
        warehouse,
        Match=ADVERTISERS,
        Standard={"Standard_1": make_csv_text(STANDARD, *records)},
        Rich=rich,
    )
    for day, advertiser in [("04", "Std_One"), ("05", "Std_Two")]:
        corrupt_data_files(
            next(Path(warehouse.standard.path).glob(f"*/event_day=2024-07-{day}")),
            unless=advertiser,
        )
    corrupt_data_files(warehouse.rich.path, unless="2024-07-04")
    versions_before = warehouse.standard.version, warehouse.rich.version

    standard = {
        "Standard_2": make_csv_text(
            STANDARD, records[0], records[3], {"EventID": "new"}
        )
    }
    load(
        warehouse.reopened(),
        Standard=standard,
        Rich={"2.csv": make_csv_text(RICH, {}, {"EventID": "new"})},
    )

    for table, version in zip((warehouse.standard, warehouse.rich), versions_before):
        assert rows_of(table.added_since(version).select("event_id")) == [("new",)]


def test_compaction_bounds_batch_and_file_counts_across_small_loads(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(retention, "MAX_BATCHES", 2)
    rows = [
        make_event(f"{n}", "u", datetime(2024, 7, day))
        for n in range(7)
        for day in (1, 2 + n % 2)
    ]
    events = Dataset(
        spark, write_snapshot(tmp_path / "snapshot", standard_store=rows)
    ).standard
    for i in range(7):
        warehouse.standard.append(events.filter(f"event_id = '{i}'"))
        warehouse.ledger.append(spark.sql(f"SELECT '{i}' AS file_name"))
        retention.compact_fragmented_tables(warehouse)
        assert (
            max(warehouse.standard.batches_per_day().values())
            <= 2
            >= len(warehouse.ledger.manifest.batches)
        )
    assert len(list(Path(warehouse.standard.path).rglob("*.parquet"))) <= 2 * 3
    assert_same_rows(warehouse.standard.read().select(events.columns), events)
    assert warehouse.ledger.read().count() == 7

    compact_days(warehouse)
    mtimes = get_file_mtimes(warehouse.root)
    compact_days(warehouse)
    assert (
        get_file_mtimes(warehouse.root) == mtimes
        and len(warehouse.standard.read().inputFiles()) == 3
    )


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, awkward):
    actual = standard_compaction(spark, awkward).collect()
    expected = connect_duckdb(awkward).execute(
        f"""SELECT adv_table, event_date::DATE, count(*), count(DISTINCT nullif(lower(user_id), '')),
                   min(event_date), max(event_date)
            FROM (FROM standard_store UNION ALL BY NAME FROM ({get_reference_sql("standard_load")})) GROUP BY ALL"""
    )
    assert_same_rows([row[:6] for row in actual], expected.fetchall())
    assert {row.files_after for row in actual} == {1} and max(
        row.files_before for row in actual
    ) > 2


def test_migration_detaches_adopted_store_and_marks_it_for_deletion(spark, tmp_path):
    rows = [make_event(f"{day}", "u", datetime(2024, 1, day)) for day in (1, 2)]
    legacy_path = f"{write_snapshot(tmp_path / 'old', standard_store=rows)}/standard_store.parquet"
    warehouse = Warehouse(spark, tmp_path / "warehouse").create(
        {"standard_store": legacy_path}
    )
    warehouse.standard.drop_days(DayRange(last=date(2024, 1, 1)))
    for _ in range(2):
        migrate(warehouse)
    corrupt_data_files(tmp_path / "old", unless="nothing")
    assert rows_of(warehouse.reopened().standard.read().select("event_id")) == [("2",)]
    assert rows_of(warehouse.to_delete.read().select("path")) == [
        (f"file:{legacy_path}",)
    ]


def test_published_views_are_visible_to_other_sessions_and_prune_by_day(
    spark, warehouse
):
    records = [
        {"EventID": "a"},
        {"EventID": "b", "EventDate": JULY_5},
        {"EventDate": "1/1/2020 1:00:00 PM"},
    ]
    publish(warehouse)
    other_session = spark.newSession()
    assert (
        other_session.table(f"{warehouse.database}.MM_Standard").columns
        == STANDARD.columns
    )

    load(
        warehouse,
        Match=ADVERTISERS,
        Standard={"Standard": make_csv_text(STANDARD, *records, {"AdvertiserID": "2"})},
    )
    warehouse.reopened().standard.drop_days(DayRange(last=date(2023, 1, 1)))
    row_counts = {
        entry.table_name: other_session.table(entry.sql_name).count()
        for entry in publish(warehouse)
    }
    fact_counts = {
        "MM_Standard": 3,
        "Std_One": 2,
        "Std_Two_&_Co": 1,
        "MM_Conversion": 0,
        "MM_Rich": 0,
    }
    assert row_counts == fact_counts | {"Advertisers": 2, "exclude_list": 2}

    corrupt_data_files(warehouse.standard.path, unless="2024-07-05")
    mtimes = get_file_mtimes(warehouse.root)
    reopened_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_later")
    query = "SELECT event_id, Name FROM Std_One JOIN Match_Advertisers ON ID = advertiser_id"
    result = run_sql(reopened_warehouse, f"{query} WHERE event_day = '2024-07-05'")
    assert rows_of(result) == [("b", "One")] and re.search(
        r"PartitionFilters: .*event_day", get_physical_plan(result)
    )
    with pytest.raises(ParseException):
        run_sql(reopened_warehouse, "DROP VIEW MM_Standard")
    assert get_file_mtimes(warehouse.root) == mtimes


def test_catalog_names_are_valid_and_distinct():
    names = build_sql_names([*TABLE_NAMES, "Std_Other"], "Std_")
    assert names["Std_Two_Words"] == "Std_Two_Words" and len(
        {name.lower() for name in names.values()}
    ) == len(names)
    assert all(re.fullmatch(r"\w{1,128}", name, re.ASCII) for name in names.values())


def test_all_tables_in_adopted_warehouse_are_published(spark, awkward):
    conn = connect_duckdb(awkward)
    published = warehouse_publish(spark, awkward).collect()
    counts = {(row.kind, row.table_name): row.row_count for row in published}
    count_expr = "count(*) FILTER (event_date >= '2024-01-15')"
    for name, count in conn.execute(
        f"SELECT adv_table, {count_expr} FROM standard_store GROUP BY ALL"
    ).fetchall():
        assert counts["advertiser", name] == count
    lookups = [row[2] for row in query_expected_rows(conn, "match_load")] + [
        "Advertisers"
    ] * len(conn.table("advertisers"))
    for name in {row[0] for row in query_expected_rows(conn, "match_schema_infer")}:
        assert counts["lookup", name] == lookups.count(name)
    assert counts["advertiser", "Std_Vier"] == 0 and len(
        {row.sql_name.lower() for row in published}
    ) == len(published)


def test_erased_users_are_purged_from_files_and_not_reloaded(spark, warehouse):
    records = [
        {"EventID": "a", "UserID": "Ann"},
        {"EventID": "b"},
        {"EventID": "c", "EventDate": JULY_5},
    ]
    load(warehouse, Standard={"Standard_1": make_csv_text(STANDARD, *records)})
    unaffected = {
        path: mtime
        for path, mtime in get_file_mtimes(warehouse.root).items()
        if "2024-07-05" in str(path)
    }
    erasure_requests = spark.sql("SELECT ' ANN' AS user_id")

    erase_users(warehouse, erasure_requests)
    mtimes = get_file_mtimes(warehouse.root)
    erase_users(warehouse, erasure_requests)
    assert (
        get_file_mtimes(warehouse.root) == mtimes
        and unaffected.items() <= mtimes.items()
    )

    load(
        warehouse.reopened(),
        Standard={"Standard_2": make_csv_text(STANDARD, records[0])},
    )
    assert rows_of(warehouse.standard.ever_held_since(None).select("event_id")) == [
        ("b",),
        ("c",),
    ]


def test_replay_loads_corrected_records_and_keeps_invalid_ones_quarantined(
    spark, warehouse
):
    def to_csv(**values: str) -> str:
        return make_csv_text(STANDARD, values).split("\n")[1]

    bad_time_csv = make_csv_text(
        STANDARD, {"EventID": "a"}, *[{"EventDate": "never"}] * 4
    )
    missing_site_csv = make_csv_text(
        STANDARD, {"EventID": "d"}, {"EventID": "B"}
    ).replace("SiteID", "Other")
    load(
        warehouse, Standard={"Standard_1": bad_time_csv, "Standard_2": missing_site_csv}
    )
    lines = [
        (3, to_csv(EventID="old")),
        (3, to_csv(EventID="b")),
        (4, to_csv(EventID="A")),
        (5, to_csv(IP="1,2")),
        (2, ""),
    ]
    corrections = [
        (fix_id, "Standard", "Standard_1", *fix) for fix_id, fix in enumerate(lines)
    ]
    values = [
        ("SiteID", "1"),
        ("SiteID", "007"),
        ("siteid", "9"),
        ("EventID", "ignored"),
    ]
    defaults = [
        (fix_id, "Standard", "Standard_2", *fix) for fix_id, fix in enumerate(values)
    ]
    fixes = (
        spark.createDataFrame(corrections, SCHEMAS["line_corrections"]),
        spark.createDataFrame(defaults, SCHEMAS["column_defaults"]),
    )

    outcomes = replay_quarantine(warehouse, *fixes).orderBy("file_name", "line_no")
    assert outcomes.select("outcome", "reason", "record_id", "site_id").collect() == [
        ("loaded", None, "b", "1"),
        ("duplicate", None, "A", "1"),
        ("rejected", "too_many_fields", None, None),
        ("rejected", "bad_time", None, None),
        ("loaded", None, "d", "7"),
        ("duplicate", None, "B", "7"),
    ]
    assert rows_of(warehouse.standard.read().select("event_id")) == [
        ("a",),
        ("b",),
        ("d",),
    ]
    assert rows_of(warehouse.quarantine.read().select("line_no", "reason")) == [
        (5, "too_many_fields"),
        (6, "bad_time"),
    ]
    mtimes = get_file_mtimes(warehouse.root)
    assert (
        replay_quarantine(warehouse, *fixes).count() == 2
        and get_file_mtimes(warehouse.root) == mtimes
    )


def test_replay_of_sample_data_matches_loading_corrected_records(
    spark, medium, tmp_path
):
    tables = read_snapshot(medium)
    conn = connect_duckdb(medium)
    corrections, defaults = (
        {
            fix[1:4]: fix[4]
            for fix in sorted(tuple(row.values()) for row in tables[name])
        }
        for name in ("line_corrections", "column_defaults")
    )
    loaded_files = {row[:2] for row in query_expected_rows(conn, "load_reconciliation")}
    quarantined = [
        row
        for row in query_expected_rows(conn, "feed_quarantine")
        if row[:2] in loaded_files
    ]
    for feed in EVENT_FEEDS:
        lines_desc = sorted(tables[feed.lines_table], key=lambda row: -row["line_no"])
        headers, fixed_lines = {
            row["file_name"]: row["line"].strip("\ufeff\r") for row in lines_desc
        }, {}
        for _, name, line_no, _, line in (
            row for row in quarantined if row[0] == feed.name
        ):
            missing = [
                field.header
                for field in feed.fields
                if field.header not in headers[name].split(",")
            ]
            filled = {
                column: defaults[key]
                for column in missing
                if (key := (feed.name, name, column)) in defaults
            }
            fixed_lines[name, -1] = ",".join([*filled, headers[name]])
            fixed_lines[name, line_no] = ",".join(
                [*filled.values(), corrections.get((feed.name, name, line_no), line)]
            )
        tables[feed.lines_table] = [
            {"file_name": n, "line_no": i, "line": line}
            for (n, i), line in fixed_lines.items()
        ]
    fixed_conn = connect_duckdb(write_snapshot(tmp_path, **tables))

    seen = {
        (row[0], *row[-1])
        for name in ("stored_facts", "loaded_facts")
        for row in query_expected_rows(conn, name)
    }
    expected = [
        (*row[:3], "rejected", row[3], *[None] * 4)
        for row in query_expected_rows(fixed_conn, "feed_quarantine")
    ]
    for row in sorted(query_expected_rows(fixed_conn, "waiting_facts")):
        expected.append(
            (
                *row[:3],
                "duplicate" if (row[0], *row[-1]) in seen else "loaded",
                None,
                *row[3:7],
            )
        )
        seen.add((row[0], *row[-1]))
    assert {row[3] for row in expected} == {"rejected", "duplicate", "loaded"}
    assert_same_rows(quarantine_replay(spark, medium), expected)


def test_rollback_promotes_next_duplicate_and_allows_file_reload(spark, warehouse):
    def to_csv(**revenues: str) -> str:
        return make_csv_text(
            CONVERSION,
            *(
                {"ConversionID": name, "Revenue": amount}
                for name, amount in revenues.items()
            ),
        )

    texts = {
        "1.csv": to_csv(a="1"),
        "2.csv": to_csv(a="2", b="2", c="2") + "broken\n",
        "3.csv": to_csv(B="3"),
    }
    files = load(warehouse, Conversion=texts)
    file_names = spark.sql("SELECT '2.csv' AS file_name")

    assert rows_of(
        roll_back(warehouse, files, file_names).select("record_id", "new_file_name")
    ) == [("b", "3.csv"), ("c", None)]
    mtimes = get_file_mtimes(warehouse.root)
    assert (
        roll_back(warehouse, files, file_names).count()
        == 0
        == warehouse.quarantine.read().count()
    )
    assert get_file_mtimes(warehouse.root) == mtimes

    load(warehouse, Conversion={"2.csv": to_csv(c="4")})
    assert rows_of(warehouse.conversions.read().select("conversion_id", "revenue")) == [
        ("B", 3),
        ("a", 1),
        ("c", 4),
    ]
