"""CLI tests, from creating a warehouse over existing tables through a daily run to reporting."""

import pytest

from adlog.catalog import all_queries
from adlog.cli import main
from adlog.feeds import STANDARD
from adlog.reports.delivery import advertiser_daily_delivery, campaign_site_report
from adlog.storage.warehouse import Warehouse
from adlog.trials.loads import STORED_TABLES
from tests.compare import assert_same_rows, rows_of
from tests.snapshots import make_csv_text


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


@pytest.mark.parametrize(
    "arguments",
    [["--name", "missing"], ["--name", "reach_frequency", "--set", "colour=red"]],
)
def test_rejects_unknown_query_or_parameter(spark, small, arguments):
    with pytest.raises(SystemExit, match="no (query|parameter)"):
        main(["query", "--data", small, *arguments])


def test_warehouse_lifecycle(spark, small, tmp_path):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    extracted_dir = tmp_path / "unpacked"
    warehouse = Warehouse(spark, root)

    def run_cli(command: str, *options: str) -> None:
        main([command, f"--warehouse={root}", *options])

    run_cli(
        "create", *(f"--adopt={name}={small}/{name}.parquet" for name in STORED_TABLES)
    )
    assert_same_rows(
        advertiser_daily_delivery(spark, root), advertiser_daily_delivery(spark, small)
    )

    run_cli(
        "sync", f"--deliveries={small}/deliveries.parquet", f"--landing={landing_dir}"
    )
    run_cli("stream", f"--landing={landing_dir}", "--today=2024-07-14")
    count_after_stream = warehouse.conversions.read().count()
    run_cli("daily", f"--landing={landing_dir}", "--date=2024-07-14")
    assert (
        warehouse.standard.read()
        .filter("event_day BETWEEN '2024-07-04' AND '2024-07-13'")
        .count()
        > 0
    )
    assert warehouse.conversions.read().count() == count_after_stream

    extracted_dir.mkdir()
    (extracted_dir / "Standard.csv").write_text(
        make_csv_text(STANDARD, {"EventID": "only"})
    )
    run_cli("load", "--feed=Standard", f"--folder={extracted_dir}", "--date=2024-07-15")
    run_cli(
        "reload", f"--folder={extracted_dir}", "--first=2024-07-04", "--last=2024-07-04"
    )
    assert rows_of(
        warehouse.standard.read().filter("event_day = '2024-07-04'").select("event_id")
    ) == [("only",)]

    run_cli("merge")
    run_cli("migrate")
    run_cli("compact", "--first=2024-07-01", "--last=2024-07-31")
    run_cli(
        "cleanup", f"--landing={landing_dir}", "--date=2024-07-15", "--keep-days=60"
    )
    run_cli("refresh")
    events_df = warehouse.standard.read()
    assert str(events_df.selectExpr("min(event_day)").first()[0]) == "2024-05-15"
    assert (
        warehouse.daily_counts.read().selectExpr("sum(events)").first()[0]
        == events_df.count()
    )

    run_cli(
        "sql",
        "--statement=SELECT count(*) AS events FROM MM_Events",
        f"--output={tmp_path}/answer",
    )
    assert spark.read.parquet(f"{tmp_path}/answer").first().events == events_df.count()

    main(
        [
            "query",
            "--name=reach_frequency",
            f"--data={root}",
            "--set=top_frequency=2",
            f"--output={tmp_path}/out",
        ]
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out").select("frequency").distinct()
    ) == [(1,), (2,)]
    total_impressions = (
        campaign_site_report(spark, root).selectExpr("sum(impressions)").first()[0]
    )
    assert total_impressions == events_df.filter("event_type_id = 1").count()
