"""Test scalar SQL expressions with fixed examples and property-based comparisons against plain Python."""

import re
from datetime import date, datetime
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlog.functions import names, numbers, text, times
from tests.snapshots import EDGE_CASE_NUMBERS, EDGE_CASE_TIMES, log_time

batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expressions(spark, values: list[str], *expressions: str) -> list[tuple]:
    df = spark.createDataFrame(pa.table({"v": pa.array(values, pa.string())}))
    return [tuple(row) for row in df.coalesce(1).selectExpr(*expressions).collect()]


EXAMPLES = {
    text.clean_referrer: {
        "http://a.example/p?x=1": "http://a.example/p",
        "http://a.example/p;s=1?x": "http://a.example/p",
        "http://a.example/o'k#top": "http://a.example/ok#top",
        "?x": "",
    },
    text.without_apostrophes: {"u'1'": "u1"},
    text.header_text: {
        "\ufeffa,é\r": "a,é",
        "a\r\r": "a\r",
        "\r": "",
        "\ufeff\ufeffa": "\ufeffa",
    },
    text.clean_lookup_text: {'"7","Acme™ Toys"': "7,Acme Toys"},
    text.referrer_host: {
        "HTTPS://A.example:80/x": "a.example",
        "http://": None,
        " http://a": None,
        "httpſ://a": None,
    },
    times.parse_log_time: {
        "1/2/2024 12:00:00 AM": datetime(2024, 1, 2),
        "01/02/2024 12:05:09 PM": datetime(2024, 1, 2, 12, 5, 9),
        "1/2/2024 1:5:9 pm": datetime(2024, 1, 2, 13, 5, 9),
        "3/10/2024 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "2/30/2024 1:00:00 AM": None,
        "1/2/24 1:00:00 AM": None,
        "1/2/2024 1:00:00 AM\n": None,
    },
    names.lookup_table_of: {
        "MM_CLD_Match_AdvertisersMatchFile_240115.csv": "Advertisers",
        "MM_CLD_Match_SitesMatchfile_240115.csv": "Sites",
    },
    names.advertiser_table_of: {"Acme Toys": "Std_Acme_Toys", "": "Std_"},
    names.file_date: {
        "a_240115.csv.zip": date(2024, 1, 15),
        "a240115_03.zip": date(2024, 1, 15),
        "a_690101.csv": date(1969, 1, 1),
        "_681231": date(2068, 12, 31),
        "a_20240115.csv": None,
        "a_241399.csv": None,
        "240115": None,
        "": None,
    },
    names.base_name: {"/in/Rich/a.csv": "a.csv", "a.csv": "a.csv", "in/": ""},
    names.parent_folder: {"/in/Rich/a.csv": "/in/Rich", "a.csv": "", "/a.csv": ""},
    names.is_wanted_delivery: {
        "a.done": False,
        "info": False,
        "latest_Rich.zip": False,
        "Test_Rich.zip": True,
    },
    names.feed_of: {
        "a_Rich_Rich.zip": "Rich",
        "Rich_Standard.zip": None,
        "rich.zip": None,
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_expressions_match_examples(spark, rule):
    cases = EXAMPLES[rule]
    assert evaluate_expressions(spark, list(cases), rule("v")) == [
        (expected,) for expected in cases.values()
    ]


def reference_parse_number(
    raw_value: str, numeric_type: numbers.Number
) -> tuple[Decimal, str]:
    match = re.match(
        r" *([+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?)", raw_value
    )
    if not match:
        return Decimal(0), "no_number" if raw_value else "empty"
    with localcontext(prec=200, Emax=MAX_EMAX, Emin=MIN_EMIN):
        exact = Decimal(match[1])
        rounded = (
            exact
            if abs(exact) > 10**30
            else exact.quantize(Decimal(1).scaleb(-numeric_type.scale), ROUND_HALF_UP)
        )
    clamped = min(
        max(rounded, Decimal(numeric_type.lowest)), Decimal(numeric_type.highest)
    )
    if clamped != rounded:
        return clamped, "clamped"
    if rounded != exact:
        return clamped, "rounded"
    return clamped, "trailing_text" if raw_value[match.end() :].strip(" ") else "clean"


@pytest.mark.parametrize(
    "kind",
    [numbers.TINYINT, numbers.INT, numbers.MONEY],
    ids=lambda kind: kind.sql_type,
)
@batch_settings
@given(
    generated=st.lists(st.text("01459.+-eE x", max_size=14), min_size=150, max_size=150)
)
def test_lenient_number_parsing_matches_decimal_reference(spark, kind, generated):
    values = [
        *EDGE_CASE_NUMBERS,
        "1e-999999999999",
        "0." + "4" + "9" * 60,
        "-9223372036854775808",
        *generated,
    ]
    results = evaluate_expressions(
        spark,
        values,
        numbers.parse_lenient_number("v", kind),
        numbers.coercion_outcome("v", kind),
    )
    assert dict(zip(values, results)) == {
        value: reference_parse_number(value, kind) for value in values
    }


@batch_settings
@given(
    moments=st.lists(
        st.datetimes(min_value=datetime(1000, 1, 1)), min_size=50, max_size=50
    )
)
def test_timestamps_round_trip_through_text_and_seconds(spark, moments):
    moments = [timestamp.replace(microsecond=0) for timestamp in moments]
    parsed_expr = times.parse_log_time("v")
    results = evaluate_expressions(
        spark,
        list(map(log_time, moments)),
        times.from_seconds(times.to_seconds(parsed_expr)),
        times.hour_start(parsed_expr),
    )
    assert results == [
        (timestamp, timestamp.replace(minute=0, second=0)) for timestamp in moments
    ]


def test_sql_literals_preserve_special_characters(spark):
    values = [
        "",
        "o'k",
        "back\\slash\\",
        "line\nfeed",
        "${spark.app.name}",
        "{braces}",
        "%_",
    ]
    assert evaluate_expressions(spark, [""], *map(text.literal, values)) == [
        tuple(values)
    ]


def test_folder_names_are_short_path_safe_and_unique(spark):
    table_names = [
        "Std_a",
        "Std_A",
        "Std_a/b",
        "Std_a b",
        "",
        "長" * 300,
        "長" * 301,
        "*",
    ]
    folders = [
        folder
        for (folder,) in evaluate_expressions(
            spark, table_names, names.safe_folder_name("v")
        )
    ]
    assert len({folder.lower() for folder in folders}) == len(table_names)
    assert all(re.fullmatch(r"[A-Za-z0-9_.+-]{1,90}", folder) for folder in folders)


def test_parsing_does_not_depend_on_ansi_mode(spark):
    expressions = [
        numbers.parse_lenient_number("v", numbers.MONEY),
        numbers.parse_strict_integer("v"),
        times.parse_log_time("v"),
    ]
    ansi_results = evaluate_expressions(
        spark, EDGE_CASE_NUMBERS + EDGE_CASE_TIMES, *expressions
    )
    spark.conf.set("spark.sql.ansi.enabled", False)
    try:
        assert (
            evaluate_expressions(
                spark, EDGE_CASE_NUMBERS + EDGE_CASE_TIMES, *expressions
            )
            == ansi_results
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
