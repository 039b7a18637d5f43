"""Parse event file lines into typed records: map columns by header, validate, clean and cast."""

from pyspark.sql import DataFrame

from adlog.feeds import Feed, Field, Text, Time
from adlog.functions.numbers import (
    is_integer,
    parse_lenient_number,
    parse_strict_integer,
)
from adlog.functions.text import (
    clean_referrer,
    truncate_to_width,
    literal_list,
    split_fields,
    without_apostrophes,
    strip_carriage_return,
)
from adlog.functions.times import parse_log_time
from adlog.operators.joins import join_lookup
from adlog.sources.text_files import TextFiles


def extract_raw_fields(files: TextFiles, feed: Feed) -> DataFrame:
    """Return one row per record, with the raw text of each of the feed's columns.

    Columns are resolved by name against the file's header; for duplicate names, the last occurrence is used. A column
    is null if it is missing from the header or the record is too short. Positions are computed once per file. If the
    index has a ``defaults`` map, it provides values for columns missing from the header.
    """
    has_defaults = "defaults" in files.index.columns
    expected_headers = literal_list(field.header for field in feed.fields)
    file_schemas = files.index.selectExpr(
        "*", f"{split_fields('header')} AS names"
    ).selectExpr(
        *files.key,
        "header_line_no",
        "header",
        "size(names) AS header_width",
        f"transform(array({expected_headers}), n -> int(size(names) - nullif(array_position(reverse(names), n), 0)))"
        " AS positions",
        f"transform(array({expected_headers}), n -> {'defaults[n]' if has_defaults else 'string(NULL)'}) AS supplied",
        "if(array_contains(zip_with(positions, supplied, (p, s) -> p IS NULL AND s IS NULL), true),"
        " NULL, coalesce(array_max(positions) + 1, 0)) AS needed_width",
    )
    cell_template = "get(cells, positions[{0}])"
    value_template = (
        f"if(positions[{{0}}] IS NULL, supplied[{{0}}], {cell_template})"
        if has_defaults
        else cell_template
    )
    records = join_lookup(files.lines, file_schemas, files.key).filter(
        "line_no <> header_line_no"
    )
    # Wrap the split in a generator so it is evaluated once instead of being inlined into every downstream filter.
    tokenized = records.selectExpr(
        "*", f"explode(array({split_fields(strip_carriage_return('line'))})) AS cells"
    )
    return tokenized.selectExpr(
        *files.origin,
        "line",
        "header",
        "size(cells) > header_width AS too_many_fields",
        "coalesce(size(cells) < needed_width, true) AS missing_column",
        "size(cells) AS field_count",
        *(
            f"{value_template.format(index)} AS {name}"
            for index, name in enumerate(feed.columns)
        ),
    )


def validate_records(files: TextFiles, feed: Feed) -> DataFrame:
    """Clean text fields, parse ``event_time`` and set a rejection ``reason`` on invalid records."""
    cleaned = extract_raw_fields(files, feed).selectExpr(
        *files.origin,
        "line",
        "header",
        "too_many_fields",
        "missing_column",
        *(f"{_clean_field_expr(field, feed)} AS {field.name}" for field in feed.fields),
    )
    is_invalid_advertiser = (
        f"NOT {is_integer('advertiser_id')}" if feed.per_advertiser else "false"
    )
    with_event_time = cleaned.selectExpr(
        "*", f"explode(array({parse_log_time(feed.time_column)})) AS event_time"
    )
    return with_event_time.selectExpr(
        *files.origin,
        "line",
        "header",
        *feed.columns,
        "event_time",
        f"""CASE WHEN too_many_fields THEN 'too_many_fields'
                 WHEN missing_column THEN 'missing_column'
                 WHEN {is_invalid_advertiser} THEN 'bad_advertiser'
                 WHEN event_time IS NULL THEN 'bad_time' END AS reason""",
    )


def parse_records(files: TextFiles, feed: Feed) -> DataFrame:
    """Parse records into their storage types. Rejected records keep a ``reason`` and the raw ``line`` and ``header``.

    Standard records also get ``sent_advertiser_id``, the id before it is clamped to the range of its storage type.
    """
    extra_columns = (
        [f"{parse_strict_integer('advertiser_id')} AS sent_advertiser_id"]
        if feed.per_advertiser
        else []
    )
    return validate_records(files, feed).selectExpr(
        *files.origin,
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        "if(reason IS NULL, NULL, header) AS header",
        *extra_columns,
        *(f"{_cast_field_expr(field)} AS {field.name}" for field in feed.fields),
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "line", "header")


def to_fact_schema(records: DataFrame, feed: Feed) -> DataFrame:
    """Project accepted, routed records onto the fact table schema."""
    return records.selectExpr(
        *feed.stored_columns, "file_name AS source_file", "line_no AS source_line"
    )


def rejected(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that failed validation, projected onto the quarantine table schema."""
    return records.filter("reason IS NOT NULL").selectExpr(
        f"'{feed.name}' AS feed",
        "archive_name" if "archive_name" in records.columns else "'' AS archive_name",
        "file_name",
        "line_no",
        "reason",
        "line",
        "header",
    )


def _clean_field_expr(field: Field, feed: Feed) -> str:
    if field.name == "referrer":
        return clean_referrer(field.name)
    return without_apostrophes(field.name) if feed.per_advertiser else field.name


def _cast_field_expr(field: Field) -> str:
    match field.kind:
        case Time():
            return "event_time"
        case Text(width, is_fixed_width):
            truncated = truncate_to_width(field.name, width)
            return f"rtrim({truncated})" if is_fixed_width else truncated
        case numeric_type:
            return parse_lenient_number(field.name, numeric_type)
