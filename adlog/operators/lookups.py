"""Parse lookup ("Match") files. The file name determines the target table and the header defines its columns."""

from pyspark.sql import DataFrame

from adlog.functions.names import lookup_table_of
from adlog.functions.numbers import INT, parse_lenient_number
from adlog.functions.text import (
    clean_lookup_text,
    truncate_to_width,
    split_fields,
    strip_carriage_return,
)
from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup
from adlog.sources.text_files import TextFiles

# A lookup column is an integer if its name starts with this prefix, and text of this width otherwise.
INTEGER_PREFIX = "ID"
TEXT_WIDTH = 255


def infer_schemas(files: TextFiles) -> DataFrame:
    """Infer ``column_names`` for each ``table_name`` from the header of its first file (``source_file``)."""
    return aggregate_by(
        files.index.filter("header IS NOT NULL"),
        [f"{lookup_table_of('file_name')} AS table_name"],
        "min(file_name) AS source_file",
        f"{split_fields(clean_lookup_text('min_by(header, file_name)'))} AS column_names",
    )


def split_lines(files: TextFiles) -> DataFrame:
    """Clean every line, including headers, and split it into a ``cells`` array."""
    file_index = files.index.selectExpr(
        "*", f"{lookup_table_of('file_name')} AS table_name"
    )
    line_expr = f"if(line_no = header_line_no, header, {strip_carriage_return('line')})"
    return join_lookup(files.lines, file_index, files.key).selectExpr(
        "table_name",
        "file_name",
        "line_no",
        "line",
        "line_no = header_line_no AS is_header",
        f"{split_fields(clean_lookup_text(line_expr))} AS cells",
    )


def find_malformed_files(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return files in which a line's field count differs from the table schema, with the ``first_bad_line``."""
    field_counts = aggregate_by(
        lines,
        ["table_name", "file_name", "size(cells) AS width"],
        "min(line_no) AS line_no",
    )
    mismatches = field_counts.join(schemas, "table_name").filter(
        "width <> size(column_names)"
    )
    return aggregate_by(mismatches, ["file_name"], "min(line_no) AS first_bad_line")


def lookup_rows(lines: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the records of well-formed files, with ``cells`` normalized to the table's column types.

    Fields map to columns by position, so one line with the wrong field count invalidates the whole file.
    """
    normalize_expr = (
        f"if(startswith(name, '{INTEGER_PREFIX}'), "
        f"string({parse_lenient_number('cell', INT)}), {truncate_to_width('cell', TEXT_WIDTH)})"
    )
    return (
        lines.filter("NOT is_header")
        .join(find_malformed_files(lines, schemas), "file_name", "left_anti")
        .join(schemas, "table_name")
        .selectExpr(
            "file_name",
            "line_no",
            "table_name",
            f"zip_with(cells, column_names, (cell, name) -> {normalize_expr}) AS cells",
        )
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the last loaded row per table and id (the first cell), with a version count and a ``changed`` flag."""
    load_order = ", ".join(
        name for name in ("batch", "file_name", "line_no") if name in df.columns
    )
    versions = aggregate_by(
        df,
        ["table_name", "cells[0] AS lookup_id"],
        f"max(struct({load_order}, cells)) AS latest",
        "count(*) AS versions",
        "min(cells) <> max(cells) AS changed",
    )
    return versions.selectExpr(
        "table_name",
        "lookup_id",
        "latest.cells",
        "latest.file_name",
        "versions",
        "changed",
    )
