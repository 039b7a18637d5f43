"""Lookup storage: one typed, append-only table per lookup, with the schema taken from its first file."""

from pyspark.sql import DataFrame, SparkSession

from adlog.functions.names import safe_folder_name
from adlog.functions.text import quote_identifier, literal
from adlog.operators.aggregates import stack
from adlog.operators.lookups import INTEGER_PREFIX
from adlog.storage.tables import KeyedTable, Table, create_empty_df

ROW_SCHEMA = "batch STRING, file_name STRING, line_no BIGINT, table_name STRING, cells ARRAY<STRING>"
RESERVED_NAMES = ("batch", "source_file", "source_line")


class LookupTable(Table):
    """A single lookup table. Rows have no natural key, so they are identified by source file and line number."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, header_names: list[str]
    ):
        self.name = name
        self.cell_columns = [
            quote_identifier(column)
            for column in deduplicate_column_names(header_names)
        ]
        self.cell_types = [
            "INT" if column.startswith(INTEGER_PREFIX) else "STRING"
            for column in header_names
        ]
        columns_ddl = ", ".join(
            f"{column} {dtype}"
            for column, dtype in zip(self.cell_columns, self.cell_types)
        )
        super().__init__(
            spark, path, f"{columns_ddl}, source_file STRING, source_line BIGINT"
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows of ``df`` that belong to this lookup and are not already stored."""
        typed_df = df.filter(f"table_name = {literal(self.name)}").selectExpr(
            *(
                f"CAST(cells[{position}] AS {dtype}) AS {column}"
                for position, (column, dtype) in enumerate(
                    zip(self.cell_columns, self.cell_types)
                )
            ),
            "file_name AS source_file",
            "line_no AS source_line",
        )
        self.append_missing(typed_df, ["source_file", "source_line"])

    def as_cells(self) -> DataFrame:
        cell_exprs = ", ".join(f"string({column})" for column in self.cell_columns)
        return self.read_with_batch().selectExpr(
            "batch",
            "source_file AS file_name",
            "source_line AS line_no",
            f"{literal(self.name)} AS table_name",
            f"array({cell_exprs}) AS cells",
        )


class LookupStore:
    """All lookup tables in a warehouse, along with their layouts, rejected files and current rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.layouts = Table(
            spark,
            f"{root}/lookup_layouts",
            "table_name STRING, source_file STRING, column_names ARRAY<STRING>",
        )
        self.rejected = Table(
            spark,
            f"{root}/rejected_lookups",
            "file_name STRING, line_no BIGINT, line STRING, first_bad_line BIGINT",
        )
        self.current = KeyedTable(
            spark,
            f"{root}/current_lookups",
            "table_name STRING, lookup_id STRING, cells ARRAY<STRING>, file_name STRING, "
            "versions BIGINT, changed BOOLEAN",
            key=["table_name", "lookup_id"],
        )
        self._tables: dict[str, LookupTable] = {}
        self._layouts_version = 0

    def tables(self) -> dict[str, LookupTable]:
        """Return the lookup tables keyed by name."""
        if self._layouts_version != self.layouts.version:
            self._layouts_version = self.layouts.version
            layouts_df = self.layouts.read().selectExpr(
                "table_name", "column_names", safe_folder_name("table_name")
            )
            self._tables = {
                name: LookupTable(
                    self.spark,
                    f"{self.root}/lookups/table-{folder}",
                    name,
                    header_names,
                )
                for name, header_names, folder in layouts_df.collect()
            }
        return self._tables

    def rows(self, *names: str) -> DataFrame:
        """Return the rows of the named lookups (all by default), with their values as string arrays."""
        selected_tables = [
            table for name, table in self.tables().items() if not names or name in names
        ]
        return stack(
            [
                create_empty_df(self.spark, ROW_SCHEMA),
                *(table.as_cells() for table in selected_tables),
            ]
        )


def deduplicate_column_names(header_names: list[str]) -> list[str]:
    """Make header names unique by appending the column position to empty, duplicate or reserved names.

    ``${`` is replaced with ``$_{`` to prevent Spark SQL variable substitution.
    """
    used_names = {"", *RESERVED_NAMES}
    column_names = []
    for position, name in enumerate(header_names, start=1):
        name = name.replace("${", "$_{")
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        column_names.append(name)
    return column_names
