"""Read and write typed tables as CSV for reporting tools, with lossless round trips."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.functions.parsing import parse_as
from tallyhouse.sources.added import ADDED_STRUCT_COLUMN, pack_added_columns
from tallyhouse.sources.files import Location
from tallyhouse.sources.landing import CSV_DIALECT
from tallyhouse.tables import AMOUNT, TEXT, TOTAL, Table

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Fields may contain line breaks, so files are not splittable. Cap their size for parallel reads.
_ROWS_PER_FILE = 2_000_000
_EXPORTED_FILE = re.compile(r"\.?(part-\d+-.+\.csv|_SUCCESS|_temporary)(\.crc)?")


@dataclass(frozen=True)
class CsvTables:
    """CSV storage where each table is a `<name>.csv` directory of part files with headers."""

    spark: SparkSession
    folder: str

    def write(self, table: Table, df: DataFrame) -> None:
        """Write a table's declared columns, then its added columns, with nulls as empty fields.

        Overwrites a previous export. If the path contains any other files, raises
        `FileExistsError` without modifying them.
        """
        existing_files = Location(self.spark, self._path(table)).children()
        if not all(map(_EXPORTED_FILE.fullmatch, existing_files)):
            raise FileExistsError(
                f"{self._path(table)} holds files that are not an earlier export"
            )
        added_columns = (
            [f"{ADDED_STRUCT_COLUMN}.*"] if ADDED_STRUCT_COLUMN in df.columns else []
        )
        output_df = df.select(
            *(
                _format_column(name, data_type)
                for name, data_type in table.columns.items()
            ),
            *added_columns,
        )
        writer = output_df.write.options(
            maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
        )
        writer.mode("overwrite").csv(self._path(table))

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read a table using its declared schema, failing on missing columns or malformed values.

        Also accepts output from other tools: single files, columns in any order, integers
        formatted as `3.0` and booleans formatted as `True`.
        """
        reader = self.spark.read.options(**_CSV_OPTIONS)
        raw_df = reader.csv(
            self._path(table), multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        table.require_columns(raw_df.columns)
        parsed_columns = (
            _parse_column(name, data_type) for name, data_type in table.columns.items()
        )
        added_columns = (
            (name, col(f"`{name}`"))
            for name in raw_df.columns
            if name not in table.stored_columns
        )
        return table.on_days(
            raw_df.select(*parsed_columns, *pack_added_columns(table, added_columns)),
            days,
        )

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.csv"


def _format_column(name: str, data_type: str) -> Column:
    if data_type in (AMOUNT, TOTAL):
        # By default the CSV writer uses scientific notation for small decimals, such as `1E-8`.
        return expr(f"format_number(`{name}`, '0.00000000')").alias(name)
    return col(name)


def _parse_column(name: str, data_type: str) -> Column:
    raw_value = col(name)
    if data_type == TEXT:
        return raw_value
    is_integer = data_type in ("int", "bigint")
    parsed = parse_as(
        regexp_replace(raw_value, r"\.0*\z", "") if is_integer else raw_value, data_type
    )
    parse_error = raise_error(
        concat(lit(f"Cannot read {name} as {data_type}: "), raw_value)
    )
    return when(raw_value.isNotNull(), coalesce(parsed, parse_error)).alias(name)
