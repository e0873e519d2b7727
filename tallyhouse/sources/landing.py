"""Read full CSV exports of the source tables into string columns, without cleaning them.

Exports arrive either as files or as a table of lines. Both produce the same schema: `seq`, `line`,
`malformed` and one string field per declared column. Files may also contain added columns.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    row_number,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.functions.parsing import null_if_missing, parse_integer, parse_timestamp
from tallyhouse.operators.frames import evaluate_once
from tallyhouse.sources.added import pack_added_columns
from tallyhouse.tables import TEXT, MissingColumnsError, Table, to_ddl

LINE_COLUMNS = {"seq": "bigint", "table_name": TEXT, "line": TEXT}

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
# Matches one complete record: a non-empty line in which every quoted field is properly closed.
CSV_RECORD_PATTERN = rf"\A(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_CORRUPT_RECORD_COLUMN = "_unparsed"
# With column pruning, the parser would not detect lines with too many or too few fields.
_CSV_PARSE_OPTIONS = {
    **CSV_DIALECT,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_POSITIONS_PER_BYTE = 1 << 10
_MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class Exports:
    """A landing directory with each source table's CSV files in `<folder>/<table name>/`.

    Set `multiline` if quoted fields contain line breaks. Such files are not splittable, so large
    exports should then be delivered as multiple files. Records are ordered by file and line,
    unless `order_column` names an integer column that defines their order.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False
    order_column: str | None = None

    def scan(self, table: Table) -> DataFrame:
        """Read every non-empty line of an export, resolving columns by header name.

        All files of an export must have the same header. A line is malformed if it has the wrong
        number of fields, an unclosed quote, or no integer in the order column. In `multiline`
        mode, `line` contains only the declared fields for well-formed records.
        """
        read_files = _read_multiline_csv_files if self.multiline else _read_csv_files
        header, df = read_files(self.spark, f"{self.folder}/{table.name}")
        table.require_columns(header)
        fields = [col(name) for name in _positional_column_names(header)]
        if self.order_column:
            if self.order_column not in header:
                raise MissingColumnsError(
                    f"The export of {table.name} lacks {self.order_column}"
                )
            df = df.withColumn(
                "seq", parse_integer(fields[header.index(self.order_column)])
            )

        declared_columns = {name: fields[header.index(name)] for name in table.columns}
        added_columns = [
            (name, null_if_missing(field))
            for name, field in zip(header, fields)
            if name not in (*declared_columns, self.order_column)
        ]
        return df.select(
            "seq",
            coalesce(
                "line", to_csv(struct(*declared_columns.values()), CSV_DIALECT)
            ).alias("line"),
            (col("malformed") | col("seq").isNull()).alias("malformed"),
            *(
                null_if_missing(field).alias(name)
                for name, field in declared_columns.items()
            ),
            *pack_added_columns(table, added_columns),
        )

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the well-formed records for `days`, keeping their fields as raw strings."""
        if table.day_column is None:
            return records(self.scan(table))
        return dated_records(self.scan(table)).where(days.covers(table.day_column))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `landing_lines.parquet`: the lines of all exports, numbered and without headers."""
    return spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(
        f"{folder}/landing_lines.parquet"
    )


def split_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse one table's lines into its declared columns. Also supports streaming DataFrames."""
    table_lines_df = lines_df.where(col("table_name") == table.name)
    fields = (null_if_missing(col(name)).alias(name) for name in table.columns)
    return _parse_csv_lines(table_lines_df, list(table.columns)).select(
        "seq", "line", "malformed", *fields
    )


def records(export: DataFrame) -> DataFrame:
    """Return `seq` and the string fields of an export's well-formed records."""
    return export.where(~col("malformed")).drop("line", "malformed")


def dated_records(export: DataFrame) -> DataFrame:
    """Return the records with a valid timestamp, adding its date part as `event_date`."""
    event_date = parse_timestamp(col("event_timestamp")).cast("date")
    return evaluate_once(records(export), {"event_date": event_date}).where(
        "event_date IS NOT NULL"
    )


def _positional_column_names(header: Sequence[str]) -> list[str]:
    """Return safe positional column names, since header names can be arbitrary strings."""
    return [f"field_{index}" for index in range(len(header))]


def _parse_csv_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    record = from_csv(
        "line",
        to_ddl(dict.fromkeys([*column_names, _CORRUPT_RECORD_COLUMN], TEXT)),
        _CSV_PARSE_OPTIONS,
    )
    is_malformed = col(_CORRUPT_RECORD_COLUMN).isNotNull() | ~col("line").rlike(
        CSV_RECORD_PATTERN
    )
    parsed_df = evaluate_once(lines_df, {"record": record}).select(
        "seq", "line", "record.*"
    )
    return parsed_df.withColumn("malformed", is_malformed)


def _read_csv_files(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read CSV files as text, because Spark's CSV reader skips whitespace-only lines.

    An initial scan validates and locates each file's header without parsing. Only lines matching
    the header are dropped; the position distinguishes it from duplicates later in the file.
    """
    lines_df = (
        _with_file_position(spark.read.text(path))
        .withColumnRenamed("value", "line")
        .where("line != ''")
    )
    header_line = (lines_df.first() or {"line": ""})["line"]
    header = next(csv.reader([header_line]))
    matches_header = replace("line", lit('"')) == header_line.replace('"', "")
    first_pos = F.min("_place")
    header_pos = F.min(when(matches_header, col("_place")))
    mismatch_error = raise_error(
        concat(lit("The header does not conform in "), "_file")
    )
    validated_pos = when(first_pos == header_pos, first_pos).otherwise(mismatch_error)
    has_repeated_header = (count_if(matches_header) > 1).alias("_repeated")
    files_df = lines_df.groupBy("_file").agg(
        validated_pos.alias("_header_place"), has_repeated_header
    )
    is_header = matches_header & (
        (col("_place") == col("_header_place")) | ~col("_repeated")
    )
    data_df = _with_file_order(lines_df, files_df).where(~is_header)
    return header, _parse_csv_lines(data_df, _positional_column_names(header))


def _read_multiline_csv_files(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    reader = spark.read.options(
        header=True, enforceSchema=False, multiLine=True, **_CSV_PARSE_OPTIONS
    )
    header = reader.csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    df = _with_file_position(reader.schema(schema).csv(path))
    df = df.toDF(*_positional_column_names(header), "line", "_file", "_place")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS _file")
    )
    return header, _with_file_order(df, files_df).withColumn(
        "malformed", isnotnull("line")
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's source path (`_file`) and an increasing position within it (`_place`).

    Each split's starting position is proportional to its byte offset. This leaves gaps, but avoids
    a shuffle.
    """
    split_start = col("_metadata.file_block_start") * _POSITIONS_PER_BYTE
    position = split_start + monotonically_increasing_id().bitwiseAND(
        _ROWS_PER_TASK - 1
    )
    return df.select(
        "*", col("_metadata.file_path").alias("_file"), position.alias("_place")
    )


def _with_file_order(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join rows to their file metadata and add a `seq` ordered by file name, then position.

    Each file is assigned an equal share of the positive bigint range.
    """
    num_files = max(len(df.inputFiles()), 1)
    file_window = Window.partitionBy(lit(0)).orderBy("_file")
    offset = (row_number().over(file_window) - 1).cast("bigint") * (
        ((1 << 63) - 1) // num_files
    )
    offsets_df = files_df.withColumn("_start", offset)
    offsets_df = (
        broadcast(offsets_df)
        if num_files <= _MAX_BROADCAST_FILES
        else offsets_df.hint("shuffle_hash")
    )
    return df.join(offsets_df, "_file").withColumn("seq", col("_start") + col("_place"))
