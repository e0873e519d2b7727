"""Tests for reading CSV exports. All data, including malformed lines, is synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from tallyhouse import ALL_DAYS, Days, Exports
from tallyhouse.jobs.clean import quarantine_exports
from tallyhouse.jobs.ingest import ingest_export
from tallyhouse.jobs.runs import run_etl
from tallyhouse.sources.landing import LINE_COLUMNS, dated_records, records, split_lines
from tallyhouse.tables import (
    EVENT,
    REJECTED_LINES,
    ROSTER,
    SOURCE_TABLES,
    MissingColumnsError,
)
from tallyhouse.views import Frames, Layers
from tests.awkward import generate_edge_case_lines
from tests.support import collect_star_schema, day, make_df, values

HEADER = ",".join(EVENT.columns)


def write_landing_file(landing_dir, lines, filename="part.csv", table=EVENT):
    (landing_dir / table.name).mkdir(exist_ok=True)
    (landing_dir / table.name / filename).write_text(
        "\n".join(lines) + "\n", newline=""
    )


def make_edge_case_records():
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a ",\\#\t\n\ré\0', k=rng.randrange(5)))
            for _ in EVENT.columns
        ]
        for _ in range(1000)
    ]
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return lines, [tuple(field or None for field in row) for row in rows]


def collect_ordered_records(export_df):
    return [row[1:] for row in values(records(export_df))]


def test_split_lines_parses_csv_writer_output(spark):
    lines, expected = make_edge_case_records()
    lines_df = make_df(
        spark, LINE_COLUMNS, [(n, "event", line) for n, line in enumerate(lines)]
    )
    assert collect_ordered_records(split_lines(lines_df, EVENT)) == expected


def test_multiline_scan_parses_csv_writer_output(spark, tmp_path):
    lines, expected = make_edge_case_records()
    write_landing_file(tmp_path, [HEADER, *lines])
    assert (
        collect_ordered_records(
            Exports(spark, str(tmp_path), multiline=True).scan(EVENT)
        )
        == expected
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    write_landing_file(
        tmp_path,
        ["event_name,note,user_id,id,event_timestamp", "login,x,NA,7,2023-01-01"],
    )
    export_df = Exports(spark, str(tmp_path)).scan(EVENT)
    assert collect_ordered_records(export_df) == [
        ("7", "2023-01-01", None, "login", ("x",))
    ]


def test_missing_column_raises(spark, tmp_path):
    write_landing_file(tmp_path, ["id,event_timestamp,user_id"])
    with pytest.raises(MissingColumnsError, match="event_name"):
        Exports(spark, str(tmp_path)).scan(EVENT)


def test_header_mismatch_between_files_raises(spark, tmp_path):
    write_landing_file(tmp_path, [HEADER, "1,2023-01-01,ann,login"], "a.csv")
    write_landing_file(
        tmp_path,
        ["id,event_timestamp,event_name,user_id", "2,2023-01-01,login,ann"],
        "b.csv",
    )
    with pytest.raises(Exception, match="header does not conform"):
        Exports(spark, str(tmp_path)).scan(EVENT).collect()


def test_row_order_is_preserved_across_files_and_splits(spark, tmp_path):
    ids_by_file = {
        "a 1%.csv": range(100),
        "b.csv": range(100, 900),
        "ç.csv": range(900, 1000),
    }
    for filename, ids in ids_by_file.items():
        write_landing_file(
            tmp_path, [HEADER, *(f"{n},2023-01-01,ann,login" for n in ids)], filename
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    export_df = Exports(small_split_session, str(tmp_path)).scan(EVENT)
    assert export_df.rdd.getNumPartitions() > 8
    seq_id_pairs = values(records(export_df), "seq", "id")
    assert [int(event_id) for _, event_id in seq_id_pairs] == list(range(1000))
    assert len({seq for seq, _ in seq_id_pairs}) == 1000


def test_ingest_is_idempotent_and_preserves_raw_text_and_duplicates(
    spark, lake, tmp_path
):
    retained_lines = ["007,2023-01-01T23:30:00-06:00,ann,login"] * 2 + [
        "x,01/02/2023,,login"
    ]
    write_landing_file(
        tmp_path,
        [HEADER, *retained_lines, "1,junk,ann,login", "1,2023-01-01,ann", "", HEADER],
    )
    for _ in range(2):
        ingest_export(lake, Exports(spark, str(tmp_path)), EVENT)
    stored_rows = values(lake.raw.read(EVENT), "id", "event_date")
    assert stored_rows == [("007", day(1)), ("007", day(1)), ("x", day(2))]


def test_incremental_ingest_preserves_earlier_partitions(spark, lake, tmp_path):
    for user, days in (("ann", ALL_DAYS), ("bob", Days.since(day(2)))):
        write_landing_file(
            tmp_path, [HEADER, *(f"{n},{day(n)},{user},login" for n in (1, 2))]
        )
        ingest_export(lake, Exports(spark, str(tmp_path)), EVENT, days)
    assert values(lake.raw.read(EVENT), "id", "user_id") == [("1", "ann"), ("2", "bob")]


def test_rejected_records_are_quarantined(spark, lake, tmp_path):
    for table in SOURCE_TABLES:
        write_landing_file(tmp_path, [",".join(table.columns)], table=table)
    reasons = {
        "1,2023-01-01,ann,login": ("superseded", None),
        "1,2023-01-01,ann,": ("bad_value", "event_name"),
        "2,2023-01-01,ann,login,extra": ("malformed", None),
        "3,soon,ann,login": ("bad_timestamp", None),
        "x,2023-01-01,ann,login": ("bad_key", None),
    }
    write_landing_file(tmp_path, [HEADER, "2,2023-01-01,ann,login", *reasons])
    quarantine_exports(lake, Exports(spark, str(tmp_path)))
    rejected_rows = values(
        lake.quarantine.read(REJECTED_LINES), "line", "reason", "bad_field"
    )
    assert rejected_rows == sorted((line, *reason) for line, reason in reasons.items())


@pytest.mark.parametrize("multiline", [False, True])
def test_whitespace_ids_and_repeated_headers_are_read_as_records(
    spark, tmp_path, multiline
):
    write_landing_file(
        tmp_path, ["user_id", "ann", " ", "", "user_id", "bob"], table=ROSTER
    )
    export_df = Exports(spark, str(tmp_path), multiline).scan(ROSTER)
    assert collect_ordered_records(export_df) == [
        ("ann",),
        (" ",),
        ("user_id",),
        ("bob",),
    ]


def test_record_split_inside_quoted_field_is_malformed(spark, tmp_path):
    write_landing_file(tmp_path, [HEADER, '1,2023-01-01,ann,"failed:', 'twice"'])
    assert values(Exports(spark, str(tmp_path)).scan(EVENT), "malformed") == [
        (True,),
        (True,),
    ]


def test_only_explicit_order_column_overrides_line_order(spark, tmp_path):
    write_landing_file(
        tmp_path, ["seq,user_id", "2,ann", "1,bob", "x,cy"], table=ROSTER
    )
    line_order_df = records(Exports(spark, str(tmp_path)).scan(ROSTER)).orderBy("seq")
    assert line_order_df.select("user_id", "added.seq_").collect() == [
        ("ann", "2"),
        ("bob", "1"),
        ("cy", "x"),
    ]
    seq_order_df = Exports(spark, str(tmp_path), order_column="seq").scan(ROSTER)
    assert collect_ordered_records(seq_order_df) == [("bob",), ("ann",)]
    with pytest.raises(MissingColumnsError, match="line_number"):
        Exports(spark, str(tmp_path), order_column="line_number").scan(ROSTER)


def test_csv_files_and_numbered_lines_produce_same_star_schema(spark, lake, tmp_path):
    lines = [
        tuple(line.values())
        for line in generate_edge_case_lines(300)
        if "\n" not in line["line"]
    ]
    lines_df = make_df(spark, LINE_COLUMNS, lines)
    raw_dfs = {}
    for table in SOURCE_TABLES:
        table_lines = [line for _, name, line in lines if name == table.name]
        for name, part in {
            "a.csv": table_lines[:100],
            "b.csv": table_lines[100:],
        }.items():
            write_landing_file(tmp_path, [",".join(table.columns), *part], name, table)
        raw_dfs[table] = (dated_records if table.day_column else records)(
            split_lines(lines_df, table)
        )
    run_etl(lake, Exports(spark, str(tmp_path)), date.min, date.max)
    assert collect_star_schema(lake.curated) == collect_star_schema(
        Layers.computed_from(Frames(spark, raw_dfs)).curated
    )
