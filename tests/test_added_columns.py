"""Tests that columns added by a source propagate to the fact tables, using synthetic exports."""

import pytest

from tallyhouse import Exports, Extracts
from tallyhouse.jobs.publish import register_views
from tallyhouse.jobs.restate import apply_batch
from tallyhouse.jobs.runs import load_transaction_exports
from tallyhouse.sources.added import flatten_added_columns
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import EXTRACT_NAMES, extract_columns
from tallyhouse.streaming.curated import stream_tables
from tallyhouse.streaming.feed import Feed, await_all
from tallyhouse.tables import DATED_SOURCES, DEPOSIT, FACT_DEPOSIT, WITHDRAWAL
from tests.support import (
    FakeRawSource,
    fill_record_defaults,
    day,
    values,
    write_parquet,
)


@pytest.fixture
def deliver(spark, lake, tmp_path_factory):
    def load_exports(added_columns, deposits):
        export_dir = tmp_path_factory.mktemp("delivery")
        lines = [
            ",".join([f"{n},{day(d)},ann,5,EUR,done", *extra])
            for n, d, *extra in deposits
        ]
        for table, body in {DEPOSIT: lines, WITHDRAWAL: []}.items():
            (export_dir / table.name).mkdir()
            header = ",".join([*table.columns, *added_columns])
            (export_dir / table.name / "all.csv").write_text("\n".join([header, *body]))
        load_transaction_exports(lake, Exports(spark, str(export_dir)))

    return load_exports


def test_added_column_reaches_every_layer_and_is_null_on_earlier_days(lake, deliver):
    deliver([], [(1, 1), (2, 1)])
    for _ in range(2):
        deliver(["fee"], [(2, 2, "007"), (3, 2, "1"), (3, 2, ""), (4, 2, "junk")])
        fees = values(lake.curated.read(FACT_DEPOSIT), "id", "added.fee")
        assert fees == [(1, None), (2, "007"), (3, None), (4, "junk")]
    for layer in (lake.raw, lake.trusted):
        assert ("007",) in values(layer.read(DEPOSIT), "added.fee")

    deliver([], [(4, 3)])
    fees = values(lake.curated.read(FACT_DEPOSIT), "id", "added.fee")
    assert fees == [(1, None), (2, "007"), (3, None), (4, None)]


def test_added_columns_with_arbitrary_names_round_trip_through_csv(
    spark, lake, deliver, tmp_path
):
    names = ["Fee %", "a.b", "added", "bad_field", "event_date", "ID", "line"]
    deliver(names, [(1, 1, *names)])
    csv_tables = CsvTables(spark, str(tmp_path / "csv"))
    csv_tables.write(FACT_DEPOSIT, lake.curated.read(FACT_DEPOSIT))
    (row,) = flatten_added_columns(csv_tables.read(FACT_DEPOSIT)).collect()
    assert [row[name] for name in (*names[:4], "event_date_", "ID_", "line")] == names
    assert (row.id, row.event_date) == (1, day(1))


def test_column_added_to_extracts_is_queryable_in_sql(spark, lake, tmp_path):
    for table, name in EXTRACT_NAMES.items():
        columns = extract_columns(table) | {"fee": "int"}
        write_parquet(
            tmp_path / f"{name}.parquet", columns, fill_record_defaults([{"fee": 3}])
        )
    apply_batch(lake, Extracts(spark, str(tmp_path)), day(1))
    register_views(spark, lake.curated)
    assert values(spark.sql("SELECT id, fee FROM withdrawal")) == [(1, "3")]


def test_stream_preserves_column_declared_on_restart(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.arrivals.MAX_SMALL_FILES", 1)
    inbox = tmp_path / "inbox"
    records = fill_record_defaults([{}, {}, {"id": 2, "fee": 7}, {"fee": 9}])
    for index, (added_columns, rows) in enumerate(
        [({}, records[:2]), ({"fee": "int"}, records[2:])]
    ):
        for table in DATED_SOURCES:
            columns = extract_columns(table) | (
                added_columns if table == DEPOSIT else {}
            )
            write_parquet(inbox / table.name / f"{index}.parquet", columns, rows)
        feed = Feed(spark, str(inbox), added_columns=added_columns)
        await_all([stream_tables(lake, feed, users=FakeRawSource(spark).trusted)])
    fees = values(lake.curated.read(FACT_DEPOSIT), "id", "added.fee")
    assert fees == [(1, None), (2, "7"), (4, "9")]


def test_stream_rejects_column_that_collides_with_log_partition_column(spark):
    with pytest.raises(ValueError, match="Month"):
        Feed(spark, "inbox", added_columns={"Month": "int"})
