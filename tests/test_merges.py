"""Tests for merging incremental data into existing tables."""

import pytest

from tallyhouse import Days, tables
from tallyhouse.operators.merges import diff_rows, merge_days, merge_last_logins
from tests.support import timestamp_on_day, day, make_df, values

# Row factory for each fact table, taking a key `k`, a day number `n` and a value `v`.
FACT_ROWS = {
    tables.FACT_DEPOSIT: lambda k, n, v: (
        k,
        timestamp_on_day(n),
        "ann",
        v,
        "EUR",
        "completed",
    ),
    tables.FACT_WITHDRAWAL: lambda k, n, v: (
        k,
        timestamp_on_day(n),
        "ann",
        v,
        "web",
        "EUR",
        "pending",
    ),
    tables.FACT_USER_LEVEL: lambda k, n, v: (
        f"user{k}",
        "north",
        v,
        timestamp_on_day(n, f"0{v}:00:00"),
    ),
    tables.USER_DAILY_SNAPSHOT: lambda k, n, v: (f"user{k}", day(n), v, 0, 1, True),
    tables.DAILY_STATS: lambda k, n, v: (day(n), "EUR", k, "north", v, 1, 1, 20, 30),
}
parametrize_fact_tables = pytest.mark.parametrize(
    "table", FACT_ROWS, ids=lambda table: table.name
)


def check_merge(spark, table, stored, increment, expected):
    make_row = FACT_ROWS[table]
    stored_df = make_df(spark, table.columns, [make_row(*args) for args in stored])
    increment_df = make_df(
        spark, table.columns, [make_row(*args) for args in increment]
    )
    merged_df = merge_days(stored_df, increment_df, table, Days.on(day(2)))
    remerged_df = merge_days(merged_df, increment_df, table, Days.on(day(2)))
    assert values(merged_df, *table.columns) == sorted(
        make_row(*args) for args in expected
    )
    assert values(remerged_df) == values(merged_df)


@pytest.mark.parametrize(
    "stored, increment, expected",
    [
        pytest.param(
            {"ann": timestamp_on_day(1)},
            {"bob": timestamp_on_day(2)},
            {"ann": timestamp_on_day(1), "bob": timestamp_on_day(2)},
            id="new user",
        ),
        pytest.param(
            {"ann": timestamp_on_day(1)},
            {"ann": timestamp_on_day(2)},
            {"ann": timestamp_on_day(2)},
            id="later login",
        ),
        pytest.param(
            {"ann": timestamp_on_day(2)},
            {"ann": timestamp_on_day(1)},
            {"ann": timestamp_on_day(2)},
            id="earlier login",
        ),
        pytest.param(
            {"ann": timestamp_on_day(1)},
            {"ann": None},
            {"ann": timestamp_on_day(1)},
            id="no new login",
        ),
        pytest.param({"ann": None}, {"ann": None}, {"ann": None}, id="no login at all"),
    ],
)
def test_merge_last_logins_keeps_latest_per_user(spark, stored, increment, expected):
    stored_df, increment_df = (
        make_df(spark, tables.DIM_USER.columns, logins.items())
        for logins in (stored, increment)
    )
    assert values(merge_last_logins(stored_df, increment_df)) == list(expected.items())


@parametrize_fact_tables
def test_merge_overwrites_load_day(spark, table):
    stored = [(1, 1, 5), (2, 2, 5), (3, 2, 5)]
    increment = [(2, 2, 6), (4, 2, 6)]
    check_merge(spark, table, stored, increment, [(1, 1, 5), *increment])


@parametrize_fact_tables
def test_merge_inserts_new_day_between_existing_days(spark, table):
    stored = [(1, 1, 5), (2, 3, 5)]
    increment = [(3, 2, 6), (4, 2, 6)]
    check_merge(spark, table, stored, increment, stored + increment)


@parametrize_fact_tables
def test_empty_increment_clears_load_day(spark, table):
    check_merge(spark, table, [(1, 1, 5), (2, 2, 5)], [], [(1, 1, 5)])


@parametrize_fact_tables
def test_merge_upserts_rows_outside_load_day_by_key(spark, table):
    check_merge(
        spark, table, [(1, 1, 5), (2, 1, 5)], [(1, 1, 6)], [(1, 1, 6), (2, 1, 5)]
    )


@pytest.mark.parametrize(
    "table", tables.TRANSACTION_FACTS.values(), ids=lambda table: table.name
)
def test_merge_removes_moved_ids_from_earlier_and_later_days(spark, table):
    increment = [(1, 2, 6), (2, 2, 6)]
    check_merge(spark, table, [(1, 1, 5), (2, 3, 5)], increment * 2, increment)


def test_diff_rows_labels_inserts_updates_and_deletes(spark):
    columns = {"k": "int", "v": "int"}
    before_df = make_df(spark, columns, [(1, 1), (2, 1), (3, 1), (5, None)])
    after_df = make_df(spark, columns, [(1, 1), (2, None), (4, 1), (5, None)])
    expected = [(2, "update", None), (3, "delete", None), (4, "insert", 1)]
    assert values(diff_rows(before_df, after_df, ["k"])) == expected
