"""Tests for the query plan properties needed to scale to very large, heavily skewed tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from tallyhouse import Days, Extracts, Lake, tables
from tallyhouse.analytics import drift
from tallyhouse.operators import joins, levels
from tallyhouse.plans import (
    cleaning,
    cleaning_sql,
    questions,
    reports,
    reports_sql,
    warehouse,
)
from tallyhouse.plans.warehouse_sql import DAILY_STATS
from tallyhouse.sources.scratch import materialize
from tallyhouse.views import TrustedView
from tests.support import (
    FakeRawSource,
    assert_matches_sql,
    day,
    make_df,
    get_executed_plan,
    values,
)


@pytest.fixture
def unbroadcast(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_salted_join_spreads_hot_key_across_partitions(unbroadcast, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    unbroadcast.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = unbroadcast.range(20_000).withColumn(
        "key", greatest(col("id"), lit(15_000))
    )
    lookup_df = skewed_df.groupBy("key").agg(
        count("*").alias("count"), F.min("id").alias("lowest")
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id")
    partition_sizes = [
        size
        for (size,) in values(joined_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 3_000
    assert joined_df.where("lowest = 0").count() == 15_001


@pytest.mark.parametrize(
    "query, statement",
    [
        (reports.transactions_with_level, reports_sql.TRANSACTIONS_WITH_LEVEL),
        (
            reports.last_login_before_withdrawal,
            reports_sql.LAST_LOGIN_BEFORE_WITHDRAWAL,
        ),
        (cleaning.quarantine_raw_rows, cleaning_sql.QUARANTINE_RAW_ROWS),
    ],
    ids=["levels", "logins", "quarantine"],
)
def test_salting_preserves_results_when_hot_keys_exceed_limit(
    unbroadcast, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 5)
    assert_matches_sql(query(unbroadcast, awkward_dir), awkward_dir, statement)


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_id_lookup_with_and_without_broadcast(unbroadcast, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    history_df = unbroadcast.range(-50_000, 50_000)
    ids_df = unbroadcast.range(-60_000, 60_000, 25_000)
    matched_df = joins.IdLookup(ids_df).rows_in(history_df)
    assert values(matched_df) == [(-35_000,), (-10_000,), (15_000,), (40_000,)]
    assert (
        ("Broadcast" in get_executed_plan(matched_df))
        == joins.fits_broadcast(ids_df)
        == bool(limit)
    )
    assert values(joins.IdLookup(ids_df.limit(0)).rows_in(history_df)) == []


@pytest.mark.parametrize("bound", ["MAX_ID_RANGES", "MAX_ID_STRETCHES"])
def test_id_lookup_finds_sparse_ids(spark, monkeypatch, bound):
    monkeypatch.setattr(joins, bound, 2)
    sparse_ids = [(-(2**63),), (-1,), (2**30,), (2**40,), (2**63 - 1,)]
    ids_df = make_df(spark, {"id": "bigint"}, sparse_ids)
    assert (
        values(joins.IdLookup(ids_df).rows_in(ids_df.union(spark.range(100))))
        == sparse_ids
    )


def test_id_lookup_pushes_down_separate_ranges_for_distant_ids(unbroadcast, tmp_path):
    unbroadcast.range(0, 10**9, 10**6).write.parquet(str(tmp_path / "history"))
    ids_df = make_df(unbroadcast, {"id": "bigint"}, [(0,), (999 * 10**6,)])
    matched_df = joins.IdLookup(ids_df).rows_in(
        unbroadcast.read.parquet(str(tmp_path / "history"))
    )
    assert values(matched_df) == values(ids_df)
    assert (
        "Or(And(GreaterThanOrEqual(id,0),LessThanOrEqual(id,0))"
        in get_executed_plan(matched_df)
    )


def test_cleaning_partially_deduplicates_before_single_shuffle(
    unbroadcast, awkward_dir
):
    plan = get_executed_plan(
        TrustedView(Extracts(unbroadcast, awkward_dir)).read(tables.DEPOSIT)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_daily_stats_scan_each_source_once(unbroadcast, awkward_dir):
    plan = get_executed_plan(warehouse.daily_stats(unbroadcast, awkward_dir))
    assert (
        plan.count("FileScan") == 3 and plan.count("Join") == 1 and "Expand" not in plan
    )


def test_single_day_query_pushes_down_filters_and_prunes_columns(
    unbroadcast, awkward_dir
):
    plan = get_executed_plan(questions.active_users_on_day(unbroadcast, awkward_dir))
    assert plan.count("GreaterThanOrEqual(event_timestamp") == 3
    assert "amount" not in plan


def test_hot_ids_are_partially_deduplicated_before_lookup(unbroadcast, awkward_dir):
    deposits_df = TrustedView(Extracts(unbroadcast, awkward_dir)).read(tables.DEPOSIT)
    plan = get_executed_plan(joins.IdLookup(unbroadcast.range(5)).rows_in(deposits_df))
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "WindowGroupLimit" in scan_stage


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = tables.Table(
        "t", {"id": "bigint", "date": "date"}, key=("id",), day_column="date"
    )
    skewed_df = session.range(100_000).selectExpr(
        "id", "DATE'2023-01-01' + INT(id < 10) AS date"
    )
    stored_table = Lake(session, tmp_path).curated.daily(table)
    stored_table.replace(skewed_df)
    assert len(stored_table.read(Days.on(day(1))).inputFiles()) > 1
    assert stored_table.read().count() == 100_000


def test_levels_are_looked_up_once_per_user_day_across_currencies(spark, monkeypatch):
    join_inputs = []
    original_with_levels = levels.with_levels

    def spy(df, *args):
        join_inputs.append(df)
        return original_with_levels(df, *args)

    monkeypatch.setattr(levels, "with_levels", spy)
    source = FakeRawSource(
        spark, user_level=[{}], deposit=[{"currency": str(n)} for n in range(30)]
    )
    stats_df = source.curated.read(tables.DAILY_STATS)
    assert values(stats_df, "total_active_users") == [(1,)] * 30
    assert [df.count() for df in join_inputs] == [1]


def test_daily_stats_are_correct_when_day_spans_multiple_bundles(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(levels, "ROWS_PER_BUNDLE", 2)
    assert_matches_sql(
        warehouse.daily_stats(spark, awkward_dir), awkward_dir, DAILY_STATS
    )


def test_drift_scans_each_dated_source_once(unbroadcast, awkward_dir, monkeypatch):
    plans = []

    def spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(drift, "materialize", spy)
    plans.append(
        get_executed_plan(drift.late_row_drift(Extracts(unbroadcast, awkward_dir)))
    )
    source_names = ("events", "deposits", "withdrawals", "user_levels", "users")
    assert ["".join(plans).count(f"raw_{name}.parquet") for name in source_names] == [
        1,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "few, limit, way", [(9, 0, " IN "), (1, 99, "Broadcast"), (1, 0, "Sort")]
)
def test_user_lookup_uses_filter_broadcast_or_shuffle(
    unbroadcast, monkeypatch, few, limit, way
):
    monkeypatch.setattr(joins, "MAX_LISTED_USERS", few)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    users_df = make_df(
        unbroadcast, {"user_id": "string"}, [("u1",), ("u1",), ("u7",), (None,)]
    )
    matched_df = joins.UserLookup(users_df).rows_in(
        unbroadcast.range(9).selectExpr("'u' || id AS user_id")
    )
    assert values(matched_df) == [("u1",), ("u7",)] and way in get_executed_plan(
        matched_df
    )
    assert not joins.UserLookup(users_df.limit(0))
