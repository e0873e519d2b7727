"""Jobs shuffle and materialize only the rows they need."""

import pytest

from tallyhouse import Extracts, tables
from tallyhouse.analytics import audits, drift, segments
from tallyhouse.jobs import load, publish, runs
from tallyhouse.operators import frames, sieve
from tallyhouse.plans.audits_sql import PROFILE_RAW_COLUMNS
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import extract_columns
from tallyhouse.streaming import curated
from tallyhouse.streaming.feed import Feed, await_all
from tallyhouse.views import read_tables, segment_inputs
from tests.support import (
    FakeRawSource,
    assert_matches_sql,
    timestamp_on_day,
    fill_record_defaults,
    collect_star_schema,
    day,
    get_executed_plan,
    values,
    write_parquet,
)

# Twenty distinct ids, plus a correction to id 1 and a duplicate of id 2 on a later day.
MOSTLY_UNIQUE_RECORDS = [{}] * 20 + [
    {"id": 1, "user_id": "bob"},
    {"id": 2, "event_timestamp": timestamp_on_day(2)},
]


@pytest.fixture
def ranked(monkeypatch):
    """Record the input row count of each `top_rows` call keyed by id to measure shuffle volume."""
    row_counts = []
    original_top_rows = frames.top_rows

    def spy(df, keys, *args):
        if "id" in keys:
            row_counts.append(df.count())
        return original_top_rows(df, keys, *args)

    monkeypatch.setattr(frames, "top_rows", spy)
    return row_counts


def stream_deposits(lake, inbox, target, batches):
    feed = Feed(lake.spark, str(inbox))
    columns = extract_columns(tables.DEPOSIT)
    for table in tables.DATED_SOURCES:
        (inbox / table.name).mkdir()
    for batch_index, records in enumerate(batches):
        write_parquet(inbox / "deposit" / f"{batch_index}.parquet", columns, records)
        await_all(
            [
                curated.stream_tables(
                    lake, feed, [target], FakeRawSource(lake.spark).trusted
                )
            ]
        )
    return values(lake.curated.read(target), *target.columns)


@pytest.mark.parametrize("words", [1, 1000])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 400, 0) AS key", "id AS seq")
    expected = [(n % 400 or None, n) for n in (*range(401, 500), *range(100, 401))]
    assert values(sieve.sifted_latest(df, ["key"], "seq")) == expected


def test_stream_ranks_only_duplicate_ids(spark, lake, tmp_path, ranked):
    records = fill_record_defaults(MOSTLY_UNIQUE_RECORDS)
    fact_table = tables.FACT_DEPOSIT
    actual = stream_deposits(lake, tmp_path, fact_table, [records])
    assert sum(ranked) == 4
    assert actual == values(
        FakeRawSource(spark, deposit=records).curated.read(fact_table),
        *fact_table.columns,
    )


def test_late_arriving_row_does_not_trigger_id_lookups_for_new_days(
    spark, lake, tmp_path, monkeypatch
):
    lookup_counts = []
    original_with_ids_of = curated.with_ids_of

    def spy(df, lookup_df):
        lookup_counts.append(lookup_df.count())
        return original_with_ids_of(df, lookup_df)

    monkeypatch.setattr(curated, "with_ids_of", spy)
    records = fill_record_defaults(
        [{}, {}, {"id": 1, "user_id": "bob"}]
        + [{"event_timestamp": timestamp_on_day(2)}] * 20
    )
    table = tables.USER_DAILY_SNAPSHOT
    actual = stream_deposits(lake, tmp_path, table, [records[:2], records[2:]])
    assert lookup_counts == [1]
    assert actual == values(
        FakeRawSource(spark, deposit=records).curated.read(table), *table.columns
    )


def test_export_cleans_each_source_once(spark, tmp_path, ranked):
    source = FakeRawSource(spark, deposit=MOSTLY_UNIQUE_RECORDS, user_level=[{}])
    csv_tables = CsvTables(spark, tmp_path)
    publish.export_csv(source.curated, csv_tables)
    assert sum(ranked) == 4
    assert collect_star_schema(csv_tables) == collect_star_schema(source.curated)


def test_load_from_raw_rows_cleans_each_source_once(spark, lake, ranked):
    source = FakeRawSource(spark, deposit=MOSTLY_UNIQUE_RECORDS, user_level=[{}])
    load.load_star_schema(lake, source.trusted)
    assert sum(ranked) == 4
    assert collect_star_schema(lake.curated) == collect_star_schema(source.curated)


def test_monthly_rollup_counts_distinct_users_without_grouping_by_grain_and_user(spark):
    level_changes = [(1, "north", 1), (3, "north", 2), (5, "north", 1), (4, "south", 7)]
    levels = [
        {
            "event_timestamp": timestamp_on_day(n),
            "jurisdiction": jurisdiction,
            "level": level,
        }
        for n, jurisdiction, level in level_changes
    ]
    deposits = [
        {"event_timestamp": timestamp_on_day(n), "user_id": user_id}
        for n in (1, 3, 6)
        for user_id in ("ann", "bob")
    ]
    source = FakeRawSource(
        spark, deposit=deposits, user_level=[*levels, {**levels[1], "user_id": "bob"}]
    )
    rollup_df = segments.monthly_stats_rollup(
        *segment_inputs(source.trusted, source.curated)
    )
    grain_aggregates = [
        line
        for line in get_executed_plan(rollup_df).splitlines()
        if "keys=[grain" in line
    ]
    assert grain_aggregates and not any("user_id" in line for line in grain_aggregates)
    assert values(
        rollup_df, "jurisdiction", "level", "user_count", "deposit_amount"
    ) == [
        ("north", 1, 1, 20),
        ("north", 2, 2, 30),
        ("north", None, 2, 50),
        ("south", 7, 1, 10),
        ("south", None, 1, 10),
        (None, None, 2, 50),
    ]


def test_drift_flags_row_versions_in_one_shuffle_with_partial_aggregation(
    spark, awkward_dir
):
    raw_df = Extracts(spark, awkward_dir).read(tables.DEPOSIT)
    _, pre_shuffle_plan = get_executed_plan(
        drift.flag_row_versions(raw_df, tables.DEPOSIT)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle_plan


def test_backfill_ranks_only_duplicate_ids(spark, lake, ranked):
    source = FakeRawSource(spark, deposit=MOSTLY_UNIQUE_RECORDS, user_level=[{}])
    runs.backfill(lake, source, day(1), day(2))
    assert sum(ranked) == 4
    assert collect_star_schema(lake.curated) == collect_star_schema(source.curated)


def test_profile_repartitions_each_column_to_bound_task_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(audits, "VALUES_PER_TASK", 70)
    monkeypatch.setattr(audits, "FREQUENT_SHARE", 0.3)
    raw_dfs = read_tables(Extracts(spark, awkward_dir), tables.SOURCE_TABLES)
    profile_df = audits.profile_columns(raw_dfs)
    num_partitions = raw_dfs[tables.EVENT].count() // 70 + 1
    plan = get_executed_plan(profile_df)
    assert "Expand" not in plan and f", {num_partitions}), REPARTITION_BY_NUM" in plan
    assert_matches_sql(profile_df, awkward_dir, PROFILE_RAW_COLUMNS)
