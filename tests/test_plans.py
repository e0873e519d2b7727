"""Tests that every predefined query with an exact result matches its reference SQL."""

import inspect

import pytest

from tallyhouse import ALL_DAYS, Extracts, Lake
from tallyhouse.jobs.load import import_star_schema
from tallyhouse.jobs.runs import load_days
from tallyhouse.plans import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    estimates,
    estimates_sql,
    questions,
    questions_sql,
    reports,
    reports_sql,
    warehouse,
    warehouse_sql,
)
from tallyhouse.plans.catalog import ANY_SOURCE_REPORTS
from tallyhouse.sources.lake import MissingTableError
from tests.support import (
    FakeRawSource,
    assert_matches_sql,
    day,
    get_executed_plan,
    values,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_public_queries(module):
    return [
        query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def pair_queries_with_sql(queries, sql_module):
    return [
        pytest.param(
            query, getattr(sql_module, query.__name__.upper()), id=query.__name__
        )
        for query in queries
    ]


EXACT_MATCH_CASES = [
    *pair_queries_with_sql(get_public_queries(cleaning), cleaning_sql),
    *pair_queries_with_sql(get_public_queries(warehouse), warehouse_sql),
    *pair_queries_with_sql(get_public_queries(questions), questions_sql),
    *pair_queries_with_sql(get_public_queries(reports), reports_sql),
    *pair_queries_with_sql(get_public_queries(audits), audits_sql),
    *pair_queries_with_sql([estimates.approx_heavy_users], estimates_sql),
]
FIXED_ROWS_OR_STORAGE_CASES = [
    *pair_queries_with_sql(
        [cleaning.clean_all_tables, cleaning.quarantine_landing_lines], cleaning_sql
    ),
    *pair_queries_with_sql(
        [warehouse.load_day, warehouse.restate_late_batch], warehouse_sql
    ),
    *pair_queries_with_sql(
        [warehouse.export_curated_csv, warehouse.apply_late_batch], warehouse_sql
    ),
    *pair_queries_with_sql([questions.answer_questions_from_warehouse], questions_sql),
    *pair_queries_with_sql([audits.profile_raw_columns], audits_sql),
]


@pytest.mark.parametrize("query, statement", EXACT_MATCH_CASES)
def test_query_matches_reference_sql(spark, source_dir, query, statement):
    result_df = query(spark, source_dir)
    assert_matches_sql(result_df, source_dir, statement)
    plan = get_executed_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("query, statement", FIXED_ROWS_OR_STORAGE_CASES)
def test_query_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)


@pytest.fixture(scope="module")
def lake_dir(spark, awkward_dir, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    load_days(lake, Extracts(spark, awkward_dir), ALL_DAYS)
    return lake.root.path


@pytest.mark.parametrize(
    "query, statement",
    [case for case in EXACT_MATCH_CASES if case.values[0] in ANY_SOURCE_REPORTS],
)
def test_report_on_stored_lake_matches_reference_sql(
    spark, lake_dir, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, lake_dir), awkward_dir, statement)


@pytest.mark.parametrize("query", get_public_queries(estimates))
def test_estimates_on_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_missing_trusted_layer_fails_only_queries_that_need_it(spark, lake):
    source = FakeRawSource(spark, deposit=[{}] * 5, withdrawal=[{}], user_level=[{}])
    import_star_schema(lake, source.curated)
    lake_path = lake.root.path
    assert values(questions.deposit_currencies_from_stats(spark, lake_path)) == [(1,)]
    assert values(questions.withdrawal_currencies_from_stats(spark, lake_path)) == [
        (1,)
    ]
    depositors_df = questions.frequent_depositors_single_day(spark, lake_path)
    assert values(depositors_df, "user_id", "date") == [("ann", day(1))]
    with pytest.raises(MissingTableError, match="trusted"):
        reports.segment_active_users(spark, lake_path)
