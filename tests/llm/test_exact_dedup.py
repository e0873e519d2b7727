"""Tests for exact deduplication. The texts are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from tallyhouse.llm import exact_dedup, queries, queries_sql
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, values

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    ((1, "a \t\n b"), (1, 3, True)),
    ((2, "a b"), (1, 3, False)),
    ((3, " a b"), (3, 1, True)),
    ((4, "a\xa0b"), (4, 1, True)),
    ((5, None), (5, 2, True)),
    ((6, ""), (5, 2, False)),
    ((6, "another text of id six"), (6, 1, True)),
    ((7, "twice"), (7, 2, False)),
    ((7, "twice"), (7, 2, True)),
    ((8, LONG_TEXT + "x"), (8, 1, True)),
    ((9, LONG_TEXT + "y"), (9, 1, True)),
    ((None, "a b"), (1, 3, False)),
    ((None, "nameless"), (None, 1, True)),
]


@pytest.mark.parametrize("salt_above", [0, 256])
@pytest.mark.parametrize("digests_collide", [False, True])
def test_groups_edge_case_rows_by_content(
    spark, monkeypatch, salt_above, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(
            exact_dedup, "digest_of", lambda content: length(content) % 2
        )
    docs_df = make_documents_df(
        spark, [row for row, _ in EDGE_CASE_ROWS], clashing=True
    ).repartition(5)
    result_df = exact_duplicates(docs_df, salt_above=salt_above).drop("digest")
    assert values(result_df) == [
        (doc_id, *expected) for (doc_id, _), expected in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize("lookup_bytes", [-1, 1 << 20])
def test_retained_rows_are_unchanged_with_or_without_broadcast(
    spark, monkeypatch, lookup_bytes
):
    monkeypatch.setattr("tallyhouse.llm.frames.MAX_LOOKUP_BYTES", lookup_bytes)
    docs_df = make_documents_df(
        spark, [row for row, _ in EDGE_CASE_ROWS], clashing=True
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row, (_, _, is_retained) in EDGE_CASE_ROWS
        if is_retained
    ]


def test_salts_skewed_group_without_python_udfs(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        assert_no_python_udfs(df)
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    text_expr = "IF(id % 3 = 1, 'hot', 'text ' || id) AS text"
    docs_df = spark.range(0, 9000, 1, 10).selectExpr("id AS doc_id", text_expr)
    result_df = exact_duplicates(docs_df)
    assert_no_python_udfs(result_df)
    skewed_counts_df = (
        result_df.where("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert values(skewed_counts_df) == [(1, 3000, False, 2999), (1, 3000, True, 1)]
    assert materialized_dfs[0].agg(F.max(size("members"))).first()[0] == 300


def test_handles_empty_input(spark):
    assert exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, corpus_dir):
    result_df = queries.exact_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
