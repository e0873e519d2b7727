"""Tests for shard assignment."""

from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    assign_shards,
    lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.support import make_documents_df
from tests.support import get_executed_plan, values


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_slot_counts_per_shard_differ_by_at_most_one(count):
    slot_counts = Counter(lookup_table(shard_names(count)))
    assert (
        len(slot_counts) == count
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_adding_a_shard_causes_near_minimal_reassignment():
    before = lookup_table(shard_names(20))
    after = lookup_table(shard_names(21)[::-1])
    reassigned_fraction = sum(old != new for old, new in zip(before, after)) / len(
        before
    )
    assert 1 / 21 - 0.001 < reassigned_fraction < 1 / 21 + 0.01


@pytest.mark.parametrize(
    ("shards", "size"), [("ab", 9), ("aa", 7), ("", 7), ("abc", 2), ("a", 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        lookup_table(list(shards), size)


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "x" * 2_000_000),
        (None, ""),
        (None, "b"),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "-1 AS shard"
    )
    sharded_df = assign_shards(docs_df, ["left", "right"], table_size=101)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assignments = values(sharded_df, "doc_id", "slot", "shard")
    shard_by_slot = lookup_table(["left", "right"], 101)
    assert len(set(assignments)) == 4 and all(
        shard_by_slot[slot] == shard for _, slot, shard in assignments
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "text") == rows
    assert values(written_df, "doc_id", "slot", "shard") == assignments
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).count() == 0


def test_sample_documents_are_balanced_across_shards_without_shuffle(
    spark, corpus_dir, corpus_texts
):
    sharded_df = queries.sharded_documents(spark, corpus_dir)
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    assert (
        sum(shard_sizes.values()) == len(corpus_texts)
        and len(shard_sizes) == queries.SHARDS
    )
    assert max(shard_sizes.values()) < 2.5 * len(corpus_texts) / queries.SHARDS
    assert "hashpartitioning" not in get_executed_plan(sharded_df)
