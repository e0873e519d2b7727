"""Tests for packing documents into variable-length token sequences."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit,
    fill_sequences,
    pack,
    pack_tokens,
)
from tests.support import values

COSTS = {4: 6, 8: 9, 16: 20}


def naive_best_fit(sizes):
    capacities, contents, assignments = [], [], []
    for size in sizes:
        free_space = [
            (capacities[n] - sum(items), n) for n, items in enumerate(contents)
        ]
        _, best_bin = min(
            (entry for entry in free_space if entry[0] >= size),
            default=(0, len(contents)),
        )
        if best_bin == len(contents):
            costs_per_token = [(cost / n, n) for n, cost in COSTS.items() if n >= size]
            capacities.append(min(costs_per_token)[1])
            contents.append([])
        contents[best_bin].append(size)
        assignments.append(best_bin)
    return assignments, [min(n for n in COSTS if n >= sum(items)) for items in contents]


def assert_valid_packing(plan, doc_lengths):
    """Assert pieces cover each document and fill sequences without gaps. Return the fill rate."""
    covered = defaultdict(int)
    filled = defaultdict(int)
    for piece in sorted(plan, key=lambda piece: piece.token_start):
        assert piece.token_start == covered[piece.doc_id]
        covered[piece.doc_id] += piece.n_tokens
    assert covered == doc_lengths
    for piece in sorted(
        (p for p in plan if p.n_tokens), key=lambda piece: piece.sequence_offset
    ):
        assert piece.sequence_offset == filled[piece.sequence_id, piece.sequence_length]
        filled[piece.sequence_id, piece.sequence_length] += piece.n_tokens
    assert all(num_tokens <= length for (_, length), num_tokens in filled.items())
    return sum(filled.values()) / sum(length for _, length in filled)


def test_best_fit_opens_cheapest_bin_per_token_then_downsizes():
    assert best_fit([11, 7, 6, 4, 2], COSTS) == (
        [0, 1, 2, 0, 2],
        [0, 0, 0, 11, 6],
        [16, 8, 8],
    )
    assert best_fit([6, 3, 2], COSTS) == ([0, 1, 0], [0, 0, 6], [8, 4])


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_naive_implementation(sizes):
    assignments, _, capacities = best_fit(sorted(sizes, reverse=True), COSTS)
    assert (assignments, capacities) == naive_best_fit(sorted(sizes, reverse=True))


def test_grouped_packing_is_valid_and_independent_of_partitioning(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "id * id % 41 AS n_tokens")
    plan_df = pack(docs_df, COSTS, pieces_per_group=500)
    assert assert_valid_packing(plan_df.collect(), dict(docs_df.collect())) > 0.95
    assert values(plan_df) == values(
        pack(docs_df.repartition(7), COSTS, pieces_per_group=500)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, -3), (3, 4), (3, 4), (None, 33)]
    docs_df = spark.createDataFrame(rows, "doc_id long, n_tokens int")
    assert values(pack(docs_df.selectExpr("*", "0 AS id", "0 AS group"), COSTS)) == [
        (1, 0, 0, None, None, None),
        (2, 0, 0, None, None, None),
        (3, 0, 4, 2, 0, 8),
        (3, 0, 4, 2, 4, 8),
        (None, 0, 16, 0, 0, 16),
        (None, 16, 16, 1, 0, 16),
        (None, 32, 1, 3, 0, 4),
    ]
    assert pack(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack(docs_df, {})


def test_duplicate_rows_do_not_skew_groups(spark):
    plan_df = pack(
        spark.range(1000).selectExpr("7 doc_id", "3 n_tokens"),
        COSTS,
        pieces_per_group=100,
    )
    group_sizes = (
        plan_df.selectExpr("shiftright(sequence_id, 32) AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in group_sizes) == 1000
        and max(size for _, size in group_sizes) < 150
    )


def test_fill_sequences_builds_padded_sequences_from_plan(spark):
    rows = [("a", list(range(19))), ("b", [7, 7]), ("c", [])]
    docs_df = spark.createDataFrame(rows, "doc_id string, ids array<int>")
    plan_df = pack(docs_df.selectExpr("doc_id", "size(ids) AS n_tokens"), COSTS)
    assert values(
        fill_sequences(docs_df, plan_df, -1),
        "sequence_id",
        "input_ids",
        "pieces.doc_id",
    ) == [
        (0, list(range(16)), ["a"]),
        (1, [16, 17, 18, 7, 7, -1, -1, -1], ["a", "b"]),
    ]


def test_tokens_are_packed_once_with_duplicate_or_null_doc_ids(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [3, 4]),
        (None, list(range(5, 25))),
        (2, None),
        (3, []),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    sequences = pack_tokens(
        docs_df.selectExpr("*", "0 AS key", "0 AS id"), -1, COSTS
    ).collect()
    pieces = [
        (row.input_ids[piece.sequence_offset :][: piece.n_tokens], piece.doc_id)
        for row in sequences
        for piece in row.pieces
    ]
    long_doc_pieces = [(list(range(5, 21)), None), (list(range(21, 25)), None)]
    assert sorted(pieces) == [([1, 2], 1), ([1, 2], 1), ([3, 4], 1), *long_doc_pieces]
    assert all(len(row.input_ids) in COSTS for row in sequences)
    assert pack_tokens(docs_df.limit(0), -1).count() == 0


@pytest.mark.parametrize("rows", [[(1, [1, 2]), (1, [3, 4])], [(None, [1, 2])]])
def test_fill_sequences_rejects_duplicate_or_null_doc_ids(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    plan_df = pack(docs_df.selectExpr("doc_id", "size(ids) AS n_tokens"), COSTS)
    with pytest.raises(SparkRuntimeException, match="exactly one document"):
        fill_sequences(docs_df, plan_df, -1).collect()


def test_sample_documents_pack_with_high_fill_rate(
    spark, corpus_dir, corpus_texts, library_tokenizer
):
    doc_lengths = {
        n: len(library_tokenizer.encode(text).ids) for n, text in corpus_texts.items()
    }
    plan = queries.packed_documents(spark, corpus_dir).collect()
    assert assert_valid_packing(plan, doc_lengths) > 0.99
    assert (
        {2048, 4096, 8192}
        <= {piece.sequence_length for piece in plan}
        <= set(SEQUENCE_LENGTHS)
    )
