"""Exact top-k inner product search, using cover trees over both the queries and the data.

Each side is hash-partitioned into blocks of bounded size, and each block is indexed once. Trees
are grouped into forests as large as a task can hold, because each tree is shuffled once per forest
on the other side. For each pair of forests, every query tree searches all the data trees, carrying
its kth-best scores from one to the next. The top k per query are then merged by a window whose
limit Spark also applies before the shuffle. Nothing is broadcast, so both sides can be large.

Pruning depends on the data: it skips most of the work on clustered vectors, but little on
uniformly distributed high-dimensional ones, where the search degrades to blocked matrix
multiplication.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm.cover_tree import (
    build_tree,
    search_forest,
    tree_from_bytes,
    tree_to_bytes,
)
from tallyhouse.llm.frames import column
from tallyhouse.operators.frames import top_rows

BLOCK_ROWS = 8192
MAX_BLOCK_BYTES = 32 << 20
MAX_FOREST_BYTES = 64 << 20


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to k data rows per query, ranked by largest inner product. Ids must be integers.

    The output columns are `query_id`, a 1-based `rank`, the data row's id and `score`. Ties are
    broken by the smaller id. With `exclude_self`, a query skips data rows with its own id. If both
    sides have integer vectors, scores are exact 64-bit integers; otherwise they are doubles.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    squared norm does not fit the score type. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows are removed. Different vectors with the same id are separate data
    rows, but share one ranking as queries. Other columns are ignored, and the result is empty if
    either side is empty.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and the size of a block must be positive")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, data)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_dfs = [
        _filter_valid_vectors(df, id_col, vector_col, score_type)
        for df in (queries, data)
    ]
    shapes = [df.agg(count("*"), F.max(size("vector"))).first() for df in valid_dfs]
    dimensions = max(max_length or 1 for _, max_length in shapes)
    block_rows = max(min(block_rows, MAX_BLOCK_BYTES // (8 * dimensions)), 1)
    query_blocks, data_blocks = (
        max(math.ceil(num_rows / block_rows), 1) for num_rows, _ in shapes
    )
    query_forests, data_forests = forest_counts(
        query_blocks,
        data_blocks,
        block_bytes=8 * dimensions * block_rows,
        cores=data.sparkSession.sparkContext.defaultParallelism,
    )

    def search_forest_pair(query_trees: pa.Table, data_trees: pa.Table) -> pa.Table:
        results = [
            (np.empty(0, np.int64),) * 2
            + (np.empty(0, int if score_type == "long" else float),)
        ]
        for query_tree in query_trees["tree"]:
            forest = (tree_from_bytes(tree.as_py()) for tree in data_trees["tree"])
            results.append(
                search_forest(
                    tree_from_bytes(query_tree.as_py()), forest, k, exclude_self
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )

    group_keys = ("query_forest", "data_forest")
    left = _assign_and_replicate_trees(
        _build_trees(valid_dfs[0], query_blocks, dimensions),
        query_forests,
        data_forests,
    )
    right = _assign_and_replicate_trees(
        _build_trees(valid_dfs[1], data_blocks, dimensions), data_forests, query_forests
    )
    left = left.toDF("tree", *group_keys)
    right = right.toDF("tree", *group_keys[::-1])
    cogrouped = left.groupBy(*group_keys).cogroup(right.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search_forest_pair, f"query_id long, id long, score {score_type}"
    )
    ranked = top_rows(candidates, ["query_id"], "score DESC, id", k, "rank")
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


def forest_counts(
    query_blocks: int, data_blocks: int, block_bytes: int, cores: int
) -> tuple[int, int]:
    """Return the minimum query and data forest counts that fit a task and give each core a pair."""
    max_trees = max(MAX_FOREST_BYTES // block_bytes, 1)
    query_forests = math.ceil(query_blocks / max_trees)
    data_forests = max(
        math.ceil(data_blocks / max_trees), math.ceil(cores / query_forests)
    )
    return query_forests, min(data_forests, data_blocks)


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, score_type: str
) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{score_type}>").alias("vector"),
    )
    doubles = col("vector").cast("array<double>")
    squared_norm = aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x)
    # A null, NaN or infinite component propagates to the sum, which then fails the comparison.
    return vectors.where(
        col("id").isNotNull()
        & (squared_norm < (9.2e18 if score_type == "long" else 1e300))
    )


def _build_trees(vectors: DataFrame, num_blocks: int, dimensions: int) -> DataFrame:
    """Build one tree per block, hashing on both id and vector to avoid skew from either one."""

    def index_block(key: tuple, table: pa.Table) -> pa.Table:
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        points = np.zeros((len(list_array), dimensions), values.dtype)
        points[
            np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
        ] = values
        tree = tree_to_bytes(build_tree(table["id"].to_numpy(), points))
        return pa.table({"tree": [tree], "block": [key[0].as_py()]})

    block_id = pmod(xxhash64("id", "vector"), lit(num_blocks))
    partitioned_df = vectors.distinct().withColumn("block", block_id)
    return partitioned_df.groupBy("block").applyInArrow(
        index_block, "tree binary, block long"
    )


def _assign_and_replicate_trees(
    trees: DataFrame, num_forests: int, num_other_forests: int
) -> DataFrame:
    """Assign each tree to a forest, and replicate it once per forest on the other side."""
    other_forest_ids = sequence(lit(0).cast("long"), lit(num_other_forests - 1))
    return trees.select("tree", col("block") % num_forests, explode(other_forest_ids))
