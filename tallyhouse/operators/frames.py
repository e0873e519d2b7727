"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tallyhouse.tables import Table

# A deduplication function with the same arguments and result as `latest`.
DedupStrategy = Callable[..., DataFrame]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_tagged(tag_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `tag_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in frames.items()
    )


def union_tables(frames: Mapping[Table, DataFrame]) -> DataFrame:
    """Union several tables, identifying each row's source in a `table_name` column."""
    return union_tagged("table_name", {table.name: df for table, df in frames.items()})


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, position: str
) -> DataFrame:
    """Return the top `limit` rows per key by SQL `order`, with a 1-based row number in `position`.

    Spark applies limits of up to 1,000 both before and after the shuffle, so even a heavily skewed
    key shuffles at most `limit` rows per input task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {position}"
    return rows.selectExpr("*", rank).where(f"{position} <= {limit:d}")


def latest(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest values in the `order` columns.

    Rows are pruned before the shuffle, as described in `top_rows`.
    """
    descending = ", ".join(f"{name} DESC" for name in order)
    return top_rows(rows, keys, descending, 1, "_rank").drop("_rank")


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in later filters.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    the same text repeatedly. A single-row generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))
