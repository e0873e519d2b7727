"""Join helpers for skewed keys and selective lookups in large history tables."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.functions.measures import total

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_ID_STRETCHES = 50_000
MAX_ID_RANGES = 32
MAX_LISTED_USERS = 500

# Ids are bucketed by dropping their lowest 12 bits (a block) or lowest 20 bits (a stretch).
_BLOCK_BITS = 12
_STRETCH_BITS = 20
_BYTES_PER_BLOCK = 32


def group_for_join(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` after dropping null join keys, which can never match.

    The optimizer would add this filter only to the plan branches that join, and the difference
    between branches would prevent shuffle reuse.
    """
    return rows.where(" AND ".join(f"{key} IS NOT NULL" for key in keys)).groupBy(*keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup aggregated from them, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated by the
    same keys. `lookup` must therefore have a `count` column with the number of `rows` per key. Each
    key gets one salt per `ROWS_PER_SALT` rows. Lookup rows are replicated for every salt, and input
    rows are assigned one by hashing `salt_by`. If `lookup` is transformed after the aggregation,
    pass the original aggregate as `sizes`.

    Only the counts of the `MAX_SALTED_KEYS` largest keys are broadcast. Any other key has less
    than 0.01% of the rows, and all of its rows are joined on salt 0.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            f"A salted join repeats lookup rows, so it cannot be a {how} join"
        )
    sizes = lookup if sizes is None else sizes
    num_salts = greatest(ceil(col("count") / ROWS_PER_SALT), lit(1))
    # Order by every column to prevent column pruning, so both branches reuse the same shuffle.
    hot_keys = (
        sizes.where(num_salts > 1)
        .orderBy(num_salts.desc(), *sizes.columns)
        .limit(MAX_SALTED_KEYS)
    )
    salted_rows = (
        rows.join(
            broadcast(hot_keys.select(*keys, num_salts.alias("_salts"))),
            list(keys),
            "left",
        )
        .withColumn("_salt", pmod(xxhash64(salt_by), coalesce("_salts", lit(1))))
        .drop("_salts")
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("count")
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. Runs a Spark job to estimate its size."""
    row_bytes = octet_length(concat_ws("", *rows.columns)) + 16 * len(rows.columns)
    return rows.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def with_ids_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Semi-join `rows` to the ids in `others`, broadcasting them if they pass a size check."""
    return rows.join(
        prepare_lookup_side(others.select("id").distinct()), "id", "left_semi"
    )


def prepare_lookup_side(keys: DataFrame) -> DataFrame:
    """Broadcast `keys` if they fit; otherwise rebalance them so Spark can split a skewed join."""
    return broadcast(keys) if fits_broadcast(keys) else keys.hint("rebalance")


class UserLookup:
    """Filters large tables to the users in a DataFrame. Falsy if there are no users.

    A small set of users becomes a pushed-down predicate, which skips most of a file sorted by user.
    Larger sets use a broadcast join if they fit and a shuffle join otherwise. Creating a lookup
    runs one or two Spark jobs over the rows.
    """

    def __init__(self, rows: DataFrame):
        self._users = rows.select("user_id").dropna().distinct()
        self._some = [user_id for (user_id,) in self._users.take(MAX_LISTED_USERS + 1)]
        if len(self._some) > MAX_LISTED_USERS:
            self._users = prepare_lookup_side(self._users)

    def __bool__(self) -> bool:
        return bool(self._some)

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose `user_id` is in this lookup."""
        if len(self._some) <= MAX_LISTED_USERS:
            return table.where(col("user_id").isin(self._some))
        return table.join(self._users, "user_id", "left_semi")


class IdLookup:
    """Filters a large history table to a set of distinct ids.

    A plain join would shuffle the entire history. Ids are mostly sequential, so a few range
    predicates skip most row groups, and a semi join on id blocks prunes the remaining rows before
    the shuffle. If the ids are too scattered for either filter, only the join is used. Creating a
    lookup runs one Spark job over the ids.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids
        buckets = ids.dropna().groupBy(shiftright("id", _STRETCH_BITS))
        bucket_bounds = buckets.agg(F.min("id"), F.max("id")).take(MAX_ID_STRETCHES + 1)
        self._spans = sorted((low, high) for _, low, high in bucket_bounds)

    def rows_in(self, history: DataFrame) -> DataFrame:
        """Return the rows of `history` whose `id` is in this lookup."""
        if len(self._spans) <= MAX_ID_STRETCHES:
            history = self._within_blocks(self._within_ranges(history))
        # A semi join would be pushed below any deduplication, where ids can be heavily skewed.
        return history.join(self._ids, "id")

    def _within_ranges(self, history: DataFrame) -> DataFrame:
        ranges = (
            f"id BETWEEN {low}L AND {high}L"
            for low, high in _covering_ranges(self._spans)
        )
        return history.where(" OR ".join(ranges) or "false")

    def _within_blocks(self, history: DataFrame) -> DataFrame:
        max_blocks = sum(
            (high >> _BLOCK_BITS) - (low >> _BLOCK_BITS) + 1
            for low, high in self._spans
        )
        if max_blocks * _BYTES_PER_BLOCK > MAX_BROADCAST_BYTES:
            return history
        block = shiftright("id", _BLOCK_BITS)
        lookup_blocks = broadcast(self._ids.select(block.alias("_block")).distinct())
        return history.join(lookup_blocks, block == col("_block"), "left_semi")


def _covering_ranges(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ascending spans into at most `MAX_ID_RANGES` ranges, splitting at the largest gaps."""
    if not spans:
        return []
    gaps = {
        index: spans[index][0] - spans[index - 1][1] for index in range(1, len(spans))
    }
    boundaries = [
        0,
        *sorted(nlargest(MAX_ID_RANGES - 1, gaps, key=gaps.get)),
        len(spans),
    ]
    return [(spans[start][0], spans[end - 1][1]) for start, end in pairwise(boundaries)]
