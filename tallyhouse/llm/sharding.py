"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own preference order, a permutation of the slots in a prime-sized lookup table.
Shards claim their most preferred free slot round-robin, so their slot counts differ by at most
one, and adding or removing a shard leaves most assignments unchanged (Eisenbud et al., "Maglev",
NSDI 2016). The table is broadcast, so assigning a row takes one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.frames import column, unique_column_name

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 20


def shard_names(num_shards: int) -> list[str]:
    """Generate `num_shards` shard names. Existing names are stable as the count grows."""
    return [f"shard-{i:05d}" for i in range(num_shards)]


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of `shards`."""
    if not 2 <= size <= MAX_TABLE_SIZE or not all(
        size % n for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(
            "Shards must be distinct, and from one to as many as there are slots"
        )
    names = sorted(shards)
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    next_slots = [int.from_bytes(digest[:8]) % size for digest in digests]
    # The table size is prime, so any stride visits every slot exactly once.
    strides = [int.from_bytes(digest[8:16]) % (size - 1) + 1 for digest in digests]
    slot_to_shard: list[str | None] = [None] * size
    for i in range(size):
        shard = i % len(names)
        while slot_to_shard[next_slots[shard]] is not None:
            next_slots[shard] = (next_slots[shard] + strides[shard]) % size
        slot_to_shard[next_slots[shard]] = names[shard]
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` columns based on a hash of `key_cols`, without a shuffle.

    Rows with equal keys go to the same shard, and null is a valid key. Other columns do not affect
    the assignment. Existing `slot` or `shard` columns are replaced. Empty input returns an empty
    DataFrame.
    """
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    slot_to_shard = lookup_table(shards, table_size)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({slot_col: range(table_size), shard_col: slot_to_shard})
    )
    # Hash the keys as strings so that assignments stay stable when a key's type is widened.
    key_slot = pmod(
        xxhash64(*(column(key).cast("string") for key in key_cols)), lit(table_size)
    )
    joined_df = df.join(broadcast(lookup_df), key_slot == col(slot_col), "left")
    return joined_df.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(df: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` to a new folder as Parquet, and read it back.

    The output is partitioned by shard. Large shards are split across multiple tasks and files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
