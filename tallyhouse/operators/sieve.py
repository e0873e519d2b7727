"""Reduce shuffle volume with a Bloom filter when only a few keys need to be shuffled.

The filter is stored as a table of at most `MAX_WORDS` 64-bit words, so it can be broadcast at any
scale. It has no false negatives. False positives grow with the number of keys and match all rows
of the affected key, so they increase shuffle volume but never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import latest
from tallyhouse.sources.scratch import Materializer

MAX_WORDS = 1 << 19

# A fingerprint's lowest 18 bits select three bits within a word; the rest select the word.
_FINGERPRINT_BITS = 40
_BITS = " | ".join(
    f"shiftleft(1L, INT(shiftright(_fingerprint, {n}) & 63))" for n in (0, 6, 12)
)


def sifted_latest(
    rows: DataFrame,
    keys: Sequence[str],
    *order: str,
    store: Materializer | None = None,
    marking: bool = False,
) -> DataFrame:
    """Deduplicate like `latest`, shuffling only key fingerprints and potential duplicate rows.

    The input is scanned three times, so it should be file-backed. If `store` is given, stages that
    need a shuffle are materialized eagerly, and the result can be reread without shuffling.

    With `marking`, the same passes also flag potential duplicates on all key columns except the
    last, which must be non-null. A second call on that key prefix reuses the flags and needs no
    extra passes. Rows may be dropped between the two calls, but must not be added.
    """
    materialize = store or (lambda df, _purpose: df)
    if marking:
        flagged, unique_rows = _split_duplicate_candidates(rows, keys, materialize)
        return unique_rows.unionByName(
            materialize(sifted_latest(flagged, keys, *order), "latest-rows")
        )
    if (flag := _duplicate_flag_name(keys)) in rows.columns:
        candidates = rows.where(flag).drop(flag)
        unique_rows = rows.where(f"NOT {flag}").drop(flag)
    else:
        duplicate_fingerprints = (
            rows.groupBy(_fingerprint(keys)).count().where("count > 1")
        )
        candidates, unique_rows = _split_by_bloom_filter(
            rows,
            keys,
            materialize(_build_bloom_filter(duplicate_fingerprints), "repeated-keys"),
        )
    return unique_rows.unionByName(
        materialize(latest(candidates, keys, *order), "latest-rows")
    )


def bloom_filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in `lookup`, plus false positives, without shuffling `rows`."""
    candidates, _ = _split_by_bloom_filter(
        rows, keys, _build_bloom_filter(lookup.select(_fingerprint(keys)))
    )
    return candidates


def _split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split rows into potential duplicates on the key prefix (`keys[:-1]`) and unique rows.

    Candidates are flagged for deduplication by both the full key and the prefix.
    """
    *prefix_keys, last_key = keys
    key_flag = _duplicate_flag_name(keys)
    prefix_flag = _duplicate_flag_name(prefix_keys)
    last_key_varies = F.min(last_key) != F.max(last_key)
    # Two rows that differ in the last key are not duplicates, but larger groups may contain some.
    groups = rows.groupBy(_fingerprint(prefix_keys)).agg(
        (count("*") > when(last_key_varies, 2).otherwise(1)).alias(key_flag),
        last_key_varies.alias(prefix_flag),
    )
    bloom_filter = _build_bloom_filter(
        groups.where(f"{key_flag} OR {prefix_flag}"), key_flag, prefix_flag
    )
    candidates, unique_rows = _split_by_bloom_filter(
        rows,
        prefix_keys,
        materialize(bloom_filter, "repeated-keys"),
        key_flag,
        prefix_flag,
    )
    return materialize(candidates, "repeated-rows"), unique_rows.drop(
        key_flag
    ).withColumn(prefix_flag, lit(False))


def _duplicate_flag_name(keys: Sequence[str]) -> str:
    return "_".join(["_may_repeat", *keys])


def _fingerprint(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS).alias(
        "_fingerprint"
    )


def _word() -> Column:
    return shiftright("_fingerprint", 18) % MAX_WORDS


def _might_contain(bits_col: str) -> Column:
    return expr(f"(({_BITS}) & ~coalesce({bits_col}, 0L)) = 0")


def _build_bloom_filter(fingerprints: DataFrame, *flags: str) -> DataFrame:
    """Build a Bloom filter of all fingerprints, plus one per flag for those with that flag set."""
    words = fingerprints.groupBy(_word().alias("_word"))
    flag_bitmasks = (
        expr(f"bit_or({_BITS}) FILTER (WHERE {flag}) AS {flag}") for flag in flags
    )
    return words.agg(expr(f"bit_or({_BITS}) AS _bits"), *flag_bitmasks)


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, *flags: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into Bloom filter matches and non-matches, adding a membership column per flag."""
    fingerprinted = rows.select("*", _fingerprint(keys))
    probed = (
        fingerprinted.join(broadcast(bloom_filter), _word() == col("_word"), "left")
        .withColumns(
            {
                "_caught": _might_contain("_bits"),
                **{flag: _might_contain(flag) for flag in flags},
            }
        )
        .drop("_fingerprint", "_word", "_bits")
    )
    return probed.where("_caught").drop("_caught"), probed.where("NOT _caught").drop(
        "_caught"
    )
