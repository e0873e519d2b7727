"""Exact deduplication with salted aggregation to handle skew, using only built-in functions.

Duplicates are aggregated in three steps. Each groups by the full normalised text as well as its
digest, so a hash collision never merges two different texts.

1. Each task pre-aggregates its rows map-side, so it emits each text only once.
2. A shuffle merges these partial aggregates by digest and salt.
3. A digest's salted groups are merged to select its canonical row.

A hot digest with n rows gets sqrt(n) salts, so no group in step 2 or step 3 receives more than
about sqrt(n) records. Any other digest has a single salt and needs no further merging. The corpus
text is therefore shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    unhex,
    when,
)

from tallyhouse.llm.frames import column, filter_kept_rows, text_hash, text_or_empty
from tallyhouse.sources.scratch import materialize

SALT_ABOVE = 256
# Caps the broadcast size. Any digest past this limit accounts for less than 0.01% of the rows.
MAX_SALTED_DIGESTS = 10_000


def normalise(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def digest_of(content: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(content, 256))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salt_above: int = SALT_ABOVE,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `digest` for each input row.

    Texts of any length are duplicates if they are identical after `normalise`; null is treated as
    empty. Exactly one row per group is kept: the one with the smallest id, with nulls last. Only
    one copy of a repeated row is kept. Other columns are ignored, and empty input gives empty
    output. Digests with more than `salt_above` rows are salted, which affects only the query plan.
    """
    decisions = _dedup_decisions(docs, id_col, text_col, salt_above)
    return decisions.select(
        col("id").alias(id_col), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salt_above: int = SALT_ABOVE,
) -> DataFrame:
    """Return the rows kept by `exact_duplicates`, with all columns unchanged."""
    return filter_kept_rows(
        docs, _dedup_decisions(docs, id_col, text_col, salt_above), id_col, text_col
    )


def _dedup_decisions(
    docs: DataFrame, id_col: str, text_col: str, salt_above: int
) -> DataFrame:
    member = struct(
        column(id_col).isNull().alias("nameless"),
        column(id_col).alias("id"),
        text_hash(text_col).alias("text_hash"),
    )
    rows = docs.select(
        member.alias("member"), normalise(text_or_empty(text_col)).alias("content")
    )
    rows = rows.withColumn("digest", digest_of(col("content")))
    groups = materialize(
        _aggregate_salted(_with_salt(rows, salt_above)), "salted-groups"
    )
    members = _merge_salted_groups(groups).select(
        "*", posexplode("members").alias("place", "member")
    )
    is_kept = col("wins") & (col("place") == 0)
    return members.select(
        "member.id",
        "member.text_hash",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def _with_salt(rows: DataFrame, salt_above: int) -> DataFrame:
    """Add a `salt` column: constant within a partition for each hot digest, and null otherwise."""
    hot_digests = (
        rows.groupBy("digest")
        .count()
        .where(col("count") > salt_above)
        .orderBy(desc("count"), "digest")
        .limit(MAX_SALTED_DIGESTS)
        .select("digest", ceil(sqrt("count")).alias("salts"))
    )
    salt = pmod(spark_partition_id(), col("salts"))
    return rows.join(broadcast(hot_digests), "digest", "left").withColumn("salt", salt)


def _aggregate_salted(rows: DataFrame) -> DataFrame:
    """Run steps 1 and 2 as the partial and final phases of one aggregation.

    Members are sorted so that the candidate to keep comes first.
    """
    groups = rows.groupBy("digest", "salt", "content").agg(
        sort_array(collect_list("member")).alias("members")
    )
    content_if_salted = when(col("salt").isNotNull(), col("content"))
    return groups.withColumns(
        {"content": content_if_salted, "group": monotonically_increasing_id()}
    )


def _merge_salted_groups(groups: DataFrame) -> DataFrame:
    """Run step 3: select the canonical row across salts and join the result back to each group.

    Only each group's first member is compared; the member lists are never concatenated.
    """
    first_member = col("members")[0]
    size = F.size("members").cast("long")
    salted = groups.where(col("salt").isNotNull())
    text_window = Window.partitionBy("digest", "content")
    canonical = F.min(struct("winner", "group")).over(text_window)
    group_decisions = salted.select(
        "digest", "content", "group", first_member.alias("winner"), size.alias("size")
    ).select(
        "group",
        canonical["winner"]["id"].alias("keep_id"),
        F.sum("size").over(text_window).alias("group_size"),
        (canonical["group"] == col("group")).alias("wins"),
    )
    unsalted = groups.where(col("salt").isNull()).withColumns(
        {"keep_id": first_member["id"], "group_size": size, "wins": lit(True)}
    )
    return salted.join(group_decisions, "group").unionByName(unsalted)
