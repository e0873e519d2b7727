"""Predefined queries that apply each operator to a full table in a directory of Parquet tables.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding). Large outputs, such as token ids, are reported as
digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lower,
    sha2,
    transform,
    when,
)

from tallyhouse.llm import sharding, warc
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pii import BASE_KINDS, find_pii
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.top_k import top_k
from tallyhouse.sources.scratch import scratch_folder

SHARDS = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC to the scratch folder, read them back and return record metadata."""
    folder = scratch_folder(spark, "web-archive")
    warc.write_warc(read_table(spark, sf_dir, "pages"), folder)
    size = length("payload").cast("long").alias("payload_bytes")
    records = warc.read_warc(spark, folder)
    return records.select(
        "page_id", size, "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector id divisible by 50.

    Components are first quantised by flooring to 1/256 steps, so that scores are exact integers.
    """

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_k(vectors.where(col("vec_id") % 50 == 0), vectors, 5)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    tokenizer, ids = Tokenizer(spark), col("ids")
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", tokenizer.encode(col("text")).alias("ids")).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(ids), 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep from it."""
    groups = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, base span digest and full span list."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and one of `SHARDS` shards."""
    docs = read_table(spark, sf_dir, "documents")
    return sharding.assign_shards(docs, sharding.shard_names(SHARDS))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in packed training sequences of 512 to 8,192 tokens."""
    n_tokens = Tokenizer(spark).count(col("text")).alias("n_tokens")
    return pack(read_table(spark, sf_dir, "documents").select("doc_id", n_tokens))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at five-word shingle similarity of 85% or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), threshold=0.85)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the quality model on the labels outside the holdout set and score every document."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
