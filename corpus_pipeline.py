"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All
stages except the last preserve the input columns, including extra ones, and all return an empty
DataFrame for empty input. Text is always processed in full, and null text is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.frames import unique_column_name
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.queries import held_out, read_table
from tallyhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled data in `sf_dir` and drop documents scoring below 0.5.

    The score depends only on the text, so duplicate rows are kept or dropped together and ids may
    be null. Empty text gets the mean label as its score.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = fit_quality(read_table(spark, sf_dir, "documents"), labels)
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col=score_col)
        .where(col(score_col) >= 0.5)
        .drop(score_col)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (similarity >= 0.8).

    Rows with no words or a null id are kept, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` where the text length changes.

    All rows are kept regardless of id, and rows without PII are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    old_length_col = unique_column_name(docs, "length")
    length = F.length("text")
    redacted = redact_pii(docs.withColumn(old_length_col, length))
    new_length = length.cast(docs.schema["n_chars"].dataType)
    n_chars = when(length != col(old_length_col), new_length).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(old_length_col)


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's tokens and assign its chunks to positions in training sequences.

    All rows are packed regardless of id. A document with no tokens gets a row with no sequence.
    """
    return pack(
        docs.select("doc_id", Tokenizer(spark).count(col("text")).alias("n_tokens"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", plan_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
