"""A k-nearest-neighbours (kNN) classifier for document quality.

Each text is represented as a bag of terms: its words and word shapes ("AXXX," for "Well,"), with
a marker for consecutive repeated words. Latent semantic analysis reduces the TF-IDF weights to a
low-dimensional unit vector. The training vectors are broadcast, and documents are compared with
all of them by blocked matrix multiplication. A document's score is the mean label of its nearest
neighbours, weighted by cosine similarity.

The model is fitted on at most `max_examples` labelled documents. Together with the vocabulary
size and the number of dimensions, this bounds the broadcast size, at about 3 MB by default.
Scoring requires no shuffle.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress, count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, when, xxhash64

from tallyhouse.llm.batches import make_batch_udf
from tallyhouse.llm.frames import column, text_or_empty
from tallyhouse.sources.scratch import materialize

MAX_EXAMPLES = 10_000
VOCAB_SIZE = 1024
DIMENSIONS = 64
NEIGHBOURS = 15

_BLOCK_ROWS = 256
# In a word shape, a non-ASCII character counts as one lowercase letter: its continuation bytes
# are deleted.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"X" * (26 + 64),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class QualityModel(NamedTuple):
    """A fitted model. `projection` maps log counts of `terms` to the latent space of `examples`."""

    terms: list[bytes]
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    vocab_size: int = VOCAB_SIZE,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit on the full text of at most `max_examples` labelled documents, sampled by id hash.

    Text is the only feature. Null ids and labels other than 0 and 1 are ignored. Examples are
    deduplicated by id and their labels averaged. With no examples, every score is 0.5.
    """
    examples = _sample_training_examples(
        docs, labels, id_col, text_col, label_col, max_examples
    )
    vocabulary = _most_common_terms(examples, vocab_size)

    def count_terms(texts: pa.Array) -> pa.Array:
        weights = _log_counts(texts.to_pylist(), _build_term_index(vocabulary)).astype(
            np.float16
        )
        return pa.array([row.tobytes() for row in weights], pa.binary())

    counts_expr = make_batch_udf(lambda: count_terms, "binary")(col("text"))
    table = (
        examples.select("id", "label", counts_expr.alias("counts"))
        .toArrow()
        .sort_by("id")
    )
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.float16)
    counts = counts.reshape(len(table), len(vocabulary))
    blocks = np.array_split(counts, len(table) // _BLOCK_ROWS + 1)
    projection = _latent_projection(blocks, dimensions)
    vectors = np.vstack(
        [_l2_normalise(block.astype(np.float32) @ projection) for block in blocks]
    )
    return QualityModel(vocabulary, projection, vectors, table["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Add a quality score from 0 to 1 as `score_col`, replacing any existing column of that name.

    The score depends only on the full text, so duplicate rows get the same score. Examples tied
    with the kth nearest neighbour are included. A text with no similar examples, such as a null
    or empty one, gets the mean training label. Empty input returns an empty DataFrame.
    """
    if k < 1:
        raise ValueError("At least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_scorer():
        fitted = QualityModel(*broadcast_model.value)
        term_index = _build_term_index(fitted.terms)

        def score_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            blocks = (
                texts[i : i + _BLOCK_ROWS] for i in range(0, len(texts), _BLOCK_ROWS)
            )
            vectors = (
                _l2_normalise(_log_counts(block, term_index) @ fitted.projection)
                for block in blocks
            )
            return pa.array(
                np.concatenate([knn_scores(block, fitted, k) for block in vectors])
            )

        return score_batch

    scores = make_batch_udf(make_scorer, "double")(
        text_or_empty(text_col).cast("binary")
    )
    return docs.withColumn(score_col, scores)


def knn_scores(vectors: np.ndarray, model: QualityModel, k: int) -> np.ndarray:
    """Return the cosine-weighted mean label of each unit vector's k nearest examples."""
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.examples.T
    kth_index = max(len(model.labels) - k, 0)
    threshold = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
    rows, neighbours = np.nonzero(similarities >= np.maximum(threshold - 1e-6, 1e-6))
    weights = similarities[rows, neighbours]
    total_weight = np.bincount(rows, weights, len(vectors))
    weighted_sum = np.bincount(rows, weights * model.labels[neighbours], len(vectors))
    return np.divide(
        weighted_sum,
        total_weight,
        np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def extract_terms(text: bytes) -> list[bytes]:
    """Return a text's words (lowercase) and word shapes (uppercase, to keep the two distinct)."""
    words = text.lower().split()
    shapes = text.translate(_WORD_SHAPE_TABLE, _CONTINUATION_BYTES).split()
    for i in compress(count(1), map(operator.eq, words, words[1:])):
        shapes[i] += b" AGAIN"
    return words + shapes


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    limit: int,
) -> DataFrame:
    """Sample labelled documents by id alone, so that only the sampled texts are shuffled."""
    id_ = column(id_col).alias("id")
    label = column(label_col).cast("double")
    mean_labels = (
        labels.where(label.isin(0, 1)).groupBy(id_).agg(avg(label).alias("label"))
    )
    matched_labels = mean_labels.join(docs.select(id_).distinct(), "id")
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id").limit(limit)
    texts = docs.select(id_, text_or_empty(text_col).cast("binary").alias("text"))
    examples = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    return materialize(examples.agg(F.max("text").alias("text")), "quality-examples")


def _most_common_terms(examples: DataFrame, limit: int) -> list[bytes]:
    """Return the top terms by document frequency, weighting both classes equally."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = {False: Counter(), True: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                doc_freqs[label.as_py() >= 0.5].update(set(extract_terms(text.as_py())))
            for is_positive, counts in doc_freqs.items():
                if counts:
                    columns = [
                        list(counts),
                        [is_positive] * len(counts),
                        list(counts.values()),
                    ]
                    yield pa.record_batch(columns, ["term", "good", "holders"])

    class_sizes = dict(examples.groupBy(col("label") >= 0.5).count().collect())
    class_size = when(col("good"), class_sizes.get(True, 1)).otherwise(
        class_sizes.get(False, 1)
    )
    counts = examples.mapInArrow(
        count_doc_freqs, "term binary, good boolean, holders long"
    )
    relative_freqs = counts.groupBy("term", "good").agg(
        (F.sum("holders") / class_size).alias("share")
    )
    totals = relative_freqs.groupBy("term").agg(F.sum("share").alias("share"))
    return [
        bytes(row.term) for row in totals.orderBy(desc("share"), "term").take(limit)
    ]


def _build_term_index(terms: list[bytes]) -> dict[bytes, int]:
    return {term: i for i, term in enumerate(terms)}


def _log_counts(texts: list[bytes], term_index: dict[bytes, int]) -> np.ndarray:
    counts = np.zeros((len(texts), len(term_index)), np.float32)
    for row, text in zip(counts, texts):
        term_ids = np.fromiter(
            map(term_index.get, extract_terms(text), repeat(len(term_index))), np.int64
        )
        row[:] = np.bincount(term_ids, minlength=len(term_index) + 1)[:-1]
    return np.log1p(counts)


def _latent_projection(blocks: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the examples' TF-IDF matrix, scaled by IDF."""
    doc_freqs = sum((block > 0).sum(axis=0) for block in blocks)
    idf = np.log((sum(map(len, blocks)) + 1) / (doc_freqs + 1)) + 1
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_l2_normalise(block * idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    components = eigenvectors[:, eigenvalues > 1e-9][:, ::-1][:, :dimensions]
    return (idf[:, None] * components).astype(np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
