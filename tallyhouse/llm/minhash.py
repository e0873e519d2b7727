"""Shingling, MinHash signatures, and a sequential Bayesian similarity test."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

SIGNATURE_SIZE = 256
BATCH_SIZE = 32
SKETCH = "struct<n_shingles: long, digest: binary, signature: binary>"

_SHINGLE_CHUNK_SIZE = 512
_MULTIPLIERS = (
    np.frombuffer(hashlib.shake_128(b"minhash").digest(4 * SIGNATURE_SIZE), "<u4") | 1
)
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MIX_CONSTANT = 0x9E3779B97F4A7C15


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct shingles of `width` words.

    A shorter text produces one shingle, and a text with no words produces none.
    """
    words = words_of(text)
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(width, len(words))))),
        )
    )


def sketch_texts(texts: Iterable[bytes], width: int) -> pa.StructArray:
    """Compute each text's shingle count, digest of its words, and MinHash signature.

    A signature stores one byte from each of `SIGNATURE_SIZE` minimum hashes over all shingles.
    """
    counts, digests, signatures = [], [], []
    for words in map(words_of, texts):
        shingles = _shingle_hashes(words, width)
        seeds = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(SIGNATURE_SIZE, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(seeds), _SHINGLE_CHUNK_SIZE):
            hashed = seeds[start : start + _SHINGLE_CHUNK_SIZE, None] * _MULTIPLIERS
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        counts.append(len(shingles))
        digests.append(hashlib.sha256(b" ".join(words)).digest())
        signatures.append((min_hashes >> 1).astype(np.uint8).tobytes())
    columns = [pa.array(counts), pa.array(digests), pa.array(signatures)]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def _shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    count = max(len(words) - width + 1, 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(min(width, len(words))):
        hashes = (hashes ^ word_hashes[offset : offset + count]) * np.uint64(
            _HASH_MIX_CONSTANT
        )
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of signatures to a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_SIZE
    )


class SimilarityTest:
    """Test whether two sets meet a Jaccard `threshold`, in three stages of increasing cost.

    LSH banding generates candidate pairs, their signatures are compared in batches, and the
    remaining pairs are verified exactly (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
    Hashing", VLDB 2012).

    Uses the largest band size whose false negative rate at the threshold is at most
    `miss_probability`. After each batch, a pair is pruned if its posterior probability of meeting
    the threshold, under a uniform prior, is below `miss_probability` divided by the batch count.
    """

    def __init__(self, threshold: float, miss_probability: float, width: int):
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and width > 0):
            raise ValueError(
                "The threshold, miss probability or shingle width is out of range"
            )
        self.width = width
        self.ratio = Fraction(threshold).limit_denominator(1_000_000)
        # Different minimum hashes still collide in the stored byte with probability 1/256.
        match_prob = threshold + (1 - threshold) / 256
        self.bands, self.band_size = _choose_lsh_bands(match_prob, miss_probability)
        sample_sizes = range(BATCH_SIZE, SIGNATURE_SIZE + 1, BATCH_SIZE)
        min_posterior = miss_probability / len(sample_sizes)
        self.least_matches = [
            _min_matches(n_hashes, match_prob, min_posterior)
            for n_hashes in sample_sizes
        ]

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each signature pair, or -1 if none."""
        equal = (left == right)[:, : self.bands * self.band_size]
        band_matches = equal.reshape(-1, self.bands, self.band_size).all(axis=2)
        return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row indices of the signature pairs that are not pruned by any batch."""
        left, right = np.broadcast_arrays(left, right)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = slice(batch_idx * BATCH_SIZE, (batch_idx + 1) * BATCH_SIZE)
            matches += (left[candidates, batch] == right[candidates, batch]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def reached(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self.ratio.denominator
            >= union_size * self.ratio.numerator
        )

    def similar(self, left: bytes, right: bytes) -> bool:
        """Return whether the full shingle sets meet the threshold. Both texts must have words."""
        left_set = shingle_set(left, self.width)
        right_set = shingle_set(right, self.width)
        return self.reached(len(left_set & right_set), len(left_set), len(right_set))


def _choose_lsh_bands(match_prob: float, miss_probability: float) -> tuple[int, int]:
    for band_size in range(BATCH_SIZE, 0, -1):
        for n_bands in range(1, SIGNATURE_SIZE // band_size + 1):
            if (1 - match_prob**band_size) ** n_bands <= miss_probability:
                return n_bands, band_size
    raise ValueError("The threshold is too low to be met with this miss probability")


def _min_matches(n_hashes: int, match_prob: float, min_posterior: float) -> int:
    """Return the fewest matches out of `n_hashes` that give a posterior of at least `min_posterior`.

    After m matches, the match rate follows Beta(m + 1, n_hashes - m + 1). Its tail above
    `match_prob` equals the probability of at most m successes in n_hashes + 1 trials at that rate.
    """
    trials = n_hashes + 1
    binomial_pmf = (
        math.comb(trials, m) * match_prob**m * (1 - match_prob) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, tail in enumerate(accumulate(binomial_pmf)) if tail >= min_posterior),
        n_hashes,
    )
