"""Byte-level BPE encoding and decoding, using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always
a token boundary between them. Texts are split at all such pairs as well as at the pre-tokenizer's
boundaries. The fragments are encoded independently and their ids concatenated. Fragments are short
and repeat often, so they are deduplicated within each batch before merging.

Encoding and decoding are column functions and require no shuffle. The vocabulary is broadcast; its
size depends on the tokenizer file, not on the corpus.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, lit, make_valid_utf8

from tallyhouse.llm.batches import make_batch_udf
from tallyhouse.llm.pretokens import character_classes, pretoken_boundaries

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Fragments up to this length use vectorized merges on a 2D array; longer ones use a heap.
_GRID_WIDTH = 48
_NO_TOKEN = -1


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a Hugging Face `tokenizers` JSON file.

    Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. Each row is processed independently and in
    full, so duplicate rows, extra columns and empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str] | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._tables = spark.sparkContext.broadcast(tuple(load_vocabulary(path)))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text produces an empty array.

        Special tokens are not added, but any that appear literally in the text map to their ids.
        Invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._tables
        encode_udf = make_batch_udf(
            lambda: Codec(Vocabulary(*broadcast_vocab.value)).encode, "array<int>"
        )
        return encode_udf(make_valid_utf8(coalesce(text, lit(""))))

    def count(self, text: Column) -> Column:
        """Count the tokens that `encode` produces without sending the ids back to the JVM."""
        broadcast_vocab = self._tables
        count_udf = make_batch_udf(
            lambda: Codec(Vocabulary(*broadcast_vocab.value)).count, "long"
        )
        return count_udf(make_valid_utf8(coalesce(text, lit(""))))

    def decode(self, ids: Column) -> Column:
        """Decode token ids, including special tokens. A null or empty array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._tables
        decode_udf = make_batch_udf(
            lambda: Codec(Vocabulary(*broadcast_vocab.value)).decode, "string"
        )
        return decode_udf(coalesce(ids, array().cast("array<int>")))


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. `pairs` and `merged` list the merges, highest priority first."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    special: dict[bytes, int]
    classes: np.ndarray


def load_vocabulary(path: str | os.PathLike[str]) -> Vocabulary:
    """Load a tokenizer file, rejecting unsupported settings that would change the token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    token_to_id = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    id_to_bytes = {token_id: content for content, token_id in special_tokens.items()}
    joinable = np.zeros(1 << 16, bool)
    for token_text, token_id in token_to_id.items():
        token = id_to_bytes[token_id] = id_to_bytes.get(token_id) or bytes(
            map(char_to_byte.get, token_text)
        )
        for left, right in pairwise(token):
            joinable[left << 8 | right] = True
    return Vocabulary(
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        ),
        np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int64,
        ),
        np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        ),
        np.array([token_to_id[left + right] for left, right in merges], np.int64),
        joinable,
        special_tokens,
        character_classes(),
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class Codec:
    """Encodes and decodes Arrow batches within one Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._ranks = pd.Index(vocabulary.pairs)
        self._rank_of = {
            pair: rank for rank, pair in enumerate(vocabulary.pairs.tolist())
        }
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        fragments = self.split(texts)
        dict_encoded = fragments.values.dictionary_encode()
        ids = self._merge(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(fragments.offsets), ids.values)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        return self.encode(texts).value_lengths().cast(pa.int64())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = self.vocabulary.tokens
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        token_bytes = pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids).fill_null(b"")
        )
        text_bytes = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes], pa.string()
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into byte fragments, keeping each special token as a single fragment."""
        data, offsets = _flatten(texts)
        special_spans = [
            match.span()
            for start, stop in pairwise(offsets.tolist())
            for match in self._special.finditer(data, start, stop)
        ]
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[offsets] = is_segment_boundary[
            np.array(special_spans, np.int64)
        ] = True
        split_mask = pretoken_boundaries(
            data, is_segment_boundary, self.vocabulary.classes
        )
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        split_mask[1:-1] |= ~self.vocabulary.joinable.take(
            byte_values[:-1] << 8 | byte_values[1:]
        )
        for start, stop in special_spans:
            split_mask[start + 1 : stop] = False

        fragment_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(fragment_offsets) - 1, buffers
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(fragment_offsets, offsets), fragments
        )

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each fragment. Ids are written at its byte offsets, then compacted."""
        data, offsets = _flatten(fragments)
        symbols = self.vocabulary.byte_ids.take(np.frombuffer(data, np.uint8))
        ids = np.full(len(symbols), _NO_TOKEN, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        for content, token_id in self.vocabulary.special.items():
            if (index := fragments.index(content).as_py()) >= 0:
                ids[starts[index]], lengths[index] = token_id, 0
        for index in np.flatnonzero(lengths > _GRID_WIDTH):
            span = slice(offsets[index], offsets[index + 1])
            ids[span] = self._merge_long(symbols[span].tolist())
        self._merge_short(symbols, starts, lengths, ids)
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets), ids[token_positions]
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge equal-length fragments as rows of a 2D array that shrinks one column per step."""
        row_offsets = np.empty(0, np.int64)
        grid = np.empty((0, _GRID_WIDTH), np.int64)
        for width in range(_GRID_WIDTH, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            row_offsets = np.concatenate([row_offsets, new_offsets])
            grid = np.concatenate([grid, symbols[new_offsets[:, None] + columns]])
            if width == 1:
                ids[row_offsets] = grid[:, 0]
                return
            ranks = self._ranks.get_indexer((grid[:, :-1] << 32 | grid[:, 1:]).ravel())
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uintp).reshape(-1, width - 1).argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)) * (width - 1) + merge_pos]
            done = best_ranks < 0
            ids[row_offsets[done, None] + columns] = grid[done]
            row_offsets = row_offsets[~done]
            grid = grid[~done]
            merge_pos = merge_pos[~done]
            grid[np.arange(len(merge_pos)), merge_pos] = self.vocabulary.merged[
                best_ranks[~done]
            ]
            grid = grid[columns != merge_pos[:, None] + 1].reshape(-1, width - 1)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one fragment in O(n log n). Positions freed by a merge are set to `_NO_TOKEN`."""
        length = len(symbols)
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == length:
                return None
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            rank * length + i
            for i in range(length)
            if (rank := get_pair_rank(i)) is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = (
                int(self.vocabulary.merged[rank]),
                _NO_TOKEN,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, rank * length + changed_pos)
        return symbols


def _flatten(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
