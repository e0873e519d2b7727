r"""Vectorised pre-tokenization for byte-level BPE tokenizers.

Pre-token boundaries match those produced by the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few neighbouring characters, so array operations can compute them
for a whole batch of texts at once.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_EXAMPLES = "!a1\t"
_SURROGATES = range(0xD800, 0xE000)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other.

    Classes depend on the Unicode version, so they are derived from `tokenizers`, the library that
    defines the file format. Its pre-tokenizer splits the code points into single-class runs, and
    each run is classified by which of four example characters it forms a single pre-token with.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for offset in set(range(0, len(classes), len(_SURROGATES))) - {_SURROGATES.start}:
        block = "".join(map(chr, range(offset, offset + len(_SURROGATES))))
        for _, (start, stop) in pre_tokenize(block):
            class_matches = [
                len(pre_tokenize(example + block[stop - 1])) == 1
                for example in _CHAR_CLASS_EXAMPLES
            ]
            classes[offset + start : offset + stop] = class_matches.index(True)
    classes[ord(" ")] = _SPACE
    return classes


def pretoken_boundaries(
    data: bytes, text_boundaries: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries over the byte offsets of UTF-8 `data`, end included.

    `text_boundaries` is a mask of the same shape marking where one text ends and the next begins.
    """
    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    classes = class_table.take(code_points)
    is_text_boundary = text_boundaries[is_char_start]
    is_whitespace = classes == _SPACE

    boundaries = is_text_boundary.copy()
    # A plain space attaches to the next pre-token; a whitespace run splits off its last character.
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    boundaries[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    byte_boundaries = np.zeros(len(text_boundaries), bool)
    byte_boundaries[is_char_start] = boundaries
    return byte_boundaries
