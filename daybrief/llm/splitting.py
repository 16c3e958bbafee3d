"""Pre-tokenization for byte-level BPE: splits texts into pieces that are encoded independently."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from daybrief.llm.batches import to_list_array
from daybrief.llm.words import to_padded_bytes

# The split pattern of the public 50k byte-level vocabulary, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits each text into its matches of ``pattern``. Texts must not be null.

    ``SPLIT_PATTERN`` uses a vectorised fast path that avoids creating a Python object per piece.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_standard_pattern, _build_char_class_table())
    return partial(_find_matches, regex.compile(pattern))


def _find_matches(pattern: regex.Pattern, texts: pa.Array) -> pa.ListArray:
    matches = [
        [match[0] for match in pattern.finditer(text)] for text in texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.string()))


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _split_standard_pattern(kind_of: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Split texts wherever the character class changes, with special cases for whitespace and contractions."""
    data, byte_offsets = to_padded_bytes(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    char_classes = kind_of.take(code_points)
    text_starts = np.searchsorted(char_starts, byte_offsets)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True
    is_piece_start = is_text_start | (char_classes != np.roll(char_classes, 1))

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[last_whitespace], is_piece_start[last_whitespace + 1] = (
        True,
        code_points[last_whitespace] != ord(" "),
    )

    # Join an apostrophe that starts a piece with the contraction suffix after it, even if that splits a longer word.
    apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_text_start[positions + offset]
            ]
        is_piece_start[positions + 1], is_piece_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )

    splits = np.flatnonzero(is_piece_start)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(char_starts[splits]), pa.py_buffer(data)
    )
    return to_list_array(pieces, np.searchsorted(splits, text_starts))
