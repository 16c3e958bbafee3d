"""Vectorized tokenization and word hashing over UTF-8 bytes, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GAP, _LETTER, _MARK = range(3)
_PADDING = bytes(8)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    data, text_offsets = to_padded_bytes(pc.ascii_lower(texts))
    return _extract_words(
        data,
        text_offsets,
        np.frombuffer(data.translate(_build_byte_class_table(_LETTER)), np.uint8),
    )


def tokenize_alphanumeric(texts: pa.Array, punctuation: bool = False) -> Words:
    """Split texts into lowercase alphanumeric tokens, optionally keeping runs of punctuation as separate tokens.

    Non-ASCII characters below U+00C0 and general punctuation count as punctuation; all others count as letters.
    """
    data, text_offsets = to_padded_bytes(pc.utf8_lower(texts))
    punct_class = _MARK if punctuation else _GAP
    raw = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(
        data.translate(_build_byte_class_table(punct_class)), np.uint8
    ).copy()
    latin1_starts = np.flatnonzero(raw == 0xC2)
    punct_candidates = np.flatnonzero(raw == 0xE2)
    byte_classes[latin1_starts[:, None] + np.arange(2)] = punct_class
    byte_classes[
        punct_candidates[raw[punct_candidates + 1] == 0x80, None] + np.arange(3)
    ] = punct_class
    return _extract_words(data, text_offsets, byte_classes)


def to_padded_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, padded with eight trailing zero bytes, and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        b"".join([memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], _PADDING]),
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def read_leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian uint64."""
    sliding_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_windows(hashes: np.ndarray, positions: list[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the words at the ascending relative ``positions``."""
    num_windows = max(len(hashes) - positions[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for position in positions:
        combined += hashes[position : position + num_windows]
        combined *= GOLDEN_RATIO_64
    return combined


def _build_byte_class_table(punctuation: int) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        (
            _GAP
            if b.isspace()
            else _LETTER if b.isalnum() or not b.isascii() else punctuation
        )
        for b in all_bytes
    )


def _extract_words(
    data: bytes, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> Words:
    size = text_offsets[-1]
    is_boundary = np.empty(size + 1, bool)
    np.not_equal(byte_classes[1 : size + 1], byte_classes[:size], out=is_boundary[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _GAP)
    starts = boundaries[word_indices]
    lengths = boundaries[word_indices + 1] - starts
    return Words(
        data,
        starts,
        lengths,
        _hash_words(data, starts, lengths),
        np.searchsorted(starts, text_offsets),
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = mix64(
        read_leading_bytes(data, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_leading_bytes(
                data, starts[pending] + offset, lengths[pending] - offset
            )
        )
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
