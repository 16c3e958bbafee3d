"""Caches the token ids of pre-tokenized text pieces, since nearly all pieces recur."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybrief.llm.batches import lengths_to_offsets, to_list_array

# The cache is cleared once it exceeds this many token ids (roughly 70 MB).
MAX_CACHED_IDS = 8_000_000


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Tasks never open it."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class CachedPieceEncoder:
    """Caching encoder for pre-tokenized texts. ``encode_new`` returns token ids and per-piece counts for cache misses."""

    def __init__(
        self,
        encode_new: Callable[[list], tuple[np.ndarray, np.ndarray]],
        limit: int = MAX_CACHED_IDS,
    ):
        self._encode_new, self._limit = encode_new, limit
        self._pieces = self._ids = None

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces = texts.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        ids = self._ids.take(cache_indices[pieces.indices.to_numpy()])
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets(texts.value_lengths().to_numpy())
            ],
        )

    def _learn(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, first encoding and caching any misses."""
        if self._ids is None or len(self._ids.values) > self._limit:
            self._pieces, self._ids = pa.array([], pa.string()), pa.array(
                [], pa.list_(pa.int32())
            )
        # Hash the small batch and probe it with the cached pieces, to avoid building a hash table of the whole cache.
        batch_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(misses := unique_pieces.filter(cache_indices < 0)):
            ids, counts = self._encode_new(
                misses.to_numpy(zero_copy_only=False).tolist()
            )
            cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
                len(misses)
            )
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._ids = pa.concat_arrays(
                [self._ids, to_list_array(ids, lengths_to_offsets(counts))]
            )
        return cache_indices
