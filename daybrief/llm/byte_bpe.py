"""Byte-level BPE tokenization from a rank file, with merges vectorized across pieces using padded matrices."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daybrief.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from daybrief.llm.columns import sanitize_text
from daybrief.llm.pieces import CachedPieceEncoder
from daybrief.llm.splitting import SPLIT_PATTERN, make_splitter
from daybrief.llm.words import GOLDEN_RATIO_64

# Matrix merging is quadratic in the width, so the rare longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024

_NO_RANK = np.iinfo(np.int32).max


class PairRankTable:
    """Open-addressing hash table mapping a pair of adjacent token IDs to the rank (and ID) of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys, self._ranks = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_RANK`` (the int32 maximum) if the pair does not form a token."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)


class ByteBpe:
    """Byte-level BPE tokenizer in which each token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = make_splitter(pattern)
        self._ranks = dict(ranks)
        self._pairs = PairRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: Sequence[str] | pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into pieces. Merges never cross piece boundaries."""
        return self._split(pa.array(texts, pa.large_string()))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token IDs and the token count per piece. Pieces are bucketed into matrices by length."""
        piece_bytes = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, piece_bytes), np.int64, len(piece_bytes))
        ids = self._byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        starts = lengths_to_offsets(lengths)[:-1]
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in piece_bytes], np.int32
        )
        ids[starts[piece_ranks != _NO_RANK]], lengths[piece_ranks != _NO_RANK] = (
            piece_ranks[piece_ranks != _NO_RANK],
            1,
        )
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= MAX_MATRIX_WIDTH)]):
            rows = np.flatnonzero(widths == width)
            matrix = np.full((len(rows), width + 1), _NO_RANK, np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = ids[
                concat_ranges(starts[rows], lengths[rows])
            ]
            merged = self._merge_rows(matrix)
            lengths[rows] = (merged != _NO_RANK).sum(axis=1)
            ids[concat_ranges(starts[rows], lengths[rows])] = merged[merged != _NO_RANK]
        for row in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            merged = self._merge_long(piece_bytes[row])
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, len(
                merged
            )
        return ids[concat_ranges(starts, lengths)], lengths

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(self._tokens.take(ids.flatten()), offsets), b""
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row of a padded token ID matrix.

        Each iteration merges each row's leftmost lowest-rank pair, shifts the remaining IDs left and removes finished
        rows from the working set. The last column is padding, so every ID has a right neighbour. Only the two pairs
        affected by a merge are looked up again.
        """
        result = np.full_like(ids, _NO_RANK)
        source_rows = np.arange(len(ids))
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            active = min_ranks != _NO_RANK
            if not active.all():
                result[source_rows[~active], : ids.shape[1]] = ids[~active]
                ids = ids[active]
                ranks = ranks[active]
                source_rows = source_rows[active]
                merge_pos = merge_pos[active]
                min_ranks = min_ranks[active]
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = min_ranks
            for pair_pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                ranks[rows, pair_pos] = self._pairs.lookup(
                    ids[rows, pair_pos], ids[rows, pair_pos + 1]
                )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        size, heap = len(piece), []
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            right_start = ends[start]
            if 0 < right_start < size and ends[right_start] == end:
                ends[start], ends[right_start], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(
    documents: DataFrame, tokenizer: ByteBpe, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, plus the round-tripped ``decoded`` bytes if requested.

    Special tokens are encoded as ordinary text. Null and empty texts produce no tokens. Rows are encoded independently,
    without truncation or a shuffle, so null and duplicate document IDs pass through. Empty input returns no rows.
    Other columns are ignored.
    """
    cached_encoder = CachedPieceEncoder(tokenizer.encode_pieces)

    def encode_batch(texts: pa.Array) -> list:
        ids = cached_encoder.encode(tokenizer.split(texts))
        return [ids, tokenizer.decode(ids)] if decoded else [ids]

    result_ddl = (
        "token_ids array<int>, decoded binary" if decoded else "token_ids array<int>"
    )
    return map_texts(
        documents.select("doc_id", sanitize_text().alias("text")),
        encode_batch,
        result_ddl,
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. An out-of-range token ID fails the job.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": tokenizer.decode(batch["token_ids"]),
                }
            )

    schema = StructType([encoded_df.schema["doc_id"]]).add("decoded", "binary")
    return encoded_df.select("doc_id", "token_ids").mapInArrow(decode_batches, schema)
