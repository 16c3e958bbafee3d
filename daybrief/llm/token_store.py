"""Stores a tokenised corpus as Parquet list columns, optimised for document lookups and count-only reads.

``tokens/`` holds shards sorted by ascending ``doc_id``. Each row stores its offset within its shard, and ``shards/``
stores each shard's offset, so global positions need no second pass over the token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybrief.llm.batches import (
    from_list_array,
    lengths_to_offsets,
    slice_batches,
    to_list_array,
)
from daybrief.llm.columns import sanitize_text
from daybrief.llm.pieces import CachedPieceEncoder

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"

# Words are tokenised in batches of this size to amortise the per-call overhead.
_WORDS_PER_CALL = 256
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet storage settings for token ids. Readers prune row groups by statistics and pages by the page index.

    ``dictionary`` suits token ids, which are repetitive but unordered. ``delta`` pages can be decoded without a
    dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 128

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options."""
        use_dictionary, version = {
            "dictionary": ("true", "v1"),
            "delta": ("false", "v2"),
        }[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": version,
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    eos_id: int,
    layout: ParquetLayout = ParquetLayout(),
    by_word: bool = False,
) -> None:
    """Encode each text without truncation or special tokens, append ``eos_id``, and write a new store at ``path``.

    Set ``by_word`` only for a tokenizer that discards whitespace and encodes each word independently. Workers then
    cache each distinct word's encoding, which produces the same ids several times faster.

    A null or empty text is encoded as just ``eos_id``. Null ids sort first. Rows with duplicate ids are all stored, in
    an order determined by their texts, and may span several shards. Empty input produces an empty store; other columns
    are ignored.
    """
    # Workers reuse a broadcast value across tasks, so an encoder cached in it is reused too.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _make_encoder(
                broadcast.value["definition"], by_word
            )
        encode, position = broadcast.value["encoder"], 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"],
                batch["shard"],
                position + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "shard", "start_in_shard", "n_tokens", "token_ids"],
            )
            position += offsets[-1]

    sanitized = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    keyed = sanitized.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    tokens = ordered.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    ).mapInArrow(encode_shard, _TOKENS_SCHEMA)
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    sizes = (
        _read_token_table(documents.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the page index, and token ids are only read if selected. A partially
    written store has no ``shards/`` and fails to open.
    """
    tokens = _read_token_table(spark, path).join(
        _read_shard_index(spark, path), "shard"
    )
    return tokens.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def read_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global positions ``[start, end)`` as ``doc_id``, ``start`` and ``token_ids``.

    Row groups of shards outside the range are skipped.
    """
    overlapping = _read_shard_index(spark, path).filter(
        f"shard_start < {end:d} AND shard_start + shard_tokens > {start:d}"
    )
    min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
    tokens = (
        _read_token_table(spark, path)
        .filter(F.col("shard").between(min_shard, max_shard))
        .join(overlapping, "shard")
    )
    doc_start = F.col("shard_start") + F.col("start_in_shard")
    slice_start = F.greatest(doc_start, F.lit(start))
    slice_end = F.least(doc_start + F.col("n_tokens"), F.lit(end))
    ids = F.slice(
        "token_ids",
        (slice_start - doc_start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return tokens.filter(slice_start < slice_end).select(
        "doc_id", slice_start.alias("start"), ids.alias("token_ids")
    )


def _read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shard_index(spark: SparkSession, path: str) -> DataFrame:
    """Read and broadcast the shard index. At 20 bytes per write task, it is no larger than Spark's task metadata."""
    return F.broadcast(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"))


def _make_encoder(tokenizer_json: str, by_word: bool):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return partial(_encode_texts, tokenizer)
    cached_encoder = CachedPieceEncoder(partial(_encode_words, tokenizer))
    return lambda texts: from_list_array(
        cached_encoder.encode(pc.ascii_split_whitespace(texts))
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), np.int32), lengths_to_offsets(
        list(map(len, ids_per_text))
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [], []
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        ids += encoding.ids
        word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
        counts.append(
            np.diff(
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            )
        )
    return np.array(ids, np.int32), np.concatenate(counts)
