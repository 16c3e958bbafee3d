"""Benchmark decontamination of training texts, using spaced seeds (Ma et al., 2002) to tolerate word substitutions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.batches import map_texts, to_list_array
from daybrief.llm.columns import select_hashed_texts, sanitize_text
from daybrief.llm.screening import exclude_documents, word_index_and_mask
from daybrief.llm.words import tokenize_alphanumeric, hash_windows
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

# Cap the Bloom filter of benchmark seeds sent to tasks at 2^28 bits (32 MB). A more saturated filter only passes more
# false positives to the join.
MAX_SEED_BITS = 28
_BITS_PER_SEED = 2048

_SEEDS_SCHEMA = (
    "n_words long, seeds array<struct<seed: long, position: long, context: array<int>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Each mask hashes the words at its ``1`` positions and skips the rest. To rule out false negatives, every possible
    placement of substitutions must be avoided by at least one mask. This is validated on construction.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11011111", "110101111", "11110010011")

    def __post_init__(self) -> None:
        for length in range(self.shortest, self.window + 1):
            shifted_masks = [
                {pos + shift for pos in mask}
                for mask in self.positions
                for shift in range(length - mask[-1])
            ]
            for mismatches in combinations(
                range(length), max(length - self.matches, 0)
            ):
                if not any(mask.isdisjoint(mismatches) for mask in shifted_masks):
                    raise ValueError(
                        f"no mask fits {length} words with substitutions at {mismatches}"
                    )

    @property
    def positions(self) -> list[list[int]]:
        """The word positions hashed by each mask."""
        return [
            [pos for pos, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest(self) -> int:
        """The span of the shortest mask, in words."""
        return min(mask[-1] + 1 for mask in self.positions)

    @property
    def matches(self) -> int:
        """The minimum number of matching words required in a window."""
        return self.window - self.substitutions

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it, in words."""
        return self.window - self.shortest


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids``, ``first_word`` and ``text_hash`` for each row.

    Both inputs are tokenized into words, ignoring case and punctuation. Seeds from every position are joined to those
    of ``benchmark`` (``item_id``, ``text``). Each candidate match is verified against the context word hashes stored
    with the seed, so no text is shuffled. ``first_word`` is the zero-based position of the first verified seed.

    Items with fewer than ``config.matches`` words must match in full. Items shorter than every mask never match, since
    a hit would be indistinguishable from chance. Null and empty texts never match either. Null and duplicate IDs pass
    through. An item with a null ID still flags a document but is omitted from ``item_ids``. Empty input returns no
    rows, and an empty benchmark flags nothing. Other columns are ignored.
    """
    items_df = _extract_seeds(
        benchmark.select("item_id", sanitize_text().alias("text")), config, None
    )
    required_matches = F.least("n_words", F.lit(config.matches)).alias("needed")
    benchmark_seeds_df = items_df.select("item_id", required_matches, F.inline("seeds"))
    benchmark_seeds_df = materialize(
        benchmark_seeds_df.selectExpr(
            "item_id", "seed", "context AS expected", "needed"
        ).distinct()
    )
    doc_seeds_df = _extract_seeds(
        select_hashed_texts(documents), config, _build_bloom_filter(benchmark_seeds_df)
    )
    indexed_df = materialize(
        doc_seeds_df.withColumn("row", F.monotonically_increasing_id())
    )

    word_matches_expr = "zip_with(context, expected, (ours, theirs) -> ours = theirs AND ours != 0) AS equal"
    match_count_expr = (
        f"size(array_remove(slice(equal, first, {config.window}), false))"
    )
    candidates_df = lookup_join(
        indexed_df.select("row", F.inline("seeds")), benchmark_seeds_df, "seed"
    ).selectExpr("*", word_matches_expr)
    verified_df = candidates_df.filter(
        f"exists(sequence(1, {config.reach + 1}), first -> {match_count_expr} >= needed)"
    )
    matches_df = verified_df.groupBy("row").agg(
        F.collect_set("item_id").alias("items"), F.min("position").alias("first_word")
    )
    return indexed_df.join(matches_df, "row", "left").selectExpr(
        "doc_id",
        "first_word IS NOT NULL AS contaminated",
        "sort_array(nvl(items, array())) AS item_ids",
        "first_word",
        "text_hash",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all columns."""
    return exclude_documents(
        documents,
        detect_contamination(documents, benchmark, config).filter("contaminated"),
    )


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, setting one bit for each 32-bit half of a seed."""
    index_bits = min(
        max((seeds_df.count() * _BITS_PER_SEED).bit_length() - 1, 6), MAX_SEED_BITS
    )
    halves = F.array(F.col("seed"), F.shiftleft("seed", 32))
    word_index, bit_mask = word_index_and_mask(
        F.shiftrightunsigned("half", 64 - index_bits)
    )
    bitmap_df = (
        seeds_df.select(F.explode(halves).alias("half"))
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask))
    )
    # Pack many bitmap words into each row to reduce the number of objects collected to the driver.
    chunks_df = (
        bitmap_df.toDF("word", "bits")
        .groupBy(F.shiftright("word", 12))
        .agg(F.collect_list(F.array("word", "bits")))
    )
    bitmap = np.zeros(1 << (index_bits - 6), "<i8")
    for _, pairs in chunks_df.collect():
        word_indices, values = np.array(pairs, np.int64).T
        bitmap[word_indices] = values
    return bitmap.view(np.uint8)


def _probe_bloom_filter(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> np.uint64(62 - len(bitmap).bit_length())).view(
            np.int64
        )
        return (
            bitmap[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)

    candidates = np.flatnonzero(is_bit_set(seeds))
    return candidates[is_bit_set(seeds[candidates] << np.uint64(32))]


def _extract_seeds(
    df: DataFrame, config: OverlapConfig, bitmap: np.ndarray | None
) -> DataFrame:
    """Extract each text's spaced seeds, keeping only those that pass the Bloom filter if one is given.

    Each seed includes the hashes of its context words, zero-padded beyond the text boundaries.
    """
    masks = config.positions
    context_offsets = np.arange(-config.reach, config.window)

    def compute_seeds(texts: pa.Array) -> list:
        words = tokenize_alphanumeric(texts)
        seeds_per_mask = []
        for mask_index, mask in enumerate(masks):
            seeds = hash_windows(words.hashes, mask) + np.uint64(mask_index)
            starts = (
                np.arange(len(seeds))
                if bitmap is None
                else _probe_bloom_filter(bitmap, seeds)
            )
            starts = starts[
                starts + mask[-1]
                < words.offsets[np.searchsorted(words.offsets, starts, "right")]
            ]
            seeds_per_mask.append((starts, seeds[starts].view(np.int64)))
        starts, seeds = map(np.concatenate, zip(*seeds_per_mask, strict=True))
        order = np.argsort(starts, kind="stable")
        starts, seeds = starts[order], seeds[order]
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        context_pos = starts[:, None] + context_offsets
        in_bounds = (context_pos >= words.offsets[doc_indices, None]) & (
            context_pos < words.offsets[doc_indices + 1, None]
        )
        context = (
            words.hashes.take(context_pos, mode="clip").astype(np.int32) | 1
        ) * in_bounds
        fields = [
            seeds,
            starts - words.offsets[doc_indices],
            to_list_array(
                context.ravel(), np.arange(len(starts) + 1) * len(context_offsets)
            ),
        ]
        structs = pa.StructArray.from_arrays(fields, ["seed", "position", "context"])
        return [
            np.diff(words.offsets),
            to_list_array(structs, np.searchsorted(starts, words.offsets)),
        ]

    return map_texts(df, compute_seeds, _SEEDS_SCHEMA)
