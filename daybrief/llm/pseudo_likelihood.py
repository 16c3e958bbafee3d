"""Scores documents by masked pseudo-likelihood (Besag, 1975) under a network trained on the whole corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.llm.batches import map_texts, slice_batches, to_list_array
from daybrief.llm.columns import text_hash, sanitize_text
from daybrief.llm.learning import Adam, RowAdagrad, Weights, aligned_copy, small_buffers
from daybrief.llm.window_network import (
    TOKEN_TABLES,
    OOV_CLASS,
    Vocabulary,
    split_round_robin,
    build_examples,
    compute_gradients,
    init_weights,
    compute_log_probabilities,
    tokenize,
)
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

# Every task holds this many of the most frequent tokens. Out-of-vocabulary (OOV) counts are joined from a table.
VOCABULARY_SIZE = 1 << 18
BATCH_TOKENS = 4096

# Each epoch hashes the texts into 16 shards. These are the shard boundaries of its training rounds; task weights are
# averaged after each round. Early rounds are short because tasks that start from untrained weights diverge fastest.
_TURNS = (0, 1, 5, 16)
_LEARNING_RATES = (0.02, 0.01, 0.004)
# Per-token weights are updated rarely, so they use a higher learning rate.
_TOKEN_RATE_FACTOR = 10

_SLICES_PER_COUNT = 16
_WEIGHTS_PER_ROW = 1024
# Tasks emit weight deltas, which need little precision and are zero for tokens the task did not see.
_DELTA_DTYPE = np.float16


class LanguageModel(NamedTuple):
    """A vocabulary and network weights. ``tail`` holds the ``count`` of each OOV ``token`` that occurs more than once."""

    vocabulary: Vocabulary
    weights: Weights
    tail: DataFrame


def train(
    documents: DataFrame, epochs: int = 1, vocabulary_size: int = VOCABULARY_SIZE
) -> LanguageModel:
    """Build the vocabulary from the token counts of all rows, then train on every token once per epoch.

    Each task trains a local copy of the weights on its partition, and Spark averages the copies, weighted by token
    count. Only counts and weights are shuffled, so the weights vary slightly with the input partitioning. Null texts
    are treated as empty, duplicate rows count each time, and empty input gives a model with an empty vocabulary.
    """
    texts = documents.select(sanitize_text().alias("text"))
    vocabulary, tail = _build_vocabulary(
        materialize(count_tokens(texts)), vocabulary_size
    )
    model = LanguageModel(vocabulary, init_weights(vocabulary), tail)
    for epoch in range(epochs):
        shard = F.pmod(F.xxhash64(text_hash(), F.lit(epoch)), F.lit(_TURNS[-1]))
        for (start, end), lr in zip(pairwise(_TURNS), _LEARNING_RATES, strict=True):
            model = _run_training_round(
                model, texts.where(shard.between(start, end - 1)), lr / (1 + epoch)
            )
    return model


def compute_pseudo_likelihoods(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity`` for every row, in a single scan.

    The log likelihood is the sum of each token's natural log probability when it is masked, given its left and right
    context. Perplexity is ``exp`` of the negative mean; high values indicate text that is unlike the corpus. Each
    row's OOV token hashes are joined to their counts; no text is shuffled.

    A null or blank text has no tokens, a log likelihood of 0 and a null perplexity. Long texts are not truncated.
    Null and duplicate ids pass through. Empty input returns no rows; other columns are ignored.
    """
    vocabulary, model_weights, tail = model
    aligned_weights = {}

    def score_batch(texts: pa.Array) -> list:
        if not aligned_weights:
            aligned_weights.update(aligned_copy(model_weights))
        tokens = tokenize(texts)
        examples = build_examples(vocabulary, tokens)
        counts = np.diff(tokens.offsets)
        with small_buffers():
            log_probs = compute_log_probabilities(aligned_weights, vocabulary, examples)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        is_oov = (examples[-1] == OOV_CLASS) & vocabulary.has_tail
        log_likelihoods = np.bincount(text_indices, log_probs, len(counts)).astype(
            np.float64
        )
        return [
            counts,
            log_likelihoods,
            _count_tokens_per_text(
                text_indices[is_oov], tokens.hashes[is_oov], len(counts)
            ),
        ]

    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    scored = map_texts(
        texts_df,
        score_batch,
        "n_tokens long, log_likelihood double, unlisted array<struct<token long, n long>>",
    )
    if vocabulary.has_tail:
        scored = _with_tail_counts(scored, tail)
    return scored.drop("unlisted").withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct ``token`` hash, pre-aggregating within each task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        while hashes := [
            tokenize(batch_slice["text"]).hashes
            for batch_slice in islice(slices, _SLICES_PER_COUNT)
        ]:
            tokens, counts = np.unique(
                np.concatenate(hashes).view(np.int64), return_counts=True
            )
            yield pa.record_batch({"token": tokens, "count": counts})

    return (
        texts.mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _count_tokens_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group the given token hashes by text and count the occurrences of each distinct token."""
    codes, unique_hashes = pd.factorize(hashes.view(np.int64))
    pair_keys, counts = np.unique(
        text_indices * len(unique_hashes) + codes, return_counts=True
    )
    text_indices, codes = np.divmod(pair_keys, len(unique_hashes))
    entries = pa.StructArray.from_arrays([unique_hashes[codes], counts], ["token", "n"])
    return to_list_array(entries, np.searchsorted(text_indices, np.arange(n_texts + 1)))


def _with_tail_counts(scored: DataFrame, tail: DataFrame) -> DataFrame:
    """Adjust log likelihoods by the corpus count of each OOV token, which was initially scored as occurring once."""
    # Materialize to keep the generated row ids stable. They are the join key, since doc_id may be null or duplicated.
    with_row_ids = materialize(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    oov_counts = lookup_join(
        with_row_ids.select("row", F.inline("unlisted")), tail, "token"
    )
    adjustments = oov_counts.groupBy("row").agg(
        F.sum(F.col("n") * F.log("count")).alias("gain")
    )
    adjusted = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    return (
        with_row_ids.join(adjustments, "row", "left")
        .withColumn("log_likelihood", adjusted)
        .drop("row", "gain")
    )


def _build_vocabulary(
    token_counts: DataFrame, max_size: int
) -> tuple[Vocabulary, DataFrame]:
    """Split repeated tokens into a vocabulary and a tail, at the lowest count cutoff that keeps at most ``max_size``.

    The collected histogram has one row per distinct count, so at most ``sqrt(2 * total corpus tokens)`` rows.
    """
    histogram = (
        token_counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, n_tokens = (column.to_numpy() for column in histogram.columns)
    is_oov = (np.cumsum(n_tokens) > max_size) | (counts == 1)
    max_oov_count = int(counts[is_oov].max(initial=0))
    in_vocabulary = token_counts.where(F.col("count") > max_oov_count).toArrow()
    hashes = in_vocabulary["token"].to_numpy()
    frequencies = in_vocabulary["count"].to_numpy()
    vocabulary = Vocabulary(
        hashes, frequencies, n_tokens[is_oov].sum(), (counts * n_tokens)[is_oov].sum()
    )
    return vocabulary, token_counts.where(F.col("count").between(2, max_oov_count))


def _run_training_round(
    model: LanguageModel, texts: DataFrame, lr: float
) -> LanguageModel:
    vocabulary = model.vocabulary
    initial_weights = model.weights

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = aligned_copy(initial_weights)
        optimiser = Adam(
            {
                name: values
                for name, values in weights.items()
                if name not in TOKEN_TABLES
            }
        )
        row_optimiser, n_tokens = (
            RowAdagrad({name: weights[name] for name in TOKEN_TABLES}),
            0,
        )
        for batch_slice in slice_batches(batches):
            tokens = tokenize(batch_slice["text"])
            for minibatch in split_round_robin(
                build_examples(vocabulary, tokens), BATCH_TOKENS
            ):
                with small_buffers():
                    dense_gradients, row_gradients = compute_gradients(
                        weights, vocabulary, minibatch
                    )
                optimiser.step(dense_gradients, lr)
                row_optimiser.step(row_gradients, _TOKEN_RATE_FACTOR * lr)
            n_tokens += len(tokens.hashes)
        if n_tokens:
            deltas = {
                name: (values - initial_weights[name]).ravel()
                for name, values in weights.items()
            }
            yield _serialize_weight_deltas(
                {
                    (name, start): (n_tokens, values[start : start + _WEIGHTS_PER_ROW])
                    for name, values in deltas.items()
                    for start in range(0, values.size, _WEIGHTS_PER_ROW)
                }
            )

    def average_deltas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            n_tokens, total = sums.get((row["name"], row["start"]), (0, 0))
            delta = np.frombuffer(row["change"], _DELTA_DTYPE).astype(np.float64)
            sums[row["name"], row["start"]] = (
                n_tokens + row["seen"],
                total + row["seen"] * delta,
            )
        if sums:
            yield _serialize_weight_deltas(
                {
                    key: (n_tokens, total / n_tokens)
                    for key, (n_tokens, total) in sums.items()
                }
            )

    schema = "name string, start long, seen long, change binary"
    mean_deltas = (
        texts.mapInArrow(train_partition, schema)
        .repartition("name", "start")
        .mapInArrow(average_deltas, schema)
    )
    updated_weights = {name: values.copy() for name, values in model.weights.items()}
    for name, start, _, delta in mean_deltas.collect():
        updated_weights[name].flat[start : start + _WEIGHTS_PER_ROW] += np.frombuffer(
            delta, _DELTA_DTYPE
        )
    return model._replace(weights=updated_weights)


def _serialize_weight_deltas(
    deltas: dict[tuple[str, int], tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "name": name,
                "start": start,
                "seen": n_tokens,
                "change": delta.astype(_DELTA_DTYPE).tobytes(),
            }
            for (name, start), (n_tokens, delta) in deltas.items()
        ]
    )
