"""The toxicity classifier and its training loop: word and character n-gram embeddings, and a GRU over sliding windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from daybrief.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from daybrief.llm.learning import Adam, Weights, sigmoid, sum_by_index
from daybrief.llm.recurrent import init_weights, run
from daybrief.llm.words import (
    GOLDEN_RATIO_64,
    read_leading_bytes,
    mix64,
    tokenize_alphanumeric,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
HIDDEN_UNITS = 8
EMBEDDING_SIZE = 4
FEATURE_BITS = 20

# Inverse temperature of the log-sum-exp pooling over windows. Higher values approach max pooling.
SHARPNESS = 3

# Subword features: prefixes and suffixes of these byte lengths, plus all byte 4-grams.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (3, 5)
INFIX_BYTES = 4

# Training hyperparameters. TEXTS_PER_STEP is the number of (clean, toxic) texts per mini-batch.
TRAINING_STEPS = 200
TEXTS_PER_STEP = (24, 6)
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.1
FOLDS = 5

# Smoothing prior: a feature's odds are computed as if it also occurred in this many average texts.
PRIOR_TEXTS = 30

_WINDOWS_PER_BLOCK = 1024


class EncodedTexts(NamedTuple):
    """Texts encoded as model input. ``features`` holds each distinct word's hash bucket, then its subword buckets."""

    words: np.ndarray
    word_offsets: np.ndarray
    features: np.ndarray
    feature_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Tokenise texts into words and extract hashed features once per distinct word."""
        tokens = tokenize_alphanumeric(texts)
        word_ids, hashes = pd.factorize(tokens.hashes)
        token_indices = np.empty(len(hashes), np.int64)
        token_indices[word_ids] = np.arange(len(word_ids))
        starts = tokens.starts[token_indices]
        lengths = tokens.lengths[token_indices]
        affixes = [
            read_leading_bytes(tokens.data, starts, np.minimum(lengths, size))
            for size in PREFIX_LENGTHS
        ]
        for size in SUFFIX_LENGTHS:
            affixes.append(
                read_leading_bytes(
                    tokens.data,
                    starts + np.maximum(lengths - size, 0),
                    np.minimum(lengths, size),
                )
            )
        ngram_counts = np.maximum(lengths - INFIX_BYTES + 1, 0)
        offsets = lengths_to_offsets(1 + len(affixes) + ngram_counts)
        features = np.empty(offsets[-1], np.uint64)
        for slot, values in enumerate([hashes, *affixes]):
            features[offsets[:-1] + slot] = values * GOLDEN_RATIO_64 + np.uint64(slot)
        ngrams = read_leading_bytes(
            tokens.data, concat_ranges(starts, ngram_counts), np.int64(INFIX_BYTES)
        )
        features[concat_ranges(offsets[1:] - ngram_counts, ngram_counts)] = ngrams
        return cls(
            word_ids,
            tokens.offsets,
            (mix64(features) >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
            offsets,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word ids as ``[step, window]``, padded with -1, and each text's window offset.

        The windows cover every word. A text with no words gets a single window of padding.
        """
        counts = 1 + -(
            -np.maximum(np.diff(self.word_offsets) - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        starts = np.repeat(
            self.word_offsets[:-1], counts
        ) + WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts)
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        positions[positions >= np.repeat(self.word_offsets[1:], counts)] = -1
        return np.append(self.words, -1)[positions], lengths_to_offsets(counts)

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Concatenate each word's whole-word and pooled subword feature vectors, and append a zero row for padding."""
        whole_word = vectors[self.feature_offsets[:-1]]
        subword = (
            np.add.reduceat(vectors, self.feature_offsets[:-1]) - whole_word
        ) * self._spelling_share()[:, None]
        return np.pad(np.hstack([whole_word, subword]), [(0, 1), (0, 0)])

    def spread(self, d_word_vecs: np.ndarray) -> np.ndarray:
        """Backpropagate through ``embed``, mapping word vector gradients to feature vector gradients."""
        d_whole_word, d_subword = np.hsplit(d_word_vecs, 2)
        d_vectors = np.repeat(
            d_subword * self._spelling_share()[:, None],
            np.diff(self.feature_offsets),
            axis=0,
        )
        d_vectors[self.feature_offsets[:-1]] = d_whole_word
        return d_vectors

    def _spelling_share(self) -> np.ndarray:
        return 3 / (np.diff(self.feature_offsets) - 1).astype(np.float32)


class ToxicityModel(NamedTuple):
    """An embedding table indexed by feature hash bucket, and the recurrent network's weights."""

    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        encoded = EncodedTexts.of(texts)
        word_vecs, (windows, offsets) = (
            encoded.embed(self.embeddings.take(encoded.features, axis=0)),
            encoded.windows(),
        )
        pooled, _ = _pool_logits(
            self.weights, _compute_logits(self.weights, word_vecs, windows), offsets
        )
        return np.where(np.diff(encoded.word_offsets) > 0, sigmoid(pooled), 0.0)


def fit(
    texts: pa.Array, labels: np.ndarray, steps: int = TRAINING_STEPS
) -> ToxicityModel:
    """Train on whole texts with one label each. If either class is missing, everything is classified as non-toxic.

    The first embedding dimension is computed from counts rather than learned: it is the feature's log odds between
    toxic and clean texts. Each step samples a mini-batch from one fold and uses out-of-fold log odds, so the network
    learns how well they generalise to unseen text. All other parameters are learned by backpropagation through time.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(rng, 2 * EMBEDDING_SIZE, HIDDEN_UNITS) | {
        "discount": np.zeros(1, np.float32)
    }
    model = ToxicityModel(
        np.zeros((1 << FEATURE_BITS, EMBEDDING_SIZE), np.float32), weights
    )
    if labels.all() or not labels.any():
        weights["discount"][:] = 1
        return model
    # Initialise one hidden unit per direction to attend to the log-odds dimension.
    (
        weights["input"][:, -HIDDEN_UNITS, ::EMBEDDING_SIZE],
        weights["bias"][:, -HIDDEN_UNITS],
    ) = (0.25, -1)
    weights["attention"][::HIDDEN_UNITS] = weights["output"][::HIDDEN_UNITS] = 3

    folds = [
        [np.flatnonzero(labels == label)[fold::FOLDS] for label in (0, 1)]
        for fold in range(FOLDS)
    ]
    counts = np.array(
        [
            [_compute_document_frequencies(texts.take(indices)) for indices in fold]
            for fold in folds
        ]
    )
    oof_log_odds = [
        _log_odds(*(counts.sum(axis=0) - fold_counts)) for fold_counts in counts
    ]
    optimiser = Adam(weights)
    for step in range(steps):
        fold, lr_decay = step % FOLDS, 1 - step / steps
        samples = (
            rng.permutation(indices)[:size]
            for indices, size in zip(folds[fold], TEXTS_PER_STEP, strict=True)
        )
        if len(indices := np.concatenate(list(samples))):
            encoded = EncodedTexts.of(texts.take(indices))
            vectors = model.embeddings.take(encoded.features, axis=0)
            vectors[:, 0] = oof_log_odds[fold][encoded.features]
            gradients, d_vectors = _compute_gradients(
                weights, encoded, vectors, labels[indices]
            )
            optimiser.step(gradients, LEARNING_RATE * lr_decay)
            weights["discount"].clip(0, 1, out=weights["discount"])
            for dim in range(1, EMBEDDING_SIZE):
                update = EMBEDDING_LEARNING_RATE * lr_decay * d_vectors[:, dim]
                np.subtract.at(model.embeddings[:, dim], encoded.features, update)
    model.embeddings[:, 0] = _log_odds(*counts.sum(axis=0))
    return model


def _pool_logits(
    weights: Weights, logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's pooled logit and each window's softmax weight.

    Log-sum-exp pooling approximates the maximum, so one clearly toxic window is enough while many benign windows
    contribute little. A learned length penalty offsets the higher risk of false positives in long texts.
    """
    counts = np.diff(offsets)
    scaled = SHARPNESS * logits.astype(np.float64)
    logsumexp = np.logaddexp.reduceat(scaled, offsets[:-1])
    return logsumexp / SHARPNESS - weights["discount"] * np.log(counts), np.exp(
        scaled - np.repeat(logsumexp, counts)
    )


def _compute_gradients(
    weights: Weights, encoded: EncodedTexts, vectors: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute mean log loss gradients, backpropagating only through the windows with the largest logit gradients."""
    word_vecs, (windows, offsets) = encoded.embed(vectors), encoded.windows()
    pooled, pool_weights = _pool_logits(
        weights, _compute_logits(weights, word_vecs, windows), offsets
    )
    errors = (sigmoid(pooled) - labels) / len(labels)
    counts = np.diff(offsets)
    d_logits = (np.repeat(errors, counts) * pool_weights).astype(word_vecs.dtype)
    top_k = np.argsort(-np.abs(d_logits), kind="stable")[:_WINDOWS_PER_BLOCK]
    windows = windows[:, top_k]
    gradients, d_inputs = run(
        weights, _gather_window_inputs(word_vecs, windows), windows >= 0
    )[1](d_logits[top_k])
    d_word_vecs = sum_by_index(
        windows[windows >= 0],
        d_inputs.transpose(1, 0, 2)[:, windows >= 0],
        len(word_vecs) - 1,
    )
    return gradients | {"discount": -errors @ np.log(counts)}, encoded.spread(
        d_word_vecs.T
    )


def _compute_document_frequencies(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(1 << FEATURE_BITS, np.float32)
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        encoded = EncodedTexts.of(batch["text"])
        features_per_word = np.diff(encoded.feature_offsets)
        for word_ids in np.split(encoded.words, encoded.word_offsets[1:-1]):
            counts[
                encoded.features[
                    concat_ranges(
                        encoded.feature_offsets[word_ids], features_per_word[word_ids]
                    )
                ]
            ] += 1
    return counts


def _log_odds(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Compute log odds relative to the average feature, smoothed towards 0 for rare features."""
    prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    return np.log1p(toxic_counts / (PRIOR_TEXTS * prior)) - np.log1p(
        clean_counts / (PRIOR_TEXTS * (1 - prior))
    )


def _compute_logits(
    weights: Weights, word_vecs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    blocks = np.array_split(windows, -(-windows.shape[1] // _WINDOWS_PER_BLOCK), axis=1)
    return np.concatenate(
        [
            run(weights, _gather_window_inputs(word_vecs, block), block >= 0)[0]
            for block in blocks
        ]
    )


def _gather_window_inputs(word_vecs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return word_vecs.take(windows, axis=0).transpose(0, 2, 1)
