"""A neural network that predicts each token from its left and right context using a hierarchical softmax.

Tokens are binned into classes of roughly equal total count, so frequent tokens get their own class. A token's
probability is P(group) * P(class | group) (Goodman, 2001), times the probability of each branch on its path through
the class's binary tree (Morin and Bengio, 2005). Every factor is conditioned on the context tokens, which are
represented by class embeddings and hashed token embeddings. The exception is the last class, which holds the
out-of-vocabulary (OOV) tokens: probabilities within it come from counts alone. The result is a normalized distribution
over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from daybrief.llm.batches import lengths_to_offsets
from daybrief.llm.learning import (
    RowGradients,
    Weights,
    normal,
    scale_rows,
    sigmoid,
    sum_rows,
)
from daybrief.llm.words import Words, tokenize_alphanumeric

CONTEXT_OFFSETS = (-2, -1, 1, 2)
HIDDEN_UNITS = 16
NUM_GROUPS = 32
NUM_CLASSES = NUM_GROUPS * NUM_GROUPS
OOV_CLASS = NUM_CLASSES - 1

# Each context position uses a different 16 bits of the token hash as its slot, so no two tokens collide in all of them.
SLOT_BITS = 64 // len(CONTEXT_OFFSETS)
NUM_SLOTS = 1 << SLOT_BITS

# Weight tables with one row per hash slot or per in-vocabulary token.
TOKEN_TABLES = ("slots", "forks")

# Class assigned to context positions beyond either end of a text.
_PADDING_CLASS = NUM_CLASSES

# Sized so that a block's logits fit in the CPU cache. A power of two would cause cache conflicts between rows.
_SCORING_BLOCK_SIZE = 4000


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and runs of punctuation."""
    return tokenize_alphanumeric(texts, punctuation=True)


class TreePaths(NamedTuple):
    """Root-to-leaf paths of a batch of tokens through their class trees, stored by level and delimited by ``offsets``.

    Each step holds the token's position in the batch (``rows``), the internal node (``forks``), whether the path takes
    the right branch (``second``) and the count-based ``log_odds`` of the right branch. A node's id is the first token
    id in its right subtree. Each level's ``rows`` are a prefix of the previous level's.
    """

    rows: np.ndarray
    forks: np.ndarray
    second: np.ndarray
    log_odds: np.ndarray
    offsets: list[int]


class Vocabulary:
    """Maps each token to its class and its position within that class.

    OOV tokens form the last class, which reserves a pseudocount of one for unseen tokens. ``unlisted_share`` is one
    occurrence's share of that class. Multiply it by the token's count when ``has_tail`` is true, meaning that some OOV
    tokens occur more than once.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        unlisted_tokens: int,
        unlisted_count: int,
    ):
        order = np.lexsort([hashes, -counts])
        self._index = pd.Index(hashes[order])
        counts = counts[order]
        classes = np.full(len(counts) + 1, OOV_CLASS, np.int16)
        cum_counts = lengths_to_offsets(counts)
        start = 0
        for class_id in range(NUM_CLASSES - 1):
            if start < len(counts):
                target_count = (cum_counts[-1] - cum_counts[start]) / (
                    NUM_CLASSES - 1 - class_id
                )
                end = min(
                    np.searchsorted(cum_counts, cum_counts[start] + target_count),
                    len(counts),
                )
                classes[start:end], start = class_id, end
        self.class_counts = np.bincount(
            classes, np.append(counts, unlisted_count + 1), NUM_CLASSES
        )
        self._classes = classes
        class_offsets = np.searchsorted(classes, np.arange(NUM_CLASSES + 1))
        self._depths = np.array(
            [max(size - 1, 0).bit_length() for size in np.diff(class_offsets).tolist()],
            np.int8,
        )
        self._roots, self._branches, self._log_odds = _build_class_trees(
            class_offsets, cum_counts
        )
        self.size = len(counts)
        self.unlisted_share = 1 / (unlisted_count + 1)
        self.has_tail = bool(unlisted_count > unlisted_tokens)

    def look_up(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class and id. Ids are ordered by descending count, with -1 for OOV tokens."""
        token_ids = self._index.get_indexer(tokens.hashes.view(np.int64))
        return self._classes[token_ids], token_ids

    def paths(self, token_ids: np.ndarray, classes: np.ndarray) -> TreePaths:
        """Return each token's root-to-leaf path through its class's binary tree."""
        depths = self._depths.take(classes)
        deepest_first = np.argsort(-depths, kind="stable")
        level_sizes = np.bincount(depths)[:0:-1].cumsum()[::-1]
        token_ids = token_ids.take(deepest_first)
        current_nodes = self._roots.take(classes.take(deepest_first))
        offsets = lengths_to_offsets(level_sizes).tolist()
        rows, nodes, is_right = (
            np.empty(offsets[-1], dtype) for dtype in (np.int64, np.int64, bool)
        )
        for start, end in pairwise(offsets):
            level, count = slice(start, end), end - start
            rows[level], nodes[level] = deepest_first[:count], current_nodes[:count]
            np.greater_equal(
                token_ids[:count], current_nodes[:count], out=is_right[level]
            )
            current_nodes = self._branches.take(2 * nodes[level] + is_right[level])
        return TreePaths(rows, nodes, is_right, self._log_odds.take(nodes), offsets)


def _build_class_trees(
    class_offsets: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each class's root node, each node's children and the log odds of each node's right branch.

    ``class_offsets`` holds the first token id of each class, and ``cum_counts`` is the exclusive prefix sum of the token
    counts. Paths shorter than their tree's depth are padded with node 0, whose right branch has probability 1.
    """

    def split_node(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.where(high - low > 1, (low + high) >> 1, 0).astype(np.int32)

    low, high = class_offsets[:-1], class_offsets[1:]
    roots = split_node(low, high)
    children = np.zeros((len(cum_counts), 2), np.int32)
    odds = np.ones(len(cum_counts), np.float32)
    while (splittable := high - low > 1).any():
        low, high = low[splittable], high[splittable]
        mid = split_node(low, high)
        children[mid] = np.column_stack([split_node(low, mid), split_node(mid, high)])
        odds[mid] = (cum_counts[high] - cum_counts[mid]) / (
            cum_counts[mid] - cum_counts[low]
        )
        low, high = np.append(low, mid), np.append(mid, high)
    odds[0] = np.inf
    return roots, children, np.log(odds)


def build_examples(vocabulary: Vocabulary, tokens: Words) -> np.ndarray:
    """Build one column per token: context classes, context slots, token id and class. Context stays within a text."""
    classes, token_ids = vocabulary.look_up(tokens)
    batch = np.empty((2 * len(CONTEXT_OFFSETS) + 2, len(classes)), np.int32)
    for position, shift in enumerate(CONTEXT_OFFSETS):
        context_classes = batch[position]
        slots = batch[len(CONTEXT_OFFSETS) + position]
        context_classes[:] = np.roll(classes, -shift)
        slots[:] = np.roll(
            (tokens.hashes >> position * SLOT_BITS).astype(np.int32) & (NUM_SLOTS - 1),
            -shift,
        )
        pad_indices = tokens.offsets[:, None] + np.arange(*sorted([0, -shift]))
        pad_indices = pad_indices[(pad_indices >= 0) & (pad_indices < len(classes))]
        context_classes[pad_indices], slots[pad_indices] = _PADDING_CLASS, 0
    batch[-2], batch[-1] = token_ids, classes
    return batch


def split_round_robin(batch: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Split examples round-robin into the fewest batches of at most ``max_size``. Reorders ``batch`` in place."""
    num_batches = -(-batch.shape[1] // max_size)
    if not num_batches:
        return []
    for row in batch:
        np.concatenate(
            [row[start::num_batches].copy() for start in range(num_batches)], out=row
        )
    return np.array_split(batch, num_batches, axis=1)


def init_weights(vocabulary: Vocabulary) -> Weights:
    """Initialize the weights so that the network starts as the corpus's unigram model."""
    counts = vocabulary.class_counts.reshape(NUM_GROUPS, NUM_GROUPS) + 1e-9
    priors = np.vstack(
        [counts / counts.sum(axis=1, keepdims=True), counts.sum(axis=1) / counts.sum()]
    )
    return {
        "embedding": normal(
            np.random.default_rng(0),
            0.1,
            len(CONTEXT_OFFSETS),
            NUM_CLASSES + 1,
            HIDDEN_UNITS,
        ),
        "output": np.zeros((NUM_GROUPS + 1, NUM_GROUPS, HIDDEN_UNITS), np.float32),
        "bias": np.log(priors)[..., None].astype(np.float32),
        "slots": np.zeros((NUM_SLOTS, HIDDEN_UNITS), np.float32),
        "forks": np.zeros((vocabulary.size, HIDDEN_UNITS), np.float32),
    }


def compute_log_probabilities(
    weights: Weights, vocabulary: Vocabulary, batch: np.ndarray
) -> np.ndarray:
    """Return each target token's log probability given only its context. OOV tokens are treated as seen once."""
    # Sort by class so that each block touches only a few softmax layers and trees.
    order = np.argsort(batch[-1].astype(np.int16), kind="stable")
    sorted_batch = batch.take(order, axis=1)
    log_probs = np.empty(len(order), weights["output"].dtype)
    for start in range(0, len(order), _SCORING_BLOCK_SIZE):
        block = slice(start, start + _SCORING_BLOCK_SIZE)
        log_probs[order[block]] = _compute_block_log_probabilities(
            weights, vocabulary, sorted_batch[:, block].astype(np.int64)
        )
    log_probs[batch[-1] == OOV_CLASS] += np.log(vocabulary.unlisted_share)
    return log_probs


def _compute_block_log_probabilities(
    weights: Weights, vocabulary: Vocabulary, batch: np.ndarray
) -> np.ndarray:
    hidden, targets, logits = _forward(weights, batch)
    target_logits = logits.take(_target_indices(targets))
    log_probs = (target_logits - np.log(np.exp(logits, out=logits).sum(axis=1))).sum(
        axis=0
    )
    rows, nodes, is_right, log_odds, offsets = vocabulary.paths(*batch[-2:])
    if not len(rows):
        return log_probs
    context = hidden.take(rows[: offsets[1]], axis=0)
    log_odds = log_odds.astype(hidden.dtype)
    for start, end in pairwise(offsets):
        node_weights = weights["forks"].take(nodes[start:end], axis=0)
        log_odds[start:end] += np.einsum(
            "ij,ij->i", node_weights, context[: end - start]
        )
    log_odds *= 1 - 2 * is_right.view(np.int8)
    return log_probs - np.bincount(rows, np.logaddexp(0, log_odds), len(hidden))


def compute_gradients(
    weights: Weights, vocabulary: Vocabulary, batch: np.ndarray
) -> tuple[Weights, RowGradients]:
    """Return dense gradients of the mean negative log-likelihood, and per-row gradients of its sum for ``TOKEN_TABLES``."""
    # Single-byte keys sort in linear time.
    order = np.argsort((batch[-1] // NUM_GROUPS).astype(np.uint8), kind="stable")
    batch = batch.take(order, axis=1).astype(np.int64)
    hidden, targets, logits = _forward(weights, batch)
    for level_logits in logits:
        np.exp(level_logits, out=level_logits)
        level_logits *= 1 / level_logits.sum(axis=0)
    d_logits = logits
    d_logits.ravel()[_target_indices(targets)] -= 1
    d_output = np.zeros_like(weights["output"])
    d_bias = np.zeros_like(weights["bias"])
    d_levels = np.empty((2, *hidden.shape), hidden.dtype)
    for layer, level, rows in _iter_softmax_layers(targets):
        d_layer_logits = d_logits[level, :, rows]
        np.matmul(d_layer_logits, hidden[rows], out=d_output[layer])
        np.add.reduce(d_layer_logits, axis=1, out=d_bias[layer, :, 0])
        np.matmul(d_layer_logits.T, weights["output"][layer], out=d_levels[level, rows])
    d_hidden = np.add(*d_levels, out=d_levels[0])
    rows, nodes, is_right, log_odds, offsets = vocabulary.paths(*batch[-2:])
    node_weights = weights["forks"].take(nodes, axis=0)
    context = hidden.take(rows, axis=0)
    d_node_logits = (
        sigmoid(log_odds + np.einsum("ij,ij->i", node_weights, context)) - is_right
    )
    _accumulate_by_level(
        d_hidden, rows, scale_rows(node_weights, d_node_logits), offsets
    )
    d_hidden *= 1 - hidden * hidden
    context_classes, slots = batch[:-2].reshape(2, len(CONTEXT_OFFSETS), -1)
    dense_grads = {
        "embedding": sum_rows(context_classes, d_hidden, NUM_CLASSES + 1),
        "output": d_output,
        "bias": d_bias,
    }
    row_grads = {
        "slots": (slots, d_hidden),
        "forks": (nodes, scale_rows(context, d_node_logits)),
    }
    return {name: grad / len(order) for name, grad in dense_grads.items()}, row_grads


def _forward(weights: Weights, batch: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the hidden activations and both softmax levels' targets and logits. ``batch`` must be sorted by group."""
    *context_ids, _, classes = batch
    lookups = zip(
        [*weights["embedding"], *[weights["slots"]] * len(CONTEXT_OFFSETS)],
        context_ids,
        strict=True,
    )
    hidden = reduce(iadd, (table.take(rows, axis=0) for table, rows in lookups))
    np.tanh(hidden, out=hidden)
    groups = classes // NUM_GROUPS
    targets = np.array([groups, classes - NUM_GROUPS * groups])
    logits = np.empty((2, NUM_GROUPS, len(classes)), hidden.dtype)
    for layer, level, rows in _iter_softmax_layers(targets):
        np.matmul(weights["output"][layer], hidden[rows].T, out=logits[level, :, rows])
    logits[0] += weights["bias"][NUM_GROUPS]
    logits[1] += weights["bias"][:NUM_GROUPS, :, 0].T.repeat(
        np.bincount(targets[0], minlength=NUM_GROUPS), axis=1
    )
    for level_logits in logits:
        level_logits -= level_logits.max(axis=0)
    return hidden, targets, logits


def _accumulate_by_level(
    totals: np.ndarray, rows: np.ndarray, values: np.ndarray, offsets: list[int]
) -> None:
    """Add the value for each ``TreePaths`` step to its row of ``totals``, in place."""
    if len(rows):
        root_rows = rows[: offsets[1]]
        sums = totals.take(root_rows, axis=0)
        for start, end in pairwise(offsets):
            sums[: end - start] += values[start:end]
        totals[root_rows] = sums


def _target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the indices of both levels' targets in the flattened logits."""
    batch_size = targets.shape[1]
    return (targets + np.array([[0], [NUM_GROUPS]])) * batch_size + np.arange(
        batch_size
    )


def _iter_softmax_layers(targets: np.ndarray) -> Iterator[tuple[int, int, slice]]:
    """Yield (layer, level, example slice) per softmax. The last layer predicts the group, the others a class within one."""
    yield NUM_GROUPS, 0, slice(None)
    for group, (start, end) in enumerate(
        pairwise(np.searchsorted(targets[0], np.arange(NUM_GROUPS + 1)).tolist())
    ):
        if start < end:
            yield group, 1, slice(start, end)
