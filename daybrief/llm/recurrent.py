"""A bidirectional GRU with attention pooling that outputs one logit per input window.

Arrays have shape ``[step, feature, window]``, so every operation is vectorised across windows. The forward and
backward directions are stacked on an extra axis after the step axis.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from daybrief.llm.learning import Weights, normal, sigmoid


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Randomly initialise the weights. GRU parameters are stacked in the order update, reset, candidate."""
    return {
        "input": normal(rng, input_size**-0.5, 2, 3 * hidden_size, input_size),
        "state": normal(rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": normal(rng, 0.1, 2 * hidden_size),
        "output": normal(rng, 0.1, 2 * hidden_size),
        "intercept": np.full(1, -3, np.float32),
    }


def run(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass and return the window logits and a backward function.

    The backward function maps logit gradients to weight and input gradients. ``mask`` has shape ``[step, window]``
    and is false for padding, which is excluded from attention.
    """
    n_steps, _, n_windows = inputs.shape
    units = weights["state"].shape[-1]
    bi_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
    gates = []
    for step in range(n_steps):
        input_proj = weights["input"] @ bi_inputs[step] + weights["bias"]
        state_proj = weights["state"] @ states[step]
        update, reset = np.split(
            sigmoid(input_proj[:, :-units] + state_proj[:, :-units]), 2, axis=1
        )
        candidate = np.tanh(input_proj[:, -units:] + reset * state_proj[:, -units:])
        states[step + 1] = candidate + update * (states[step] - candidate)
        gates.append((update, reset, candidate, state_proj[:, -units:]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["output"] @ outputs
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled) * mask
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)
        d_input_proj, d_state_proj = np.empty(
            (2, n_steps, 2, 3 * units, n_windows), inputs.dtype
        )
        d_carry = 0
        for step in reversed(range(n_steps)):
            update, reset, candidate, candidate_state_proj = gates[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_state_proj[step]
            )
            d_carry = d_state * update + weights["state"].mT @ d_state_proj[step]
        gradients = {
            "input": (d_input_proj @ bi_inputs.mT).sum(axis=0),
            "state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": (outputs @ d_scores[..., None]).sum(axis=(0, 2)),
            "output": (outputs @ d_values[..., None]).sum(axis=(0, 2)),
            "intercept": d_logits.sum(keepdims=True),
        }
        d_bi_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_bi_inputs[:, 0] + d_bi_inputs[::-1, 1]

    return pooled + weights["intercept"], backward
