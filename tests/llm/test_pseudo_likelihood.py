"""Test the language model's probabilities, gradients and held-out performance on a synthetic grammar."""

import pickle
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybrief.llm import learning, pseudo_likelihood, window_network
from daybrief.llm.pseudo_likelihood import compute_pseudo_likelihoods
from daybrief.llm.window_network import (
    NUM_CLASSES,
    Vocabulary,
    build_examples,
    compute_log_probabilities,
)
from daybrief.llm.words import Words
from tests.llm.corpus import documents, edge_case_rows, random_words, count_rows
from tests.support import collect_sorted_rows

WORDS = random_words(0, 50)
VOCABULARY = Vocabulary(
    np.arange(5000),
    2 + 100_000 // np.arange(1, 5001),
    unlisted_tokens=9,
    unlisted_count=9,
)


def sentence(seed: int, length: int = 400) -> list[str]:
    """Generate a sequence in which each word has two possible successors."""
    return [
        WORDS[i % 50] for i in seed + np.cumsum(Random(seed).choices([1, 7], k=length))
    ]


def random_weights() -> dict[str, np.ndarray]:
    initial_weights = window_network.init_weights(VOCABULARY)
    return {
        name: np.random.default_rng(1).normal(size=weight.shape)
        for name, weight in initial_weights.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    return pseudo_likelihood.train(
        documents(spark, ((seed, " ".join(sentence(seed))) for seed in range(4000)))
    )


def test_perplexity_is_low_for_held_out_text_and_high_for_shuffled_text(spark, model):
    words = sentence(9999)
    input_df = documents(
        spark,
        [(1, " ".join(words)), (2, " ".join(Random(1).sample(words, len(words))))],
    )
    (_, held_out_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        compute_pseudo_likelihoods(input_df, model), "doc_id", "perplexity"
    )
    # Baseline perplexity is 2 with context from one side only, and 50 with no context.
    assert held_out_perplexity < 2 and shuffled_perplexity > 50


def test_score_is_sum_of_masked_token_log_probabilities(spark, model):
    words, expected = [*sentence(1, 6), "unheard"], 0
    tokens = window_network.tokenize(pa.array(words))
    # Each word is the only member of its class, so its within-class probability is 1.
    classes = model.vocabulary.look_up(tokens)[0]
    hashes = [0, 0, *tokens.hashes.tolist(), 0, 0]
    padded = [NUM_CLASSES, NUM_CLASSES, *classes, NUM_CLASSES, NUM_CLASSES]
    embedding, output, bias, slots, _ = model.weights.values()
    for i, target_class in enumerate(classes):
        context = enumerate([i, i + 1, i + 3, i + 4])
        context_vectors = [
            embedding[offset, padded[j]] + slots[(hashes[j] >> 16 * offset) % 2**16]
            for offset, j in context
        ]
        hidden = np.tanh(sum(context_vectors))
        for layer, target in ((-1, target_class // 32), divmod(target_class, 32)):
            exp_logits = np.exp(output[layer] @ hidden + bias[layer, :, 0])
            expected += np.log(exp_logits[target] / exp_logits.sum())
    input_df = documents(
        spark, [(1, "before"), (2, " ".join(words)), (3, "after")]
    ).coalesce(1)
    scored_df = compute_pseudo_likelihoods(input_df, model)
    assert collect_sorted_rows(scored_df, "doc_id", "log_likelihood")[1] == (
        2,
        pytest.approx(expected, rel=1e-4),
    )


def test_swapping_words_within_a_class_lowers_score(spark):
    # Corrupt synthetic phrases by substituting equally frequent words.
    phrases = [[f"{letter}{i}" for letter in "abcd"] for i in range(1023)]
    trained_model = pseudo_likelihood.train(
        documents(spark, enumerate(map(" ".join, phrases * 400)))
    )
    words = np.ravel(phrases)
    classes = trained_model.vocabulary.look_up(
        window_network.tokenize(pa.array(words))
    )[0]
    class_members = np.argsort(classes).reshape(-1, 4)
    corrupted = words.copy()
    assert (classes[class_members] == classes[class_members[:, :1]]).all()
    corrupted[class_members] = words[np.roll(class_members, 1, axis=1)]
    input_df = documents(
        spark, enumerate(map(" ".join, [*phrases, *corrupted.reshape(-1, 4)]))
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            compute_pseudo_likelihoods(input_df, trained_model),
            "doc_id",
            "log_likelihood",
        )
    ]
    original_scores, corrupted_scores = np.reshape(scores, (2, -1))
    assert np.mean(original_scores > corrupted_scores + 0.1) > 0.95


def test_token_probabilities_sum_to_one():
    classes, entries = VOCABULARY.look_up(
        Words(b"", None, None, np.arange(5010, dtype=np.uint64), None)
    )
    batch = np.vstack([np.full((8, len(classes)), 17), entries, classes])
    assert np.exp(
        compute_log_probabilities(random_weights(), VOCABULARY, batch)
    ).sum() == pytest.approx(1)


def test_untrained_network_predicts_unigram_distribution():
    batch = build_examples(
        VOCABULARY,
        Words(b"", None, None, np.arange(5010, dtype=np.uint64), np.array([0, 5010])),
    )
    counts = np.append(2 + 100_000 // np.arange(1, 5001), np.ones(10))
    log_probs = compute_log_probabilities(
        window_network.init_weights(VOCABULARY), VOCABULARY, batch
    )
    assert np.exp(log_probs) == pytest.approx(counts / counts.sum(), rel=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights()
    hashes = rng.integers(5010, size=300, dtype=np.uint64)
    batch = build_examples(
        VOCABULARY, Words(b"", None, None, hashes, np.array([0, 1, 1, 300]))
    )
    dense_gradients, sparse_gradients = window_network.compute_gradients(
        weights, VOCABULARY, batch
    )
    for name, (rows, values) in sparse_gradients.items():
        np.add.at(
            dense_gradients.setdefault(name, np.zeros_like(weights[name])),
            rows,
            values / 300,
        )
    assert dense_gradients.keys() == weights.keys()
    for name, gradient in dense_gradients.items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            {**weights, name: weights[name] + sign * delta} for sign in (1, -1)
        )
        log_probs_plus, log_probs_minus = (
            compute_log_probabilities(params, VOCABULARY, batch)
            for params in perturbed_weights
        )
        assert (log_probs_minus - log_probs_plus).mean() == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-5
        )


def test_shared_context_gradient_gives_same_update_as_tiled_gradient():
    hashes = np.random.default_rng(3).integers(5010, size=5000, dtype=np.uint64)
    batch = build_examples(
        VOCABULARY, Words(b"", None, None, hashes, np.array([0, 5000]))
    )
    actual = random_weights()
    expected = random_weights()
    slots, gradient = window_network.compute_gradients(actual, VOCABULARY, batch)[1][
        "slots"
    ]
    assert (slots.shape, len(gradient)) == ((4, 5000), 5000)
    learning.RowAdagrad(actual).step({"slots": (slots, gradient)}, 0.1)
    learning.RowAdagrad(expected).step(
        {"slots": (slots.ravel(), np.tile(gradient, (4, 1)))}, 0.1
    )
    assert np.array_equal(actual["slots"], expected["slots"])


@pytest.mark.parametrize("width", [15, 16])
def test_scatter_add_matches_numpy_without_allocating_per_element_indices(width):
    rng = np.random.default_rng(4)
    rows = rng.integers(50, size=20_000)
    values = learning.normal(rng, 1, 20_000, width)
    expected = learning.normal(rng, 1, 50, width)
    actual = pickle.loads(pickle.dumps(expected))
    np.add.at(expected, rows, values)
    tracemalloc.start()
    learning.scatter_add_rows(actual, rows, values)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(actual, expected) and peak_bytes < values.nbytes / 10


@pytest.mark.parametrize(
    ("count", "batches"), [(0, 0), (1, 1), (8, 1), (9, 2), (100, 13)]
)
def test_round_robin_assigns_each_example_to_one_batch(count, batches):
    examples = np.arange(3 * count).reshape(3, count)
    actual = window_network.split_round_robin(examples.copy(), 8)
    assert [batch.tolist() for batch in actual] == [
        examples[:, start::batches].tolist() for start in range(batches)
    ]


def test_token_score_is_independent_of_batch_size():
    hashes = np.random.default_rng(5).integers(5010, size=9000, dtype=np.uint64)
    weights = random_weights()
    batch = build_examples(
        VOCABULARY, Words(b"", None, None, hashes, np.array([0, 9000]))
    )
    unbatched_scores = [
        compute_log_probabilities(weights, VOCABULARY, batch[:, [i]])[0]
        for i in range(0, 9000, 30)
    ]
    assert compute_log_probabilities(weights, VOCABULARY, batch)[::30] == pytest.approx(
        unbatched_scores, rel=1e-9
    )


def test_counts_cover_every_token_of_every_row(spark):
    texts = [" ".join(sentence(seed, 50_000)) + "?!" for seed in range(9)]
    counts_df = pseudo_likelihood.count_tokens(
        documents(spark, enumerate(texts)).select("text")
    )
    expected = Counter(re.findall(r"\w+|\?!", " ".join(texts)))
    assert [count for (count,) in collect_sorted_rows(counts_df, "count")] == sorted(
        expected.values()
    )


def test_out_of_vocabulary_tokens_are_scored_by_frequency(any_size):
    corpus_df = documents(
        any_size, enumerate(["the of"] * 50 + ["often"] * 12 + ["twice"] * 2 + ["once"])
    )
    unigram_model = pseudo_likelihood.train(corpus_df, epochs=0, vocabulary_size=2)
    counts = {"the": 50, "of": 50, "often": 12, "twice": 2, "once": 1, "unheard": 1}
    rows = [
        *enumerate(counts),
        *[(None, "often the twice often")] * 2,
        (9, "twice unheard"),
        (9, "of often"),
        (9, ""),
    ]
    expected = [
        (doc_id, sum(np.log(counts[word] / 116) for word in text.split()))
        for doc_id, text in rows
    ]
    scored_rows = (
        compute_pseudo_likelihoods(documents(any_size, rows), unigram_model)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert sorted((str(doc_id), score) for doc_id, score in scored_rows) == [
        (doc_id, pytest.approx(score, rel=1e-4))
        for doc_id, score in sorted((str(doc_id), score) for doc_id, score in expected)
    ]


def test_trains_on_and_scores_edge_case_rows(spark):
    input_df = documents(spark, edge_case_rows())
    scored_df = compute_pseudo_likelihoods(
        input_df, pseudo_likelihood.train(input_df, vocabulary_size=5)
    )
    assert count_rows(scored_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )
    for _, n_tokens, log_likelihood, perplexity in scored_df.collect():
        assert (
            1 <= perplexity < np.inf
            if n_tokens
            else (log_likelihood, perplexity) == (0, None)
        )
    assert max(collect_sorted_rows(scored_df, "n_tokens")) == (200_000,)


def test_trains_on_and_scores_empty_input(spark):
    assert compute_pseudo_likelihoods(
        documents(spark, []), pseudo_likelihood.train(documents(spark, []))
    ).isEmpty()
