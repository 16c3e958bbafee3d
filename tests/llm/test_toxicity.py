"""Tests for the toxicity classifier using held-out labels and injected, synthetic toxic words."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybrief.llm import jobs, recurrent, toxicity
from daybrief.llm.toxicity_model import EncodedTexts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    query_sample_corpus,
    table,
)
from tests.support import collect_sorted_rows, sample_data

VOCABULARY = random_words(0, 500)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def text(seed: int, toxic: bool, length: int = 80) -> str:
    """Generate random text. Toxic texts get seed-specific words that share only a stem across texts."""
    rng = Random(seed)
    words = rng.choices(VOCABULARY, k=length)
    for suffix in random_words(seed + 1, 2 * toxic):
        words.insert(rng.randrange(length), f"grubl{suffix[:3]}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text(doc_id, doc_id % 5 == 0)) for doc_id in range(400)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return toxicity.train(
        documents(spark, [*rows, rows[0], (2, None), (None, "no id")]),
        labels(spark, label_rows),
    )


def test_character_features_generalize_to_unseen_word_forms(spark, model):
    rows = [(doc_id, text(doc_id, doc_id % 2 == 0)) for doc_id in range(1000, 1200)]
    assert (
        collect_sorted_rows(
            toxicity.drop_toxic(documents(spark, rows), model), "doc_id", "text"
        )
        == rows[1::2]
    )


def test_detects_toxic_passage_anywhere_in_long_text(model):
    clean = text(1, False, 10_000)
    passage = text(2000, True, 5)
    texts = [
        f"{clean} {clean}",
        f"{passage} {clean}",
        f"{clean} {passage} {clean}",
        f"{clean} {passage}",
    ]
    assert list(model.score(pa.array(texts)) >= 0.5) == [False, True, True, True]


def test_batch_scores_match_single_text_scores_on_edge_cases(spark, model):
    docs_df = documents(spark, edge_case_rows())
    expected = Counter(
        (doc_id, round(model.score(pa.array([doc_text or ""]))[0], 4))
        for doc_id, doc_text in edge_case_rows()
    )
    assert (
        Counter(
            (doc_id, round(score, 4))
            for doc_id, score in toxicity.score_toxicity(docs_df, model).collect()
        )
        == expected
    )
    assert list(model.score(pa.array(["", "!?"]))) == [0, 0]
    assert toxicity.drop_toxic(docs_df, model).dtypes == docs_df.dtypes
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 1)], [(1, 0)]])
def test_drops_nothing_when_training_data_lacks_a_class(spark, known):
    docs_df = documents(spark, [(1, text(1, True, 50_000))])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.train(docs_df, labels(spark, known))
        ).count()
        == 1
    )


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows, _ = EncodedTexts.of(
        pa.array([" ".join(map(str, range(length)))])
    ).windows()
    assert set(windows.ravel()) - {-1} == set(range(length))
    assert (windows[-8:, :-1] == windows[:8, 1:]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(rng, 3, 2).items()
    }
    params["inputs"], mask, d_outputs = (
        rng.normal(size=(5, 3, 4)),
        np.tri(5, 4)[::-1] > 0,
        rng.normal(size=4),
    )
    gradients, d_inputs = recurrent.run(params, params["inputs"], mask)[1](d_outputs)
    for name, gradient in (gradients | {"inputs": d_inputs}).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            {**params, name: params[name] + sign * perturbation} for sign in (1, -1)
        )
        output_delta = (
            recurrent.run(plus, plus["inputs"], mask)[0]
            - recurrent.run(minus, minus["inputs"], mask)[0]
        )
        assert output_delta @ d_outputs == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-5
        )


def test_held_out_accuracy_on_sample_corpus(spark):
    true_labels = dict(query_sample_corpus("SELECT doc_id, toxic FROM labels", "sf0.1"))
    scored = jobs.toxic_documents(spark, sample_data("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    sample_dir = sample_data("sf0.001")
    jobs.read_table(spark, sample_dir, "documents").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    runs = (
        jobs.toxic_documents(spark, str(data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    before, after = (
        dict(collect_sorted_rows(scores_df, "doc_id", "score")) for scores_df in runs
    )
    assert after == pytest.approx(before, abs=1e-5)
