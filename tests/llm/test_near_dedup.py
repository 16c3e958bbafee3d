"""Test near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from daybrief.llm import jobs, jobs_sql
from daybrief.llm.minmax_hash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from daybrief.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    query_sample_corpus,
    count_rows,
    random_text,
)
from tests.support import collect_sorted_rows, sample_data


def brute_force_dedup(rows: list[tuple], threshold_percent: int) -> Counter:
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def generate_near_duplicates(num_variants: int) -> list[str]:
    """Return a text and variants that each differ from their parent by up to three words, so only some pairs match."""
    rng, texts = Random(1), [random_words(1, 120)]
    for i in range(num_variants):
        words = list(rng.choice(texts[:20]))
        for position in rng.sample(range(120), rng.randint(0, 3)):
            words[position] = f"new{i}"
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_reference_sql(spark):
    assert collect_sorted_rows(
        jobs.near_copies(spark, sample_data("sf0.01"))
    ) == sorted(query_sample_corpus(jobs_sql.NEAR_DUPLICATES_SQL))


def test_group_spanning_many_blocks_matches_brute_force(any_size):
    rows = [
        *edge_case_rows(),
        *enumerate(generate_near_duplicates(200), 100),
        (None, random_text(1, 120)),
        (7, random_text(99, 190_000)),
    ]
    groups_df = group_near_duplicates(documents(any_size, rows), 85, block_nodes=15)
    assert count_rows(groups_df.drop("text_hash")) == brute_force_dedup(rows, 85)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    boundary_texts = [
        random_text(1, 104),
        random_text(1, 84).upper(),
        random_text(2, 104),
        random_text(2, 83),
    ]
    chained_texts = [
        " ".join(random_words(3, 500)[start : start + 100])
        for start in range(400, -1, -10)
    ]
    groups_df = group_near_duplicates(
        documents(spark, enumerate(boundary_texts + chained_texts))
    )
    assert [
        component_id
        for _, component_id in collect_sorted_rows(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3] + [4] * len(chained_texts)


def test_keeps_one_row_per_group_and_all_rows_without_words(spark):
    expected = [
        (1, random_text(1, 99)),
        (3, "Short"),
        (5, ""),
        (5, ""),
        (6, None),
        (None, "no id"),
    ]
    input_df = documents(
        spark,
        [
            *expected,
            (2, random_text(1, 100)),
            (3, "Short"),
            (4, " short\n"),
            (None, "no id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes and count_rows(
        deduplicated_df, "doc_id", "text"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    texts = [
        " ".join(random_words(seed, 200)[part])
        for seed in range(300)
        for part in (slice(180), slice(20, None))
    ]
    shingles, offsets = compute_shingle_sets(pa.array(texts), 1)
    signatures = compute_signatures(shingles, offsets[:-1], 60)
    bands = compute_band_keys(shingles, offsets[:-1], 40)
    assert np.mean(signatures[::2] == signatures[1::2], axis=(0, 1)) == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    band_collisions = np.sum(bands[::2] == bands[1::2], axis=1)
    assert band_collisions.mean() == pytest.approx(40 * 0.8**6, rel=0.05)
    assert band_collisions.var() <= 1.2 * 40 * 0.8**6 * (1 - 0.8**6)
