"""Test benchmark contamination detection against a brute-force comparison of all alignments."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from daybrief.llm import jobs
from daybrief.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    query_sample_corpus,
    table,
    count_rows,
    random_text,
)
from tests.support import collect_sorted_rows, sample_data


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def overlaps(text: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= i + shift < len(text) and text[i + shift] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[i : i + 13]) >= min(len(item), 11) for i in range(len(item))
        ):
            return True
    return False


def test_detects_overlap_with_up_to_two_substitutions_but_not_three(spark):
    item = random_words(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    result_df = detect_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (doc_id, len(positions) < 3) for doc_id, positions in enumerate(substitutions)
    ]


def test_random_excerpt_overlaps_match_brute_force(any_size):
    rng = Random(2)
    items = [random_words(size, size) for size in (7, 8, 11, 12, 14, 30, 60)]
    texts = []
    for doc_id in range(400):
        words = random_words(1000 + doc_id, rng.choice([0, 1, 20]))
        for item in rng.sample(items, 2):
            excerpt = item[rng.choice([0, 0, 1, 5]) :][: rng.randint(9, 25)]
            words += ["other" if rng.random() < 0.1 else word for word in excerpt]
        texts.append(words)
    input_df = documents(
        any_size, enumerate(", ".join(words).title() for words in texts)
    )
    result_df = detect_contamination(
        input_df, benchmark(any_size, enumerate(map(" ".join, items)))
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(text, item)]
        for text in texts
    ]
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == list(
        enumerate(expected)
    )
    assert 100 < sum(map(bool, expected)) < 300


def test_keeps_edge_case_rows_unless_contaminated(any_size):
    suffix = " ".join(random_words(99, 200_000)[-20:])
    leaked_text = random_text(3, 20)
    benchmark_df = benchmark(
        any_size,
        [(1, suffix), (1, suffix), (None, leaked_text), (2, None), (3, ""), (4, "one")],
    )
    input_df = documents(
        any_size,
        [*edge_case_rows(), (None, leaked_text), (51, leaked_text), (51, leaked_text)],
    )
    assert count_rows(
        detect_contamination(input_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "item_ids",
        "first_word",
    ) == {
        (-(2**63), (1,), 199_980): 1,
        (None, (), 0): 1,
        (51, (), 0): 2,
    }
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.dtypes == input_df.dtypes
    assert count_rows(clean_df, "doc_id", "text") == Counter(
        row for row in edge_case_rows() if row[0] != -(2**63)
    )


def test_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, random_text(1, 20))])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, random_text(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapConfig(masks=("1111111",))


def test_sample_corpus_overlaps_match_substring_search(spark):
    def load_normalized_texts(table_name):
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower()))
            for row_id, text, *_ in query_sample_corpus(f"FROM {table_name}")
        }

    items = load_normalized_texts("benchmark")
    expected = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in load_normalized_texts("documents").items()
    }
    assert (
        dict(
            collect_sorted_rows(
                jobs.benchmark_overlaps(spark, sample_data("sf0.01")),
                "doc_id",
                "item_ids",
            )
        )
        == expected
    )
    assert any(expected.values())
