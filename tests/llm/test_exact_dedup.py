"""Test exact deduplication against the reference SQL and an in-memory grouping by full text."""

from collections import Counter, defaultdict

from daybrief.llm import jobs, jobs_sql
from daybrief.llm.exact_dedup import group_exact_duplicates, drop_exact_duplicates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    query_sample_corpus,
    count_rows,
    random_text,
)
from tests.support import collect_sorted_rows, sample_data

LONG_TEXT = random_text(1, 5000)
NEAR_DUPLICATE_TEXTS = [
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT.upper() + "A",
    "École",
    "école",
    "ÉCOLE",
    "\u212a",
    "k",
    "a b",
    "a  b",
]
ROWS = [
    *edge_case_rows(),
    *enumerate(NEAR_DUPLICATE_TEXTS, 100),
    (None, "école"),
    *((200 + i, "hot") for i in range(300)),
]


def group_by_text() -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


def max_doc_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_sample_corpus_matches_reference_sql(spark):
    assert collect_sorted_rows(
        jobs.exact_copies(spark, sample_data("sf0.01"))
    ) == sorted(query_sample_corpus(jobs_sql.EXACT_DUPLICATES_SQL))


def test_groups_rows_by_full_text(any_size):
    expected = Counter(
        (doc_id, max_doc_id(ids), len(ids), doc_id == max_doc_id(ids))
        for ids in group_by_text().values()
        for doc_id in ids
    )
    assert count_rows(group_exact_duplicates(documents(any_size, ROWS))) == expected


def test_keeps_one_row_per_text_and_preserves_schema(any_size):
    input_df = documents(any_size, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    actual = Counter(
        (row.doc_id, (row.text or "").encode().lower())
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        (max_doc_id(ids), text) for text, ids in group_by_text().items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
