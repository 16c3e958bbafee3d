"""Tests comparing word tokenization on byte buffers with a string-based reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybrief.llm.batches import slice_batches
from daybrief.llm.words import Words, tokenize_alphanumeric, tokenize_whitespace

LONG_WORDS = st.text("ab", min_size=40, max_size=60)
TEXTS = st.lists(
    st.text("aB1é東 \n\x0b,.\0\u00a0—", max_size=70) | LONG_WORDS, min_size=1
)


def to_word_lists(words: Words) -> list[list[bytes]]:
    tokens = [
        words.data[start : start + length]
        for start, length in zip(words.starts, words.lengths)
    ]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    array = pa.array(["skipped", *texts]).slice(1)
    assert to_word_lists(tokenize_whitespace(array)) == [
        text.encode().lower().split() for text in texts
    ]
    for punctuation, pattern in [(False, r"\w+"), (True, r"\w+|[^\w \n\x0b]+")]:
        expected = [
            [word.encode() for word in re.findall(pattern, text.lower())]
            for text in texts
        ]
        assert to_word_lists(tokenize_alphanumeric(array, punctuation)) == expected


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 200))
def test_slices_preserve_rows_and_exceed_target_size_by_at_most_one_row(
    texts, target_bytes
):
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], target_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[1:]).encode()) < target_bytes for batch in batches)
