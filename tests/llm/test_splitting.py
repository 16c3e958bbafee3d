"""Test vectorized pre-tokenization against the reference regex."""

import sys
from itertools import product

import pyarrow as pa
import pytest
import regex

from daybrief.llm.splitting import SPLIT_PATTERN, make_splitter


def assert_split_matches_regex(texts: list[str]) -> None:
    sliced_array = pa.array(["not part of the slice", *texts]).slice(1)
    assert make_splitter()(sliced_array).to_pylist() == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


def test_splits_all_short_strings_of_representative_characters():
    assert_split_matches_regex(
        [
            "".join(chars)
            for length in range(6)
            for chars in product("'sleré1 \n!", repeat=length)
        ]
    )


def test_splits_contractions_in_either_case_after_each_character_class():
    parts = (
        ["", "a", "1", " ", "\t", "!", "'"],
        ["'"],
        "s t re ve m ll d S Re v".split(),
        ["", "x", "'s", " "],
    )
    assert_split_matches_regex(list(map("".join, product(*parts))))


def test_splits_every_code_point_adjacent_to_letter_and_digit():
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert_split_matches_regex(
        ["".join(f"a{character}1{character}!" for character in characters)]
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["", ""], ["\0"], ["a ", "b"], ["it'", "s"], ["we'l", "l"]]
)
def test_pieces_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(texts)


def test_custom_pattern_with_capture_groups_returns_full_matches():
    assert make_splitter(r"(\d){1,3}|\D+")(pa.array(["a 12345", ""])).to_pylist() == [
        ["a ", "123", "45"],
        [],
    ]
