"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from daybrief.llm import byte_bpe, jobs
from daybrief.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from daybrief.llm.pieces import CachedPieceEncoder, resolve_vocabulary_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    query_sample_corpus,
    count_rows,
    random_text,
)
from tests.support import collect_sorted_rows, sample_data

# Libraries built on different Unicode versions disagree on characters that only some of those versions assign.
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


def both(vocabulary_file: str) -> tuple[ByteBpe, tiktoken.Encoding]:
    lines = map(
        bytes.split, resolve_vocabulary_path(vocabulary_file).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        vocabulary_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe.from_file(resolve_vocabulary_path(vocabulary_file)), reference


@pytest.fixture(
    scope="module", params=[jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return both(request.param)


@settings(deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(ASSIGNED_CHARACTERS) | st.text("aest '1\n\x1c\x85=", max_size=200),
        min_size=1,
    )
)
@example(
    texts=[
        "a" * 1024,
        "a" * 1025,
        " " * 3001 + "x",
        "=" * 5000,
        random_text(1, 3000).replace(" ", ""),
        "東" * 900,
    ]
)
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    tokenizer, reference = encoders
    cached_encoder = CachedPieceEncoder(tokenizer.encode_pieces, limit=30)
    for _ in range(2):
        ids = cached_encoder.encode(tokenizer.split(texts))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_and_decodes_edge_case_rows(spark, encoders):
    tokenizer, reference = encoders
    encoded_df = byte_bpe.encode(documents(spark, edge_case_rows()), tokenizer)
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert count_rows(encoded_df) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text))) for doc_id, text in rows
    )
    assert count_rows(byte_bpe.decode(encoded_df, tokenizer)) == Counter(
        (doc_id, text.encode()) for doc_id, text in rows
    )
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    tokenizer, _ = both(jobs.BYTE_RANKS_FILE)
    assert collect_sorted_rows(
        byte_bpe.decode(
            spark.sql("SELECT 1 doc_id, NULL::array<int> token_ids"), tokenizer
        )
    ) == [(1, b"")]
    with pytest.raises(Exception, match="99999"):
        byte_bpe.decode(
            spark.sql("SELECT 1 doc_id, array(99999) token_ids"), tokenizer
        ).collect()


def test_sample_corpus_digests_match_tiktoken(spark):
    _, reference = both(jobs.BYTE_RANKS_FILE)
    expected = []
    for doc_id, text in query_sample_corpus(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(jobs.byte_tokens(spark, sample_data("sf0.01"))) == expected
    )
