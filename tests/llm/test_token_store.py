"""Tests for token store contents (against full-text tokenization) and Parquet file layout."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from daybrief.llm import jobs
from daybrief.llm.pieces import resolve_vocabulary_path
from daybrief.llm.token_store import ParquetLayout, read_span, read_tokens, write_tokens
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    query_sample_corpus,
    count_rows,
    random_text,
)
from tests.support import (
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    sample_data,
    session_with,
)

WORDS = jobs.WORD_TOKENIZER_FILE


def encode_texts(texts: list, tokenizer_file: str = WORDS) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(tokenizer_file)))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]


@pytest.fixture(scope="module")
def sharded(spark):
    return session_with(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_offsets_and_checksums_on_sample_corpus(sharded):
    doc_ids, texts = zip(
        *query_sample_corpus("SELECT doc_id, text FROM documents ORDER BY 1")
    )
    token_ids = encode_texts(texts)
    checksums = (
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in token_ids
    )
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_sorted_rows(
        jobs.stored_tokens(sharded, sample_data("sf0.01"))
    ) == list(expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORDS, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(
    sharded, tmp_path, name, by_word
):
    doc_ids, texts = zip(
        *edge_case_rows(), (9, "\u00a0 \u2003 a\u0085b \u0301c J\u030c")
    )
    write_tokens(
        documents(sharded, zip(doc_ids, texts)),
        str(tmp_path),
        resolve_vocabulary_path(name),
        1,
        by_word=by_word,
    )
    tokens_df = read_tokens(sharded, str(tmp_path))
    assert count_rows(tokens_df, "doc_id", "token_ids") == Counter(
        zip(doc_ids, encode_texts(texts, name))
    )
    offsets, token_counts, stored_doc_ids = zip(
        *collect_sorted_rows(tokens_df, "start", "n_tokens", "doc_id")
    )
    assert offsets == (0, *accumulate(token_counts[:-1]))
    assert list(stored_doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    doc_ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(list_data_files(tmp_path / "tokens"))
    ]
    assert sum(doc_ids_per_file, []) == list(stored_doc_ids)


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(sharded, tmp_path, encoding, written):
    texts = [random_text(seed % 20, 100) for seed in range(1600)]
    path = str(tmp_path)
    layout = ParquetLayout(encoding, row_group_bytes=40_000, page_rows=50)
    write_tokens(
        documents(sharded, enumerate(texts)),
        path,
        resolve_vocabulary_path(WORDS),
        1,
        layout,
        by_word=True,
    )

    footer = pq.read_metadata(min(list_data_files(tmp_path / "tokens")))
    key_column, *_, tokens_column = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert footer.num_row_groups > 1 and written in tokens_column.encodings
    assert key_column.has_column_index and tokens_column.has_offset_index

    tokens_df = read_tokens(sharded, path)
    token_ids = encode_texts(texts)
    assert "token_ids" not in get_physical_plan(tokens_df.drop("token_ids"))
    assert "EqualTo(doc_id,777)" in get_physical_plan(tokens_df.filter("doc_id = 777"))
    assert count_rows(tokens_df.filter("doc_id = 777"), "token_ids") == {
        (token_ids[777],): 1
    }
    all_tokens = [token for doc_tokens in token_ids for token in doc_tokens]
    for start, end in [(5, 6), (1000, 200_000), (len(all_tokens), len(all_tokens) + 9)]:
        span = collect_sorted_rows(
            read_span(sharded, path, start, end), "start", "token_ids"
        )
        assert [token for _, doc_tokens in span for token in doc_tokens] == all_tokens[
            start:end
        ]


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), resolve_vocabulary_path(WORDS), 1)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            documents(spark, []), str(tmp_path), resolve_vocabulary_path(WORDS), 1
        )
