"""Named jobs that run the corpus operators over the full tables in a data directory."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm import byte_bpe, pseudo_likelihood, token_store, toxicity, url_filter
from daybrief.llm.batches import from_list_array
from daybrief.llm.decontamination import detect_contamination
from daybrief.llm.exact_dedup import normalized_text, group_exact_duplicates
from daybrief.llm.near_dedup import group_near_duplicates
from daybrief.llm.pieces import resolve_vocabulary_path
from daybrief.llm.secret_scan import GENERIC_RULES, find_secrets
from daybrief.llm.site_templates import extract_main_texts
from daybrief.llm.toxicity_model import ToxicityModel
from daybrief.llm.url_filter import UrlRule
from daybrief.storage.workspace import output_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(
        read_table(spark, data_dir, "documents"), train_labels, max_examples
    )


def fluency_scores(spark: SparkSession, data_dir: str, epochs: int = 1) -> DataFrame:
    """Score each document with a language model trained on the full corpus, to rank or filter garbled text."""
    documents = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.compute_pseudo_likelihoods(
        documents, pseudo_likelihood.train(documents, epochs)
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token ids for training, then read it back and return each document's offset and checksum."""

    def with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_list_array(batch["token_ids"])
            checksums = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    path = output_folder(spark, output, "stored_tokens")
    tokenizer = resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokens_df = token_store.read_tokens(spark, path)
    return tokens_df.mapInArrow(
        with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def near_copies(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), percent
    ).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str, labelled_urls: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The model is trained on the Parquet table (``url``, ``blocked``) at the path ``labelled_urls``.
    """
    model = url_filter.train(spark.read.parquet(labelled_urls))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep, and a digest for comparing corpora."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"),
        {"text_sha256": F.sha2(normalized_text(), 256)},
    )


def toxic_documents(
    spark: SparkSession, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Return each document's toxicity score and prediction. Use ``held_out`` rows to evaluate on unseen labels."""
    model = train_toxicity_model(spark, data_dir, max_examples)
    scores = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with site boilerplate removed."""
    return extract_main_texts(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, which must be excluded from training data."""
    contamination = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.drop("text_hash")


def byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    vocabulary = byte_bpe.ByteBpe.from_file(
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest for the three generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
