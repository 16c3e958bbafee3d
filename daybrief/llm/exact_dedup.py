"""Exact deduplication by progressive refinement: compare text lengths, then prefix hashes, then full-text hashes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.columns import ascii_lower, text_hash, sanitize_text
from daybrief.llm.screening import apply_dedup_decisions, with_bloom_filter_flag
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

PREFIX_CHARS = 256


def normalized_text() -> Column:
    """Normalize text for comparison by lowercasing ASCII letters and treating null as empty."""
    return ascii_lower(sanitize_text())


def group_exact_duplicates(
    documents: DataFrame,
    extra_columns: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_columns`` for each row.

    Rows with the same ``normalized_text`` form a group, in which the largest ID is kept. The first scan records each
    text's length and prefix hash. Rows with a unique length are ruled out, then those with a unique prefix, so the
    second scan only normalizes and hashes the full text of the remaining candidates. No text is shuffled, and groups
    are partially aggregated before the shuffle, so heavy skew toward a single text is safe.

    Null and empty texts form one group. Null IDs rank below all others. Rows with a duplicate ID are counted separately
    and are all marked ``kept`` if that ID is kept. Empty input returns no rows. Other columns are ignored.
    """
    extra_columns = extra_columns or {}
    keyed_df = documents.select(
        "doc_id",
        sanitize_text().alias("text"),
        F.octet_length(sanitize_text()).alias("length"),
        F.xxhash64(ascii_lower(F.substring(sanitize_text(), 1, prefix_chars))).alias(
            "beginning"
        ),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    prefix_keys_df = materialize(keyed_df.select("length", "beginning"))
    same_length_df = with_bloom_filter_flag(
        prefix_keys_df, _find_duplicate_keys(prefix_keys_df, "length")
    ).filter("passes")
    flagged_df = with_bloom_filter_flag(
        keyed_df, _find_duplicate_keys(same_length_df, "length", "beginning")
    )
    content_hash = F.when(
        F.col("passes"), F.unhex(F.sha2(ascii_lower(F.col("text")), 256))
    )
    hashed_df = materialize(
        flagged_df.select("doc_id", content_hash.alias("content"), *extra_columns)
    )

    candidates_df = hashed_df.filter("content IS NOT NULL")
    groups_df = candidates_df.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = hashed_df.filter("content IS NULL").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    decisions_df = lookup_join(candidates_df, groups_df, "content").unionByName(
        unique_df
    )
    return decisions_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        *extra_columns,
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per ``group_exact_duplicates`` group, with all columns, even if IDs are tied or null."""
    groups_df = group_exact_duplicates(documents, {"text_hash": text_hash()})
    return apply_dedup_decisions(documents, groups_df.filter("group_size > 1"))


def _find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).count().filter("count > 1").drop("count")
