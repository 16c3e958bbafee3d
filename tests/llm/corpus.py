"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_data

# Column names the operators use themselves, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    row identity passes text_hash screen_word screen_bits length content count kept keep_id node bucket fingerprint
    score toxic seeds shard origin n_tokens token_ids spans host path template features
""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "!?", "one", "<|endoftext|> it's"]
EDGE_CASE_TEXTS += ["İstanbul ΣΊΣΥΦΟΣ straße 東京 😀 e\u0301\u00a0x\x1cy\0z"]


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce almost no words in common."""
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(seed, num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows, duplicate IDs, a very long text and a very long word."""
    duplicate_id_rows = [
        (50, "twice the same"),
        (50, "twice the same"),
        (51, "one text"),
        (51, "and another"),
    ]
    null_id_rows = [(None, "no id"), (None, "no id"), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        *null_id_rows,
        (-(2**63), random_text(99, 200_000)),
        (2**63 - 1, "ab" * 20_000),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame, adding any missing ``CONFLICTING_COLUMNS`` as null columns."""
    schema = pa.schema(columns)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    null_columns = {
        name: F.lit(None).cast("string")
        for name in CONFLICTING_COLUMNS
        if name not in columns
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(null_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test ``table`` from ``(doc_id, text)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test ``table`` from ``(page_id, url, html)`` rows."""
    return table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    ).withColumn("text", F.lit(1))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally using only the given columns. Arrays become tuples."""
    rows = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def query_sample_corpus(query: str, scale: str = "sf0.01") -> list[tuple]:
    """Run a DuckDB query against the sample corpus and return its rows."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_data(scale)}/{name}.parquet'"
        )
    return connection.execute(query).fetchall()
