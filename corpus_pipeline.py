"""Pipeline that turns raw documents into token IDs for training.

Each stage consumes the output of the previous one. All stages except the last only filter rows and preserve every
input column, whatever its name. Every stage returns an empty DataFrame for empty input and processes texts without
truncation. Stages that run Python set the session's Arrow batch size unless it is already configured.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.cli import main
from daybrief.llm import byte_bpe, jobs
from daybrief.llm.batches import configure_arrow_batch_size
from daybrief.llm.decontamination import drop_contaminated
from daybrief.llm.exact_dedup import drop_exact_duplicates
from daybrief.llm.near_dedup import drop_near_duplicates
from daybrief.llm.pieces import resolve_vocabulary_path
from daybrief.llm.toxicity import drop_toxic
from daybrief.storage.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest ID. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Texts are linked at 80% similarity of their five-word shingles. Texts with no words are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Keep null and empty texts."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded tokens for each row.

    Null text is treated as empty.
    """
    configure_arrow_batch_size(spark)
    encoded_df = byte_bpe.encode(
        docs,
        byte_bpe.ByteBpe.from_file(resolve_vocabulary_path(jobs.BYTE_RANKS_FILE)),
        decoded=True,
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
