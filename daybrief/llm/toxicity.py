"""Scores and filters documents for toxicity using a recurrent network trained on a labelled sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.llm.batches import slice_batches
from daybrief.llm.columns import sanitize_text
from daybrief.llm.toxicity_model import ToxicityModel, fit

MAX_EXAMPLES = 8000
MAX_EXAMPLE_BYTES = 64 << 20
THRESHOLD = 0.5


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train the model on a sample of the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Sampling is hash-based and deterministic: up to half of ``max_examples`` ids are selected per class, then as many
    of their distinct, untruncated texts as fit in ``max_bytes``. Null ids and labels are dropped, and conflicting
    labels resolve to toxic. If either class is missing, the model classifies everything as non-toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for label in (False, True)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduped = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .filter(F.octet_length("text") <= max_bytes)
    )
    running_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(F.xxhash64("text"))
    )
    sample = (
        deduped.withColumn("so_far", running_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .limit(max_examples)
        .toArrow()
    )
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def toxicity(model: ToxicityModel) -> Column:
    """Return the toxicity score of the ``text`` column, from 0 to 1, pooled over its overlapping windows."""

    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return F.arrow_udf(score, "double")(sanitize_text())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in a single scan. Scores depend only on the text.

    Null texts and texts with no words score 0, and long texts are not truncated. Null and duplicate ids are preserved.
    Empty input returns no rows; other columns are ignored.
    """
    return documents.select("doc_id", toxicity(model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Null texts and texts with no words are kept."""
    return documents.filter(toxicity(model) < threshold)
