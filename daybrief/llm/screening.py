"""Pre-filters joins with a fixed-size Bloom filter during the scan, so rows that cannot match skip the shuffle.

The filter has false positives but no false negatives, so results never depend on its size. When there are far more
keys than bits, every row passes and the cost is that of a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.columns import text_hash
from daybrief.storage.workspace import materialize

# The broadcast holds at most one 16-byte row per 64 bits, or 16 MB. The session setting overrides this default.
BLOOM_FILTER_BITS = 1 << 26
BLOOM_FILTER_BITS_SETTING = "spark.daybrief.screenBits"

_ROW_KEY_COLUMNS = ("doc_id", "text_hash")


def with_bloom_filter_flag(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``passes`` column that is true for rows matching ``keys`` on all its columns, and for false positives."""
    n_bits = int(
        df.sparkSession.conf.get(BLOOM_FILTER_BITS_SETTING, str(BLOOM_FILTER_BITS))
    )
    word_index, mask = word_index_and_mask(
        F.pmod(F.xxhash64(*keys.columns), F.lit(n_bits))
    )
    bitmap = keys.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(mask).alias("screen_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("screen_word"), "left")
    return joined.select(
        *df.columns,
        (F.coalesce("screen_bits", F.lit(0)).bitwiseAND(mask) != 0).alias("passes"),
    )


def word_index_and_mask(bit_index: Column) -> tuple[Column, Column]:
    """Return the index of the 64-bit bitmap word containing ``bit_index``, and the bit's mask within that word."""
    return F.shiftright(bit_index, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows that match ``exclusions`` on ``doc_id`` and ``text_hash`` (null-safe), preserving all columns."""
    keys = materialize(exclusions.select(*_ROW_KEY_COLUMNS).distinct())
    flagged = with_bloom_filter_flag(_wrap_with_row_key(documents), keys)
    false_positives = flagged.filter("passes").join(
        _select_row_key(keys), "identity", "left_anti"
    )
    return (
        flagged.filter("NOT passes")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop rows that ``decisions`` marks as not ``kept``, and deduplicate rows marked as kept more than once."""
    decision_counts = decisions.groupBy(*_ROW_KEY_COLUMNS, "kept").agg(
        F.count("*").alias("times")
    )
    affected = materialize(decision_counts.filter("NOT kept OR times > 1"))
    unaffected = exclude_documents(documents, affected)
    dup_keys = affected.filter("kept").select(*_ROW_KEY_COLUMNS)
    if dup_keys.isEmpty():
        return unaffected
    deduped = (
        with_bloom_filter_flag(_wrap_with_row_key(documents), dup_keys)
        .filter("passes")
        .dropDuplicates(["identity"])
    )
    return unaffected.union(
        deduped.join(_select_row_key(dup_keys), "identity", "left_semi").select("row.*")
    )


def _wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add the join key, nesting the input columns in a struct to avoid name collisions."""
    wrapped = documents.select(
        F.struct("*").alias("row"), "doc_id", text_hash().alias("text_hash")
    )
    return wrapped.withColumn("identity", F.struct(*_ROW_KEY_COLUMNS))


def _select_row_key(keys: DataFrame) -> DataFrame:
    return keys.select(F.struct(*_ROW_KEY_COLUMNS).alias("identity"))
