"""Classify URLs as allowed or blocked using rules, falling back to logistic regression on hashed character n-grams.

Training and scoring use only DataFrame expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.columns import ascii_lower, url_host, url_path
from daybrief.storage.workspace import cached

NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 15
MAX_EXAMPLES = 20_000
TRAINING_STEPS = 20
PENALTY = 0.05


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class UrlModel(NamedTuple):
    """Logistic regression weights: one per n-gram hash bucket, followed by the intercept."""

    weights: list[float]

    def block_probability(self, features: Column) -> Column:
        """Return the predicted block probability given a URL's feature buckets."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        weight_sum = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (
            1 + F.exp(-weight_sum * _l2_norm_factor(features) - self.weights[-1])
        )


def train(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_buckets: int = NUM_BUCKETS,
    steps: int = TRAINING_STEPS,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` distinct rows of ``url`` and ``blocked`` (0 or 1), sampled by hash.

    Each step aggregates the gradient by bucket, scales it by a curvature bound and applies Nesterov momentum.
    Unlabelled rows are dropped. If no rows remain, every URL gets a probability of 0.5 and is allowed.
    """
    valid_df = (
        labelled_df.select("url", F.col("blocked").cast("double"))
        .filter("blocked IS NOT NULL")
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    features = _hash_ngram_features(F.col("host"), F.col("path"), num_buckets).alias(
        "features"
    )
    with cached(
        _select_url_parts(sample_df, "blocked").select("blocked", features)
    ) as examples:

        def sum_by_bucket(value: Column) -> dict[int, float]:
            values = examples.select(
                "features",
                value.alias("value"),
                _l2_norm_factor(F.col("features")).alias("unit"),
            )
            exploded_df = values.select(
                F.explode(F.array_append("features", num_buckets)).alias("bucket"),
                "value",
                "unit",
            )
            total = F.expr(f"sum(value * if(bucket = {num_buckets}, 1, unit))")
            return dict(exploded_df.groupBy("bucket").agg(total).collect())

        curvature = sum_by_bucket((F.sqrt(F.size("features")) + 1) / 4)
        weights = [0.0] * (num_buckets + 1)
        lookahead = [0.0] * (num_buckets + 1)
        for step in range(steps if curvature else 0):
            gradients = sum_by_bucket(
                UrlModel(lookahead).block_probability(F.col("features"))
                - F.col("blocked")
            )
            for bucket, grad in gradients.items():
                updated = round(
                    lookahead[bucket]
                    - (grad + PENALTY * lookahead[bucket])
                    / (curvature[bucket] + PENALTY),
                    6,
                )
                lookahead[bucket], weights[bucket] = (
                    round(updated + (updated - weights[bucket]) * step / (step + 3), 6),
                    updated,
                )
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` per row, in one scan.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, ``rule`` is null and the URL
    is blocked when its probability exceeds 0.5. A null URL, or one without ``://``, has an empty host and path and is
    scored by the intercept alone. Long URLs are not truncated. Null and duplicate ids are preserved. Empty input
    returns no rows; other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    features_df = _select_url_parts(pages, "page_id").withColumn(
        "features", _hash_ngram_features(host, path, len(model.weights) - 1)
    )
    scored_df = features_df.withColumns(
        {
            "best": best_match,
            "block_probability": model.block_probability(F.col("features")),
        }
    )
    verdict = (
        "nvl(best.verdict, if(block_probability > 0.5, 'block', 'allow')) AS verdict"
    )
    return scored_df.selectExpr(
        "page_id", "host", "path", "best.rule", verdict, "block_probability"
    )


def _select_url_parts(df: DataFrame, passthrough_col: str) -> DataFrame:
    return df.select(
        passthrough_col, url_host().alias("host"), url_path().alias("path")
    )


def _hash_ngram_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of all n-grams. Host and path n-grams are hashed with different salts."""

    def hash_ngrams(salt: int, text: Column, n: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(salt), ngram), F.lit(num_buckets))
        )

    parts = enumerate([host, ascii_lower(path)])
    return F.array_distinct(
        F.concat(
            *(hash_ngrams(salt, text, n) for salt, text in parts for n in NGRAM_LENGTHS)
        )
    )


def _l2_norm_factor(features: Column) -> Column:
    """Return the factor that scales a feature vector to unit L2 norm, so long URLs do not outweigh short ones."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))
