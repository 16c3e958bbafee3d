"""Logistic regression trained with Spark ML and persisted as a small, human-readable table of weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.operators.skew import lookup_join
from daybrief.storage.partitions import replace_table
from daybrief.storage.workspace import create_small_dataframe

WEIGHTS_SCHEMA = "feature string, level string, weight double"

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks rare levels, barely affects common ones.
PRIOR_PRECISION = 4.0

# Round weights to remove floating-point noise caused by summation order, so retraining reproduces the same scores.
WEIGHT_DECIMALS = 6

# Clip log-odds to this magnitude so probabilities do not round to 0 or 1.
MAX_LOG_ODDS = 20


@dataclass(frozen=True)
class LogisticModel:
    """Binary classifier that predicts the boolean ``label`` column from non-null feature columns."""

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and write its weights to ``path``. The row with a null ``feature`` is the intercept.

        Categorical features are one-hot encoded with one weight per level. The vectors are sparse, so higher
        cardinality increases the model size but not the cost per row.
        """
        spark = examples.sparkSession
        levels = self._levels(examples)
        numeric_values = F.array(
            *(F.col(name).cast("double") for name in self.numeric)
        ).cast("array<double>")
        terms = F.array(
            *(F.concat(F.lit(f"{name}="), name) for name in self.categorical)
        ).cast("array<string>")
        inputs = examples.select(
            numeric_values, terms, F.col(self.label).cast("bigint")
        )
        # Add one all-zero example per class to keep the weights finite on single-class or empty input.
        zeros = F.array_repeat(F.lit(0.0), len(self.numeric)), F.array().cast(
            "array<string>"
        )
        train_df = inputs.union(
            spark.range(2, numPartitions=1).select(*zeros, "id")
        ).toDF("numbers", "terms", "label")
        vocabulary = [f"{feature}={level}" for feature, level in levels] or [""]
        one_hot = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "levels"
        ).transform(train_df)
        assembler = VectorAssembler(
            inputCols=["numbers", "levels"], outputCol="features"
        )
        vectors = assembler.transform(
            one_hot.withColumn("numbers", array_to_vector(F.col("numbers")))
        )
        model = LogisticRegression(
            regParam=PRIOR_PRECISION / train_df.count(), standardization=False
        ).fit(vectors)

        keys = [(None, None), *((name, None) for name in self.numeric), *levels]
        values = [model.intercept, *model.coefficients.toArray()][: len(keys)]
        weights = [
            (*key, round(float(value), WEIGHT_DECIMALS))
            for key, value in zip(keys, values, strict=True)
        ]
        replace_table(create_small_dataframe(spark, weights, WEIGHTS_SCHEMA), path)

    def _levels(self, examples: DataFrame) -> list[tuple[str, str]]:
        if not self.categorical:
            return []
        return sorted(
            map(
                tuple,
                examples.unpivot([], list(self.categorical), "feature", "level")
                .distinct()
                .collect(),
            )
        )


def with_probability(
    examples: DataFrame, path: str, output_col: str = "probability"
) -> DataFrame:
    """Add the probability predicted by the model at ``path``, strictly between 0 and 1. Unseen levels get weight 0."""
    weights = examples.sparkSession.read.schema(WEIGHTS_SCHEMA).parquet(path)
    scored = examples
    log_odds = F.lit(0.0)
    features = (
        weights.groupBy("feature")
        .agg(F.count("level"), F.max("weight"))
        .orderBy("feature")
    )
    for feature, level_count, weight in features.collect():
        if level_count:
            level_weights = weights.filter(F.col("feature") == feature).select(
                "level", "weight"
            )
            scored = lookup_join(
                scored,
                level_weights.toDF(feature, f"weight_of_{feature}"),
                feature,
                "left",
            )
            log_odds += F.zeroifnull(f"weight_of_{feature}")
        else:
            log_odds += F.col(feature).cast("double") * weight if feature else weight
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)
    )
    return scored.select(
        *examples.columns, (1 / (1 + F.exp(-clipped_log_odds))).alias(output_col)
    )
