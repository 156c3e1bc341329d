"""A judge trained on labelled pairs: logistic regression over per-attribute similarities."""

import logging
import math
import zlib
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesake.operators.agreement import with_agreement
from namesake.operators.judges import best_match
from namesake.runtime import pin
from namesake.sources.files import JsonCommitLog

log = logging.getLogger(__name__)

_REGULARIZATION = 0.003
_MAX_ITERATIONS = 30
_INTERCEPT = "intercept"


def _build_features(compared: DataFrame) -> dict[str, Column]:
    """Build feature columns for overall agreement and per-attribute similarity and equality.

    Similarity is centred on zero so that an attribute that was not compared is neutral.
    """
    features = {"agreement": F.col("agreement"), "n_compared": F.col("n_compared")}
    for name in compared.schema["similarities"].dataType.names:
        similarity = F.col("similarities")[name]
        features[f"{name} similar"] = F.zeroifnull(similarity - 0.5)
        features[f"{name} equal"] = similarity.eqNullSafe(1)
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class LearnedJudge:
    """A `Judge` whose confidence score is the predicted match probability."""

    weights: dict[str, float]

    @property
    def name(self) -> str:
        return f"learned-{zlib.crc32(repr(self.weights).encode()):08x}"

    @classmethod
    def train(cls, labelled_pairs: DataFrame) -> "LearnedJudge":
        """Train on document pairs with `is_match`. With a single class, fit only the intercept."""
        compared = with_agreement(labelled_pairs)
        features = _build_features(compared)
        examples = pin(
            compared.select(
                F.array(*features.values()).alias("features"), F.col("is_match")
            )
        )
        n_examples, n_true = examples.agg(F.count("*"), F.count_if("is_match")).first()
        if n_true in (0, n_examples):
            return cls({_INTERCEPT: math.log((n_true + 1) / (n_examples - n_true + 1))})
        model = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS, tol=1e-4
        ).fit(
            examples.select(
                array_to_vector("features").alias("features"),
                F.col("is_match").cast("double").alias("label"),
            )
        )
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(weights | {_INTERCEPT: model.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedJudge":
        """Load the most recently saved judge from `path`."""
        return cls(JsonCommitLog(spark, path).last()["weights"])

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        JsonCommitLog(spark, path).add({"weights": self.weights, **metadata})

    def rate(self, pairs: DataFrame) -> DataFrame:
        compared = with_agreement(pairs)
        terms = (
            self.weights.get(name, 0.0) * value
            for name, value in _build_features(compared).items()
        )
        log_odds = sum(terms, self.weights[_INTERCEPT])
        return compared.withColumns(
            {
                "confidence_score": 1 / (1 + F.exp(-log_odds)),
                "reason": F.format_string(
                    "Learned from %d compared attributes.", "n_compared"
                ),
                "error": F.lit(None).cast("string"),
            }
        )

    def pick(self, pairs: DataFrame) -> DataFrame:
        return best_match(self.rate(pairs))

    def evaluate(self, labelled_pairs: DataFrame) -> dict[str, float | None]:
        """Log and return metrics on labelled pairs, with plain field agreement as a baseline."""
        label = F.col("is_match").cast("double").alias("label")
        scored = pin(
            self.rate(labelled_pairs).select(label, "confidence_score", "agreement")
        )
        summary = scored.agg(
            F.count("*").alias("n_pairs"),
            F.avg("label").alias("match_rate"),
            F.avg((F.col("confidence_score") - F.col("label")) ** 2).alias(
                "mean_squared_error"
            ),
        )
        metrics = summary.first().asDict()
        if metrics["match_rate"] not in (None, 0, 1):
            for name, col in (
                ("auc", "confidence_score"),
                ("agreement_auc", "agreement"),
            ):
                metrics[name] = BinaryClassificationEvaluator(
                    rawPredictionCol=col
                ).evaluate(scored)
        log.info("Quality of %s: %s", self.name, metrics)
        return metrics
