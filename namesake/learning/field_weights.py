"""Unsupervised estimation of per-attribute match weights.

Implements the Fellegi-Sunter (1969) model, fitted by expectation-maximization.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesake.operators.agreement import with_normalized_fields
from namesake.runtime import pin

_INITIAL_PARAMS = {"match_share": 0.3, "m_prob": 0.9, "u_prob": 0.1}


def learn_field_weights(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each attribute's agreement rate in matches (`m_prob`) and non-matches (`u_prob`).

    The model depends only on which attributes are equal, so pairs are counted by agreement
    pattern in a single pass and each iteration aggregates only the pattern counts.
    """
    normalized = with_normalized_fields(pairs)
    names = normalized.schema["own"].dataType.names
    # An element is null where the attribute is not compared.
    pattern = F.array(*(F.col("own")[name] == F.col("other")[name] for name in names))
    pattern_counts = pin(normalized.groupBy(pattern.alias("equal")).count())

    def sum_weights(weight: Column) -> tuple[float, np.ndarray, np.ndarray]:
        """Return weighted pair counts: total, compared per attribute and equal per attribute."""
        equal_flags = [F.col("equal")[i] for i in range(len(names))]
        conditions = [F.lit(True), *map(F.isnotnull, equal_flags), *equal_flags]
        weighted = pattern_counts.withColumn("weight", F.col("count") * weight)
        sums = weighted.agg(
            *(F.zeroifnull(F.sum(F.when(c, F.col("weight")))) for c in conditions)
        )
        total, *by_attribute = sums.first()
        return total, *np.reshape(by_attribute, (2, -1))

    n_pairs, n_compared, n_equal = sum_weights(F.lit(1))
    prior = _INITIAL_PARAMS["match_share"]
    m_prob, u_prob = (
        np.full(len(names), _INITIAL_PARAMS[name]) for name in ("m_prob", "u_prob")
    )
    for _ in range(iterations if n_pairs else min(iterations, 1)):
        n_matches, m_compared, m_equal = sum_weights(
            _match_probability(prior, m_prob, u_prob)
        )
        m_prob = (m_equal + 1) / (m_compared + 2)
        u_prob = (n_equal - m_equal + 1) / (n_compared - m_compared + 2)
        prior = n_matches / n_pairs if n_pairs else prior

    estimates = {
        "attribute": names,
        "n_compared": n_compared,
        "n_equal": n_equal,
        "m_prob": m_prob,
        "u_prob": u_prob,
        "match_share": np.full(len(names), prior),
    }
    return pairs.sparkSession.createDataFrame(pa.table(estimates))


def _match_probability(prior: float, m_prob: np.ndarray, u_prob: np.ndarray) -> Column:
    def neg_log_ratio(i: int) -> Column:
        equal = F.col("equal")[i]
        m = m_prob[i]
        u = u_prob[i]
        return (
            F.when(equal, math.log(u / m))
            .when(~equal, math.log((1 - u) / (1 - m)))
            .otherwise(0)
        )

    return prior / (
        prior + (1 - prior) * F.exp(sum(map(neg_log_ratio, range(len(m_prob)))))
    )
