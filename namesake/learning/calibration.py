"""Isotonic calibration of a chat model's self-reported confidence (Zadrozny and Elkan, 2002)."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesake.functions.scores import to_percent
from namesake.operators.candidates import PAIR_KEY
from namesake.operators.skew import skew_join
from namesake.runtime import pin_if_large


def calibrate_confidence(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `calibrated` match probability for each model and `confidence_pct`.

    `calls` must contain valid pairwise calls. They are pre-aggregated in Spark, so each model's
    curve is fitted to at most 101 rows.
    """
    raw_scores = pin_if_large(calls.select(*PAIR_KEY, "model_name", "confidence_score"))
    counts = (
        skew_join(raw_scores, labels, PAIR_KEY)
        .groupBy(
            "model_name", to_percent(F.col("confidence_score")).alias("confidence_pct")
        )
        .agg(F.count("*").alias("n_examples"), F.count_if("is_match").alias("n_true"))
        .withColumn("calibrated", F.col("n_true") / F.col("n_examples"))
    )

    def fit_curve(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("confidence_pct")
        return bins.assign(
            calibrated=isotonic_rates(bins["n_true"], bins["n_examples"])
        )

    return counts.groupBy("model_name").applyInPandas(fit_curve, counts.schema)


def isotonic_rates(successes: Iterable[int], trials: Iterable[int]) -> list[float]:
    """Fit non-decreasing rates that minimize squared error, using pool adjacent violators (PAV)."""
    pools: list[tuple[int, int, int]] = []
    for n_successes, n_trials in zip(successes, trials):
        n_bins = 1
        while pools and pools[-1][0] * n_trials > n_successes * pools[-1][1]:
            prev_successes, prev_trials, prev_bins = pools.pop()
            n_successes += prev_successes
            n_trials += prev_trials
            n_bins += prev_bins
        pools.append((n_successes, n_trials, n_bins))
    return [
        n_successes / n_trials
        for n_successes, n_trials, n_bins in pools
        for _ in range(n_bins)
    ]
