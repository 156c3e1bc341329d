import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from namesake.jobs.inputs import JobInputs
from namesake.learning.calibration import isotonic_rates
from namesake.learning.pair_judge import LearnedJudge
from namesake.operators.judges import judge_candidates
from namesake.sources.files import JsonCommitLog
from tests.support import rows


def area_under_curve(scores: pd.Series, is_match: pd.Series) -> float:
    n_pos, n_neg = is_match.sum(), (~is_match).sum()
    return (scores.rank()[is_match].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_judge_trained_without_labels_predicts_base_rate(spark, small_dir):
    inputs = JobInputs(spark, small_dir)
    judge = LearnedJudge.train(inputs.pairs(inputs.labels().limit(0)))
    assert rows(judge.rate(inputs.pairs()).select("confidence_score")).keys() == {
        (0.5,)
    }


@given(st.lists(st.lists(st.booleans(), min_size=1), max_size=8))
def test_isotonic_rates_match_minimax_formula(bins):
    def positive_rate(start: int, end: int) -> float:
        return np.mean([label for labels in bins[start : end + 1] for label in labels])

    expected = [
        max(
            min(positive_rate(start, end) for end in range(i, len(bins)))
            for start in range(i + 1)
        )
        for i in range(len(bins))
    ]
    assert isotonic_rates(map(sum, bins), map(len, bins)) == pytest.approx(expected)
