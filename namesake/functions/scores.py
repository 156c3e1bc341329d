"""Arithmetic on similarity and confidence scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error can put a mean of fractions just below an exact rounding tie, such as
# 0.9671875. Scaling by this factor restores the tie without pushing any other value across it.
_HALF_UP_FACTOR = 1 + 1e-14


def round_score(score: Column) -> Column:
    """Round the score to six decimal places, with ties rounded away from zero."""
    return F.round(score * _HALF_UP_FACTOR, 6)


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to an integer percentage, rounding half up."""
    return F.round(fraction * (100 * _HALF_UP_FACTOR)).cast("int")
