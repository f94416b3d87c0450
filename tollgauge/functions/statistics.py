"""Statistical column expressions that are not built into Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    floor,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

# A variance below this fraction of the squared mean is floating-point noise in a constant series.
VARIANCE_TOLERANCE = 1e-24


def has_variance(variance: Column, mean: Column) -> Column:
    """Check whether the variance of a series exceeds floating-point noise."""
    return variance > VARIANCE_TOLERANCE * mean * mean


def correlation_p_value(correlation: Column, sample_size: Column) -> Column:
    """Compute the two-sided t-test p-value for a zero correlation or, equivalently, a zero regression slope.

    For integer degrees of freedom, Student's t-distribution is a finite series in 1 - r squared
    (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4). The series has
    one term per two observations, so this is suitable for daily series but not for trip-level data.
    """
    dof = sample_size - 2
    parity = dof % 2
    sine = F.abs(correlation)
    cosine_squared = 1 - sine * sine
    term_indices = F.filter(sequence(floor(dof / 2) - 1, lit(0)), lambda k: k > 0)
    series = aggregate(
        term_indices,
        (dof > 1).cast("double"),
        lambda acc, k: 1 + acc * cosine_squared * (1 - 1 / (2 * k + parity)),
    )
    odd_central_prob = (asin(sine) + sine * sqrt(cosine_squared) * series) * (
        2 / math.pi
    )
    central_prob = when(parity == 0, sine * series).otherwise(odd_central_prob)
    return when(
        (dof > 0) & correlation.isNotNull(), greatest(1 - central_prob, lit(0.0))
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and the column values to a uniform number strictly between 0 and 1.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(2**52)
