"""Aggregate expressions that stay exact on constant columns.

Merging partial moments introduces floating-point error, so a constant column can have a standard
deviation of 1e-17 instead of 0. Dividing by that gives meaningless results, so constant columns are
detected by comparing min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_samp,
    greatest,
    least,
    lit,
    signum,
    stddev_samp,
    try_divide,
    when,
)

from fitloom.functions.numbers import is_finite


def has_multiple_values(values: Column) -> Column:
    """Return whether the group contains at least two distinct values."""
    return F.min(values) < F.max(values)


def mean(values: Column) -> Column:
    """Return the mean clamped to [min, max], or null if there are no values."""
    return least(greatest(avg(values), F.min(values)), F.max(values))


def deviation(values: Column) -> Column:
    """Return the sample standard deviation, or exactly 0 for constant input, an undefined result or overflow."""
    return when(
        has_multiple_values(values) & is_finite(stddev_samp(values)),
        stddev_samp(values),
    ).otherwise(0.0)


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    corr = try_divide(covar_samp(left, right), stddev_samp(left) * stddev_samp(right))
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        signum(corr) * least(F.abs(corr), lit(1.0)),
    )
