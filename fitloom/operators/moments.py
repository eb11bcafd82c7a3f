"""Mergeable means and standard deviations that can be combined without rescanning the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fitloom.functions.statistics import deviation, mean


@dataclass(frozen=True)
class Moments:
    """The count, mean and sum of squared deviations of a sample. Adding two instances merges their statistics."""

    count: int = 0
    mean: float = 0.0
    squares: float = 0.0

    @property
    def deviation(self) -> float:
        """The sample standard deviation, or 0 for fewer than two values."""
        return math.sqrt(self.squares / (self.count - 1)) if self.count > 1 else 0.0

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_sum_squares = delta * delta * self.count * other.count / count
        return Moments(
            count,
            self.mean + delta * other.count / count,
            self.squares + other.squares + between_sum_squares,
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[Moments]]:
    """Compute the row count and the moments of each numeric column's non-null values in a single pass."""
    summaries = [
        struct(F.count(name), mean(col(name)), deviation(col(name))) for name in columns
    ]
    row_count, *column_stats = df.agg(F.count("*"), *summaries).first()
    return row_count, [
        Moments(n, avg, stddev * stddev * (n - 1)) if n else Moments()
        for n, avg, stddev in column_stats
    ]
