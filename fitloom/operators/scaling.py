"""Scale features to unit standard deviation so that none dominates because of its units.

Features are not mean-centred. A feature whose sample standard deviation is 0 or undefined is scaled to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, posexplode, when, zip_with

from fitloom.functions.literals import array_literal
from fitloom.functions.statistics import deviation


@dataclass(frozen=True)
class ColumnScaler:
    """Scaler for numeric columns, holding their standard deviations and the number of rows it was fitted on."""

    deviations: dict[str, float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "ColumnScaler":
        row_count, *stddevs = df.agg(
            count("*"), *(deviation(col(name)) for name in columns)
        ).first()
        return cls(dict(zip(columns, stddevs)), row_count)

    def rounded(self) -> "ColumnScaler":
        """Return a copy with the standard deviations rounded to nine significant digits.

        The low-order bits depend on summation order and could move a row across a tree's split threshold.
        """
        return ColumnScaler(
            {name: float(f"{stddev:.9g}") for name, stddev in self.deviations.items()},
            self.row_count,
        )

    @property
    def scaled_names(self) -> list[str]:
        return [f"scaled_{name}" for name in self.deviations]

    def scaled(self, name: str) -> Column:
        """Return the scaled expression for a column, preserving nulls."""
        stddev = self.deviations[name]
        return col(name) / stddev if stddev else when(isnotnull(name), 0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a scaled copy of each fitted column, named according to ``scaled_names``."""
        return df.withColumns(
            dict(zip(self.scaled_names, map(self.scaled, self.deviations)))
        )

    def scale_point(self, point: Sequence[float]) -> list[float]:
        """Convert a point, such as a cluster centre, from raw to scaled units."""
        return [
            x / stddev if stddev else 0.0
            for x, stddev in zip(point, self.deviations.values(), strict=True)
        ]


@dataclass(frozen=True)
class ArrayScaler:
    """Per-dimension scaler for an array column, for vectors too wide to store as separate columns."""

    deviations: list[float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, name: str) -> "ArrayScaler":
        """Compute the standard deviation of each dimension.

        All arrays must have the same length, which bounds the number of rows collected to the driver.
        """
        exploded_df = df.select(
            posexplode(col(name).cast("array<double>")).alias("dimension", "x")
        )
        stats_df = exploded_df.groupBy("dimension").agg(
            deviation(col("x")).alias("spread"), count("*").alias("n")
        )
        dimension_stats = sorted(stats_df.collect())
        return cls(
            [row.spread for row in dimension_stats],
            dimension_stats[0].n if dimension_stats else 0,
        )

    def scaled(self, name: str) -> Column:
        stddevs = array_literal(self.deviations, "double")
        return zip_with(
            name, stddevs, lambda x, stddev: when(stddev > 0, x / stddev).otherwise(0.0)
        )
