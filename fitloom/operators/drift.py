"""Per-column distribution drift between a baseline (earlier) and a current (later) DataFrame.

Both metrics are 0 for identical distributions and 1 for non-overlapping ones. A column with
values on only one side has a null distance, and a column with no values on either side is omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, isnotnull, lit, try_divide

from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.ordered import running_totals

SIDES = ("earlier", "later")


def categorical_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation ``distance`` for each column, treating null as a category.

    This is the fraction of rows that would have to change category for the distributions to match.
    """
    string_dfs = [
        df.select(*(col(name).cast("string") for name in columns))
        for df in (baseline_df, current_df)
    ]
    frequency_diff = try_divide("earlier", lit(baseline_df.count())) - try_divide(
        "later", lit(current_df.count())
    )
    return _aggregate_drift_by_column(
        _value_counts(*string_dfs), "total_variation", F.sum(F.abs(frequency_diff)) / 2
    )


def numeric_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance``: the maximum difference between empirical CDFs of finite values."""
    numeric_dfs = [
        cast_to_doubles(df, columns).select(*columns)
        for df in (baseline_df, current_df)
    ]
    counts_df = _value_counts(*numeric_dfs).filter(isnotnull("value"))
    cumulative_df = running_totals(
        counts_df, ["column_name"], [asc("value")], {side: col(side) for side in SIDES}
    )
    cdf_diff = try_divide("running_earlier", "total_earlier") - try_divide(
        "running_later", "total_later"
    )
    return _aggregate_drift_by_column(
        cumulative_df, "kolmogorov_smirnov", F.max(F.abs(cdf_diff))
    )


def _aggregate_drift_by_column(
    counts_df: DataFrame, metric_name: str, distance: Column
) -> DataFrame:
    return counts_df.groupBy("column_name").agg(
        lit(metric_name).alias("measure"), distance.alias("distance")
    )


def _value_counts(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    combined_df = baseline_df.withColumn("side", lit("earlier")).union(
        current_df.withColumn("side", lit("later"))
    )
    unpivoted_df = combined_df.unpivot(
        "side", baseline_df.columns, "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        *(count_if(col("side") == s).alias(s) for s in SIDES)
    )
