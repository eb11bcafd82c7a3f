"""Judging scores: ROC and precision-recall curves, the best threshold, gains and calibration.

All take rows with a finite ``score`` and a ``label`` of 0 or 1, and work per group of ``by``.
Tied scores are counted before anything is sorted, and no group has to fit into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    inline_outer,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from fitloom.functions.literals import array_literal
from fitloom.operators.ordered import running_totals

SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def threshold_curve(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute metrics with each distinct score as the threshold. Scores at or above it are predicted positive."""
    true_positives = col("running_positives")
    false_positives = col("running_negatives")
    return _cumulative_label_counts(scores_df, group_keys).select(
        *group_keys,
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "total_positives").alias("true_positive_rate"),
        try_divide(false_positives, "total_negatives").alias("false_positive_rate"),
        _precision(true_positives, false_positives).alias("positive_precision"),
    )


def curve_areas(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Exact trapezoid areas under both curves. The precision-recall curve starts level at recall 0."""
    # Derive the previous point by subtracting each row's own counts, which avoids a lag window.
    true_positives = col("running_positives")
    false_positives = col("running_negatives")
    prev_true_positives = true_positives - col("positives")
    prev_false_positives = false_positives - col("negatives")
    precision = _precision(true_positives, false_positives)
    prev_precision = coalesce(
        _precision(prev_true_positives, prev_false_positives), precision
    )

    u_statistic = F.sum(col("negatives") * ((prev_true_positives + true_positives) / 2))
    weighted_precision_sum = F.sum(
        col("positives") * ((prev_precision + precision) / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    areas = [
        try_divide(u_statistic, positives.cast("double") * negatives).alias("roc_area"),
        try_divide(weighted_precision_sum, positives).alias("pr_area"),
    ]
    return (
        _cumulative_label_counts(scores_df, group_keys)
        .groupBy(*group_keys)
        .agg(positives.alias("positives"), negatives.alias("negatives"), *areas)
    )


def best_threshold(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximises F1 for each group with positives. Ties go to the highest threshold."""
    true_positives = col("running_positives")
    false_positives = col("running_negatives")
    positives = col("total_positives")
    candidate = struct(
        (2 * true_positives / (true_positives + false_positives + positives)).alias(
            "f1"
        ),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (positives - true_positives).alias("false_negatives"),
    )
    best_df = (
        _cumulative_label_counts(scores_df, group_keys)
        .filter(positives > 0)
        .groupBy(*group_keys)
        .agg(F.max(candidate).alias("best"))
    )
    output_columns = [
        "threshold",
        "f1",
        "true_positives",
        "false_positives",
        "false_negatives",
    ]
    return best_df.select(*group_keys, *(f"best.{name}" for name in output_columns))


def cumulative_gains(
    scores_df: DataFrame, group_keys: Sequence[str], parts: int
) -> DataFrame:
    """Compute the cumulative fraction of positives captured at each quantile (``part``), highest scores first.

    ``lift`` is that fraction relative to random selection. Tied scores that span a quantile boundary
    are counted proportionally. Both metrics are null for a group with no positives.
    """
    row_count = col("positives") + col("negatives")
    preceding_count = col("running_positives") + col("running_negatives") - row_count
    total = col("total_positives") + col("total_negatives")
    intervals_df = _cumulative_label_counts(scores_df, group_keys).select(
        *group_keys,
        "positives",
        (preceding_count / total).alias("start"),
        (row_count / total).alias("width"),
    )

    def compute_gain(part: int) -> Column:
        included_fraction = least(
            greatest((part / parts - col("start")) / col("width"), lit(0.0)), lit(1.0)
        )
        gain = try_divide(
            F.sum(col("positives") * included_fraction), F.sum("positives")
        )
        return struct(
            lit(part).alias("part"),
            gain.alias("caught_share"),
            (gain * parts / part).alias("lift"),
        )

    gains_df = intervals_df.groupBy(*group_keys).agg(
        array(*map(compute_gain, range(1, parts + 1))).alias("cuts")
    )
    return gains_df.select(*group_keys, inline_outer("cuts"))


def calibration_curve(
    scores_df: DataFrame, group_keys: Sequence[str], bands: int
) -> DataFrame:
    """Compute the mean score and fraction of positives in equal-width bins over [0, 1].

    Bins are numbered from 0. Out-of-range scores are assigned to the first or last bin.
    """
    band = (
        least(greatest(col("score") * bands, lit(0.0)), lit(bands - 1.0))
        .cast("int")
        .alias("band")
    )
    metrics = [avg("score").alias("mean_score"), avg("label").alias("positive_share")]
    return scores_df.groupBy(*group_keys, band).agg(count("*").alias("cases"), *metrics)


def approximate_roc_area(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Approximate the ROC AUC to within 0.003, using one aggregation over the scores instead of sorting them.

    Each label's scores are approximated by 500 evenly spaced quantiles. The error in its distribution
    is at most 1/1000 from the spacing plus 1/2000 from the sketch, and the AUC error is at most the
    sum of both labels' errors. The bound is on ranks, so it holds for any score range.
    """
    quantile_levels = array_literal(
        ((i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)), "double"
    )
    sketches_df = scores_df.groupBy(*group_keys, "label").agg(
        count("*").alias("n"),
        percentile_approx("score", quantile_levels, SKETCH_ACCURACY).alias("points"),
    )
    quantiles_df = sketches_df.select(
        *group_keys, "label", "n", explode_outer("points").alias("score")
    )

    # Each window partition holds only one group's quantiles, at most 1,000 rows.
    is_positive = col("label") == 1
    is_negative = col("label") == 0
    window = Window.partitionBy(*group_keys).orderBy("score")
    negatives_below = (
        count_if(is_negative).over(window)
        - count_if(is_negative).over(window.rangeBetween(0, 0)) / 2
    )
    positives, negatives = (
        F.max(when(has_label, col("n")).otherwise(0))
        for has_label in (is_positive, is_negative)
    )
    auc = when(negatives > 0, avg(when(is_positive, col("beaten"))) / SKETCH_POINTS)
    grouped = quantiles_df.withColumn("beaten", negatives_below).groupBy(*group_keys)
    return grouped.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("roc_area"),
    )


def _cumulative_label_counts(
    scores_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    counts_df = scores_df.groupBy(*group_keys, col("score").alias("threshold")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    count_columns = {name: col(name) for name in ("positives", "negatives")}
    return running_totals(counts_df, group_keys, [desc("threshold")], count_columns)


def _precision(true_positives: Column, false_positives: Column) -> Column:
    return try_divide(true_positives, true_positives + false_positives)
