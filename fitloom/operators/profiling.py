"""Column profiling. Each profile scans a column once for all its metrics and returns one row per column."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fitloom.functions.literals import array_literal, quote_identifier
from fitloom.functions.statistics import correlation
from fitloom.operators.cleaning import (
    as_number,
    is_string_column,
    cast_to_doubles,
    with_placeholder_rows,
)

# Retaining the 2^14 smallest hashes gives a standard error of 0.8% using 128 KB per column.
DISTINCT_SKETCH_BITS = 14
# Gives a normalised rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
MERGE_BUCKETS = 512
# An aggregation over more columns than this is too wide for the JVM to compile.
COLUMNS_PER_SCAN = 7


def schema_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, along with the row count."""
    row_count = count("*")
    summaries = [
        [
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - count(quote_identifier(name))).alias("null_count"),
        ]
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _summarise(df, summaries)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min and max of each column's finite values, plus its missing count."""
    summaries = [
        [
            lit(name).alias("column_name"),
            *_summary_aggregates(name),
            (count("*") - count(name)).alias("missing"),
        ]
        for name in columns
    ]
    profile_df = _summarise(cast_to_doubles(df, columns), summaries)
    return profile_df.select(
        "column_name", "n", "missing", "mean", "stddev", "min_value", "max_value"
    )


def subset_profiles(
    df: DataFrame,
    columns: Sequence[str],
    subset_col: str,
    subsets: Mapping[str, Column],
) -> DataFrame:
    """Compute numeric profiles for named subsets, which may overlap or be empty.

    Subset conditions are evaluated after ``columns`` are cast to double.
    """
    summaries = [
        [
            lit(subset).alias(subset_col),
            lit(name).alias("column_name"),
            *_summary_aggregates(when(condition, col(name))),
        ]
        for subset, condition in subsets.items()
        for name in columns
    ]
    return _summarise(cast_to_doubles(df, columns), summaries)


def raw_profile(df: DataFrame, columns: Sequence[str], sentinel: str) -> DataFrame:
    """Profile raw columns of any type as both strings and numbers to surface data quality issues.

    ``n`` counts non-null values, ``numbers`` those that are or parse as finite numbers, and
    ``sentinels`` those equal to ``sentinel``. String min and max use code point order.
    """

    def profile_batch(batch_cols: Sequence[str]) -> DataFrame:
        projections, summaries = {}, []
        for i, name in enumerate(batch_cols):
            not_null_col, text_col, numeric_col = (
                f"{prefix}_{i}" for prefix in ("given", "text", "number")
            )
            value = col(quote_identifier(name))
            projections[not_null_col], projections[numeric_col] = (
                value.isNotNull(),
                as_number(df, name),
            )
            projections[text_col] = (
                value if is_string_column(df, name) else lit(None).cast("string")
            )
            counts = count_if(not_null_col).alias("n"), count_if(
                col(text_col) == sentinel
            ).alias("sentinels")
            text_range = F.min(text_col).alias("min_text"), F.max(text_col).alias(
                "max_text"
            )
            summaries.append(
                [
                    lit(name).alias("column_name"),
                    *counts,
                    *_summary_aggregates(numeric_col, "numbers"),
                    *text_range,
                ]
            )
        return _summarise(
            df.select(*projections.values()).toDF(*projections), summaries
        )

    batches = (
        columns[start : start + COLUMNS_PER_SCAN]
        for start in range(0, len(columns), COLUMNS_PER_SCAN)
    )
    return reduce(DataFrame.union, map(profile_batch, batches))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Grouping by pair keeps the aggregation narrow enough to stay within Spark's codegen limits.
    """
    pairs = list(combinations(columns, 2))
    pair_structs = [
        struct(lit(i), col(a).alias("left"), col(b).alias("right"))
        for i, (a, b) in enumerate(pairs)
    ]
    values_df = (
        cast_to_doubles(df, columns)
        .select(inline(array(*pair_structs)).alias("pair", "left", "right"))
        .dropna()
    )

    agg_exprs = [
        count("left").alias("n"),
        correlation(col("left"), col("right")).alias("correlation"),
    ]
    correlations_df = (
        with_placeholder_rows(values_df, "pair", range(len(pairs)))
        .groupBy("pair")
        .agg(*agg_exprs)
    )
    pair_names = array_literal(pairs, "array<string>")[col("pair")]
    return correlations_df.select(
        pair_names[0].alias("feature_a"),
        pair_names[1].alias("feature_b"),
        "n",
        "correlation",
    )


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a theta sketch estimate of its distinct count.

    The merged sketch retains the smallest distinct hashes, so duplicates and row order do not affect it.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch does not accept doubles and ignores empty strings.
        return theta_sketch_agg(
            when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS
        )

    sketches_df = with_placeholder_rows(
        _merge_sketches_by_bucket(df, columns, build_sketch), "column_name", columns
    ).fillna(0, "n")
    estimate = theta_sketch_estimate(
        theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    ).alias("distinct_estimate")
    return sketches_df.groupBy("column_name").agg(F.sum("n").alias("n"), estimate)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles of each column's finite values with KLL sketches, omitting groups that have none."""
    build_sketch = partial(kll_sketch_agg_double, k=QUANTILE_SKETCH_SIZE)
    sketches_df = _merge_sketches_by_bucket(
        cast_to_doubles(df, columns), columns, build_sketch, by
    ).filter(col("n") > 0)
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    aggregated_df = sketches_df.groupBy(*by, "column_name").agg(
        lit(list(percentiles)).alias("pct"),
        F.sum("n").alias("n"),
        kll_sketch_get_quantile_double(
            merged_sketch, lit([pct / 100 for pct in percentiles])
        ).alias("quantile"),
    )
    quantiles_df = aggregated_df.select(
        *by, "column_name", "n", inline(arrays_zip("pct", "quantile"))
    )
    return quantiles_df.select(*aggregated_df.columns)


def _merge_sketches_by_bucket(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[str], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate each column's ``n`` and ``sketch`` into buckets, so no task fetches every partition's sketch."""
    summaries = [
        [
            lit(name).alias("column_name"),
            count(name).alias("n"),
            build_sketch(name).alias("sketch"),
        ]
        for name in columns
    ]
    return _summarise(
        df.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS),
        summaries,
        [*by, "_lane"],
    )


def _summary_aggregates(numbers: Column | str, count_name: str = "n") -> list[Column]:
    return [
        count(numbers).alias(count_name),
        avg(numbers).alias("mean"),
        stddev_samp(numbers).alias("stddev"),
        F.min(numbers).alias("min_value"),
        F.max(numbers).alias("max_value"),
    ]


def _summarise(
    df: DataFrame, summaries: Sequence[Sequence[Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all summaries in one wide aggregation, then explode them into one row each.

    Unpivoting first would multiply the input rows; this way only the result is reshaped.
    """
    wide_df = df.groupBy(*by).agg(
        array(*(struct(*summary) for summary in summaries)).alias("summaries")
    )
    return wide_df.select(*by, inline_outer("summaries"))
