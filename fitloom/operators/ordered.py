"""Running totals, ranking and deduplication for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id, struct

from fitloom.execution import checkpoint


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each amount.

    A window over the group would shuffle all its rows to one task. Instead, rows are range-partitioned
    into similar sizes, and each partition is summed independently and offset by the subtotals of the
    preceding ones. Only those subtotals, one per partition, are shuffled to a single task.

    ``order`` must have no ties within a group. Amounts must be non-null integers.
    """
    non_group_cols = [name for name in rows.columns if name not in group]
    range_key = struct(*group, spark_partition_id().alias("_range")).alias("_stretch")
    amount_cols = [amount.alias(f"_{name}") for name, amount in amounts.items()]
    # Range boundaries are resampled for every query plan. Checkpoint so both uses below see the same ones.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group, *order).select(
            range_key, *non_group_cols, *amount_cols
        )
    )

    group_window = Window.partitionBy(*(col("_stretch")[name] for name in group))
    offset_window = group_window.orderBy("_stretch._range")
    subtotals_df = partitioned_df.groupBy("_stretch").agg(
        *(F.sum(f"_{name}").alias(name) for name in amounts)
    )
    offsets_df = subtotals_df.select(
        "_stretch",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )

    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{name}": col(f"_before_{name}")
        + F.sum(f"_{name}").over(running_window)
        for name in amounts
    }
    totals_df = (
        partitioned_df.join(offsets_df, "_stretch")
        .withColumns(running_cols)
        .select("_stretch.*", "*")
    )
    return totals_df.select(
        *rows.columns, *running_cols, *(f"total_{name}" for name in amounts)
    )


def top_n(
    rows: DataFrame, order: Sequence[Column], count: int, rank_name: str, first: int = 1
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, ranked from ``first``. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order).limit(count)
    return top_df.withColumn(
        rank_name, row_number().over(Window.orderBy(*order)) + (first - 1)
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_name: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark pushes limits of up to 1,000 below the shuffle, so each task emits at most
    ``count`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_name, rank).filter(col(rank_name) <= count)


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Nulls in ``version_cols`` sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Columns named
    in ``aggregations`` take the given aggregate over all the key's rows instead of the latest value.
    """
    aggregations = aggregations or {}
    value_cols = [
        name for name in rows.columns if name not in key and name not in aggregations
    ]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    deduplicated_df = rows.groupBy(*key).agg(
        latest, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return deduplicated_df.select(*key, "_latest.*", *aggregations).select(
        *rows.columns
    )
