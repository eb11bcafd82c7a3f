"""Frequency counts and contingency tables for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from fitloom.execution import checkpoint
from fitloom.functions.literals import quote_identifier


def as_category(name: str) -> Column:
    """Cast a column to string, replacing nulls with the literal 'null'."""
    return coalesce(col(name).cast("string"), lit("null"))


def class_shares(df: DataFrame, view: str, column: str) -> DataFrame:
    """Register the DataFrame as a temporary view and count each value of a column, including null.

    The result contains the column, ``<column>_count`` and ``share``.
    """
    df.createOrReplaceTempView(view)
    value = quote_identifier(column)
    count = quote_identifier(f"{column}_count")
    return df.sparkSession.sql(f"""
        WITH class_counts AS (SELECT {value}, count(*) AS {count} FROM {quote_identifier(view)} GROUP BY {value})
        SELECT *, {count} / (SELECT sum({count}) FROM class_counts) AS share FROM class_counts
        """)


def crosstabs(df: DataFrame, target: str, attributes: Sequence[str]) -> DataFrame:
    """Build long-format contingency tables of the target against each attribute in a single pass.

    The result has a row for every attribute value and class, with ``n`` set to 0 for unobserved pairs.
    """
    categories_df = df.select(
        *(as_category(name).alias(name) for name in (target, *attributes))
    )
    unpivoted_df = categories_df.unpivot(
        target, list(attributes), "attribute", "attribute_value"
    )
    counts_df = checkpoint(
        unpivoted_df.groupBy("attribute", "attribute_value", target).agg(
            F.count("*").alias("n")
        )
    )

    values_df, classes_df = (
        counts_df.select("attribute", name).distinct()
        for name in ("attribute_value", target)
    )
    zero_counts_df = values_df.join(classes_df, "attribute").withColumn("n", lit(0))
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("attribute", "attribute_value", target)
        .agg(F.sum("n").alias("n"))
    )


def association_stats(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` between each attribute and a 0/1 ``label``.

    Null is treated as a category. ``cramers_v`` ranges from 0 (no association) to 1 (the attribute
    determines the label). Both statistics are null unless both labels are present.
    """
    categories_df = df.select(
        "label", *(col(name).cast("string") for name in attributes)
    )
    unpivoted_df = categories_df.unpivot(
        "label", list(attributes), "attribute", "value"
    )
    counts_df = unpivoted_df.groupBy("attribute", "value").agg(
        F.count("*").alias("size"), F.sum("label").alias("ones")
    )

    # For a binary label, V squared is the fraction of the label's variance explained by the categories.
    total, positives = F.sum("size"), F.sum("ones")
    ss_between = F.sum(col("ones") * (col("ones") / col("size"))) - positives * (
        positives / total
    )
    v_squared = try_divide(
        greatest(ss_between, lit(0.0)), positives * ((total - positives) / total)
    )
    metrics = [
        (total * v_squared).alias("chi_square"),
        sqrt(v_squared).alias("cramers_v"),
    ]
    return counts_df.groupBy("attribute").agg(
        F.count("*").alias("categories"), total.alias("n"), *metrics
    )


def wide_crosstab(
    df: DataFrame,
    index_column: str,
    pivot_column: str,
    aliases: Mapping[str, str],
    other_alias: str,
) -> DataFrame:
    """Build a wide-format contingency table with one row per value of ``index_column``.

    ``aliases`` maps values of ``pivot_column`` to output column names. All other values, including
    null, are counted under ``other_alias``, so the output schema does not depend on the data.
    """
    value = col(pivot_column)
    category_counts = [
        count_if(value == category).alias(alias) for category, alias in aliases.items()
    ]
    other_count = count_if(value.isNull() | ~value.isin(*aliases)).alias(other_alias)
    return df.groupBy(
        as_category(index_column).alias(f"{index_column}_{pivot_column}")
    ).agg(*category_counts, other_count)
