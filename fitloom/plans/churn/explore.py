"""Exploratory analysis of the billing extract: profiles, class counts, crosstabs and the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from fitloom.operators import profiling
from fitloom.operators.crosstabs import (
    association_stats,
    class_shares,
    crosstabs,
    wide_crosstab,
)
from fitloom.plans.churn.prepare import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    CHARGE_COLUMNS,
    CLASSES,
    clean_subscribers,
    has_known_churn,
    read_cleaned_subscribers,
    with_churn_label,
)
from fitloom.report import Report
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

# The billing system writes this as the total charges of a customer who has not been billed yet.
MISSING_CHARGES_SENTINEL = " "
CROSSTAB_ATTRIBUTES = [
    "gender",
    "senior_citizen",
    "dependents",
    "internet_service",
    "online_security",
    "tech_support",
    "contract",
    "paperless_billing",
]
CONTRACT_HEADINGS = {
    "Monthly": "monthly",
    "12 months": "months_12",
    "24 months": "months_24",
}


def class_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count rows per churn value using the SQL view ``churn``."""
    return class_shares(cleaned_df, view="churn", column="churn")


def charges_by_class(cleaned_df: DataFrame) -> DataFrame:
    """Profile both charge columns for each churn class. An empty class has count 0."""
    return profiling.subset_profiles(
        cleaned_df,
        CHARGE_COLUMNS,
        "churn",
        {value: col("churn") == value for value in CLASSES},
    )


def charges_correlation(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the number of non-null charge pairs and their correlation."""
    return profiling.correlations(cleaned_df, CHARGE_COLUMNS).select("n", "correlation")


def churn_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tenure and both charge columns before and after cleaning, to show its effect.

    Returns one row per ``stage`` ('raw' or 'clean') and column. Non-numeric and non-finite values are skipped.
    """
    stage_filters = {"raw": lit(True), "clean": isnotnull("total_charges")}
    return profiling.subset_profiles(
        read_table(spark, data_dir, "subscribers"),
        NUMERIC_COLUMNS,
        "stage",
        stage_filters,
    )


def churn_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw categorical and text columns to expose sentinels and numbers stored as strings.

    Returns one row per column with the non-null count (``n``), the lexicographic min and max, and the
    count (``numbers``), mean and standard deviation of the values that parse as numbers.
    """
    columns = [
        name for name in CUSTOMER_SCHEMA if name not in ("tenure", "monthly_charges")
    ]
    strings_df = read_table(spark, data_dir, "subscribers").select(
        *(col(name).cast("string") for name in columns)
    )
    min_max_cols = [
        col("min_text").alias("min_value"),
        col("max_text").alias("max_value"),
    ]
    profile_df = profiling.raw_profile(strings_df, columns, MISSING_CHARGES_SENTINEL)
    return profile_df.select(
        "column_name", "n", *min_max_cols, "numbers", "mean", "stddev"
    )


def churn_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, to distinguish categorical columns from identifiers."""
    return profiling.approximate_distinct_counts(
        read_table(spark, data_dir, "subscribers"), list(CUSTOMER_SCHEMA)
    )


def churn_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tenure and charges for churned and retained customers.

    Returns one row per class, column and ``pct``. Each ``quantile`` is one of the ``n`` values, within 0.1%
    of the target rank. The sketch is randomised, so reruns on large tables can differ within that bound.
    """
    labelled_df = read_cleaned_subscribers(spark, data_dir).filter(has_known_churn())
    return profiling.approximate_quantiles(
        labelled_df, NUMERIC_COLUMNS, (5, 25, 50, 75, 95), by=["churn"]
    )


def churn_clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Write the cleaned customer table and report how many rows were dropped for missing total charges."""
    subscribers = read_table(spark, data_dir, "subscribers")
    cleaned_df = StoredTable(
        spark, f"{resolve_job_folder(spark, output_dir)}/clean_subscribers"
    ).replace(clean_subscribers(subscribers))
    (report or Report()).value(
        "Rows dropped for lack of total charges",
        subscribers.count() - cleaned_df.count(),
    )
    return cleaned_df


def churn_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per churn value. The cleaned rows remain registered as the SQL view ``churn``."""
    return class_counts(read_cleaned_subscribers(spark, data_dir))


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long-format contingency tables of churn against eight customer attributes.

    Returns one row per ``attribute``, attribute value and churn value, with ``n`` 0 for unobserved
    combinations. Nulls are written as the string 'null'.
    """
    return crosstabs(
        read_cleaned_subscribers(spark, data_dir), "churn", CROSSTAB_ATTRIBUTES
    )


def churn_attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical attribute's association with churn, to show which crosstabs to inspect."""
    return association_stats(
        with_churn_label(
            read_cleaned_subscribers(spark, data_dir).filter(has_known_churn())
        ),
        CATEGORICAL_COLUMNS,
    )


def churn_contract_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot churn counts by contract, with one column per standard contract and one for all others."""
    return wide_crosstab(
        read_cleaned_subscribers(spark, data_dir),
        "churn",
        "contract",
        CONTRACT_HEADINGS,
        "other_contract",
    )


def churn_charges_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and total charges between churned and retained customers."""
    return charges_by_class(read_cleaned_subscribers(spark, data_dir))


def churn_charges_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of monthly and total charges.

    Returns one row covering the ``n`` cleaned rows that have both. The correlation is null if either is constant.
    """
    return charges_correlation(read_cleaned_subscribers(spark, data_dir))
