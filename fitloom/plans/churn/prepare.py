"""Billing record cleaning shared by all churn jobs. Customers are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.cleaning import cast_to_doubles
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.tables import read_table

CLASSES = ("Yes", "No")
CHARGE_COLUMNS = ["monthly_charges", "total_charges"]
NUMERIC_COLUMNS = ["tenure", *CHARGE_COLUMNS]
CATEGORICAL_COLUMNS = [
    name
    for name in CUSTOMER_SCHEMA
    if name not in ("customer_id", "churn", *NUMERIC_COLUMNS)
]

# Services that need an internet connection. Having no connection counts as not having the service.
ADD_ON_COLUMNS = [
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
]
ADD_ON_REPLACEMENTS = {"No internet service": "No"}


def clean_subscribers(subscribers: DataFrame) -> DataFrame:
    """Cast charges to finite doubles, drop rows without total charges, and normalise the add-on categories."""
    billed_df = cast_to_doubles(subscribers, CHARGE_COLUMNS).dropna(
        subset="total_charges"
    )
    return billed_df.replace(ADD_ON_REPLACEMENTS, subset=ADD_ON_COLUMNS)


def has_known_churn() -> Column:
    """Check that churn is exactly 'Yes' or 'No'. Other spellings, such as 'yes', count as unknown."""
    return col("churn").isin(*CLASSES)


def filter_trainable_rows(
    cleaned_df: DataFrame, required_columns: list[str] = CHARGE_COLUMNS
) -> DataFrame:
    """Keep cleaned rows with a known churn value and no nulls in ``required_columns``."""
    return cleaned_df.filter(has_known_churn()).dropna(
        subset=[name for name in required_columns if name != "total_charges"]
    )


def with_churn_label(df: DataFrame) -> DataFrame:
    """Add ``label``: 1 for churned customers, 0 for retained customers."""
    return df.withColumn("label", (col("churn") == "Yes").cast("int"))


def read_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_subscribers(read_table(spark, data_dir, "subscribers"))
