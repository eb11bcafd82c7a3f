"""Exploratory queries on the car features and their preprocessing for clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnull

from fitloom.operators import profiling
from fitloom.operators.cleaning import impute_mean, cast_to_doubles
from fitloom.plans.cars.prepare import MISSING_VALUE_SENTINEL, CarPoints
from fitloom.sources.schemas import CAR_SCHEMA, CAR_FEATURES
from fitloom.sources.tables import read_table


def column_profile(cars: DataFrame) -> DataFrame:
    """Profile the raw measurement columns and the car name."""
    profile_df = profiling.raw_profile(
        cars, list(CAR_SCHEMA), MISSING_VALUE_SENTINEL
    ).withColumnRenamed("sentinels", "question_marks")
    count_columns = ["n", "numbers", "question_marks"]
    range_columns = ["min_value", "max_value", "min_text", "max_text"]
    return profile_df.select(
        "column_name", *count_columns, "mean", "stddev", *range_columns
    )


def car_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric and string statistics per raw column, including the count of missing-horsepower sentinels.

    ``n`` counts non-null values. ``numbers`` counts the finite numeric values used for the mean,
    standard deviation and range. ``min_text`` and ``max_text`` are set for string columns only.
    """
    return column_profile(read_table(spark, data_dir, "cars"))


def car_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the seven features to identify redundant ones.

    Returns one row per pair, computed over the ``n`` cars that have both values. No imputation is applied.
    """
    return profiling.correlations(read_table(spark, data_dir, "cars"), CAR_FEATURES)


def car_impute_horsepower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each car's horsepower to double and impute missing values with the mean."""
    cars_df = cast_to_doubles(read_table(spark, data_dir, "cars"), ["horsepower"])
    flagged_df = cars_df.select(
        "car_id", "horsepower", isnull("horsepower").alias("was_missing")
    )
    return impute_mean(flagged_df, ["horsepower"])


def car_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained car's vector of seven features, scaled to unit standard deviation."""
    cars = CarPoints.read(spark, data_dir)
    return cars.rows.select("car_id", array(*cars.axes).alias("features"))
