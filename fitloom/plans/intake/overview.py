"""Preview and profile the three datasets, or any other input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.execution import run_concurrently, staged
from fitloom.operators.profiling import schema_overview, raw_profile
from fitloom.report import PREVIEW_ROWS, Report
from fitloom.sources.inputs import read_raw_input
from fitloom.sources.tables import table_path

DATASETS = ("subscribers", "cars", "tweets")


def describe_input(
    spark: SparkSession,
    location: str,
    input_format: str = "parquet",
    report: Report | None = None,
    sentinel: str = "?",
) -> DataFrame:
    """Preview any input and profile all its columns. The types of CSV columns are inferred."""
    report = report or Report()
    raw_df = read_raw_input(spark, location, input_format)
    report.preview("First rows", raw_df)
    report.schema("Schema", raw_df)
    columnar_df = staged(raw_df) if input_format == "csv" else raw_df
    report.value("Rows", columnar_df.count())
    return raw_profile(columnar_df, raw_df.columns, sentinel)


def dataset_overview(
    spark: SparkSession, data_dir: str, report: Report | None = None
) -> DataFrame:
    """Return the stored type and null count of every column, and report a five-row preview of each table."""
    dfs = run_concurrently(
        spark, lambda name: spark.read.parquet(table_path(data_dir, name)), DATASETS
    )
    tables = dict(zip(DATASETS, dfs))
    (report or Report()).tables(
        {f"First rows of {name}": df.limit(PREVIEW_ROWS) for name, df in tables.items()}
    )
    overviews = [
        schema_overview(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, overviews)
