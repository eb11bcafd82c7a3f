"""Readers for job input from user-specified files or catalog tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fitloom.execution import staged
from fitloom.operators.csv_columns import align_fields_by_header
from fitloom.operators.ordered import running_totals
from fitloom.operators.skew import lookup_join
from fitloom.report import Report
from fitloom.sources.csv_files import explore_csv, read_lines, parse_field
from fitloom.sources.schemas import CSV_LAYOUTS, TABLE_SCHEMAS

INPUT_FORMATS = ("parquet", "csv", "table")


def read_raw_input(
    spark: SparkSession, location: str, input_format: str = "parquet"
) -> DataFrame:
    """Read Parquet files, CSV files with headers or a catalog table without enforcing a schema."""
    readers = {
        "parquet": spark.read.parquet,
        "csv": partial(explore_csv, spark),
        "table": spark.table,
    }
    if input_format not in readers:
        raise ValueError(
            f"Unknown input format {input_format!r}; choose one of {INPUT_FORMATS}."
        )
    return readers[input_format](location)


def read_input(
    spark: SparkSession, dataset: str, location: str, input_format: str, report: Report
) -> DataFrame:
    """Read a known dataset's declared columns. CSV fields are mapped by header name, without schema inference."""
    if input_format == "csv":
        return _parse_and_assign_ids(
            read_by_header(spark, dataset, location, report), dataset
        )
    return read_raw_input(spark, location, input_format).select(*TABLE_SCHEMAS[dataset])


def read_by_header(
    spark: SparkSession, dataset: str, location: str, report: Report
) -> DataFrame:
    """Read a dataset's files with ``align_fields_by_header``, allowing column order to vary by file."""
    return align_fields_by_header(
        read_lines(spark, location).withColumn("dataset", lit(dataset)),
        CSV_LAYOUTS,
        report,
    )


def _parse_and_assign_ids(records: DataFrame, dataset: str) -> DataFrame:
    """Parse records into the table schema and materialize them so later passes do not reparse the text.

    Records without an ID get a surrogate key: their cumulative line number across files sorted by
    name, negated if the files also have an ID column. IDs are thus independent of how files were read.
    """
    file_stats = records.groupBy("file_name").agg(F.max("line_no").alias("last_line"))
    line_totals = running_totals(
        file_stats, [], [col("file_name")], {"lines": col("last_line")}
    )
    file_offsets = staged(
        line_totals.select(
            "file_name", (col("running_lines") - col("last_line")).alias("lines_before")
        )
    )

    csv_schema = CSV_LAYOUTS[dataset].columns
    id_column = next(iter(TABLE_SCHEMAS[dataset]))
    parsed_columns = {
        name: parse_field(col("fields")[position], csv_schema[name])
        for position, name in enumerate(csv_schema)
    }
    global_line_no = col("lines_before") + col("line_no")
    parsed_columns[id_column] = (
        coalesce(parsed_columns[id_column], -global_line_no)
        if id_column in parsed_columns
        else global_line_no
    )
    return staged(
        lookup_join(records, file_offsets, "file_name")
        .withColumns(parsed_columns)
        .select(*TABLE_SCHEMAS[dataset])
    )
