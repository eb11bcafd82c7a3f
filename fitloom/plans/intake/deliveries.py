"""Load incoming CSV files with headers into typed tables, and validate their archived raw lines."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import csv_checks
from fitloom.operators.csv_columns import align_fields_by_header
from fitloom.report import Report
from fitloom.sources.csv_files import read_csv
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.inputs import read_by_header
from fitloom.sources.schemas import CSV_LAYOUTS
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table


def load_deliveries(
    spark: SparkSession, dataset: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of 'subscribers', 'cars' or 'tweets' files into a typed table and return its rows.

    Malformed lines are kept, with nulls and the ``malformed`` flag, to avoid silent data loss.
    Each load overwrites the table, so reruns are idempotent.
    """
    df = read_csv(spark, csv_dir, CSV_LAYOUTS[dataset].columns)
    return StoredTable(
        spark, f"{resolve_job_folder(spark, output_dir)}/{dataset}"
    ).replace(df)


def load_by_header(
    spark: SparkSession, dataset: str, csv_dir: str, report: Report | None = None
) -> DataFrame:
    """Read a directory of CSV files, matching columns by header name rather than position.

    Returns one row per data line, with each expected column as a string. Each file's missing and unknown
    columns and all malformed lines are reported.
    """
    return read_by_header(spark, dataset, csv_dir, report or Report())


def csv_load_by_header(
    spark: SparkSession, data_dir: str, report: Report | None = None
) -> DataFrame:
    """Parse each archived file by header name, to handle reordered, extra or missing columns.

    Returns one row per data line, with its ``fields`` in the dataset's expected order, the
    ``missing_columns`` of its file, and a ``malformed`` flag.
    """
    return align_fields_by_header(
        read_table(spark, data_dir, "csv_lines"), CSV_LAYOUTS, report or Report()
    )


def csv_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file against its expected header and field count, and quarantine malformed lines.

    Returns one row per file, with line counts by type. Repeated headers and lines with too few or too
    many fields are written to ``quarantined_lines``, with their location and rejection reason.
    """
    lines_df = read_table(spark, data_dir, "csv_lines")
    quarantine_table = StoredTable(
        spark, f"{resolve_job_folder(spark, output_dir)}/quarantined_lines"
    )
    quarantine_table.replace(csv_checks.find_malformed_lines(lines_df, CSV_LAYOUTS))
    return csv_checks.summarise_files(lines_df, CSV_LAYOUTS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all its values, showing where a sentinel forces a numeric column to string.

    Returns one row per file and header field, with the narrowest of int, bigint, double and string that
    fits all its non-empty (``filled``) values.
    """
    return csv_checks.infer_column_types(read_table(spark, data_dir, "csv_lines"))
