"""Batch and streaming readers for CSV files with headers in a landing folder.

Each input is either a single file or a ``file_name=<name>.parts`` folder of part files that each
start with the header. Producers use the latter for files too large for one machine to write.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)

from fitloom.execution import staged
from fitloom.functions.delimited import is_blank, split_fields, strip_carriage_return
from fitloom.functions.numbers import parse_decimal, parse_integer
from fitloom.operators.skew import lookup_join
from fitloom.sources.schemas import Schema
from fitloom.sources.tables import MAX_FILES_PER_BATCH

PARTS_SUFFIX = ".parts"

# Streaming reads cannot number lines, so they rely on Spark's CSV reader to skip headers. Setting
# every special character to a line feed makes it return the other lines unsplit, even if malformed.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "recursiveFileLookup": True,
    **dict.fromkeys(("lineSep", "sep", "quote", "escape"), "\n"),
}


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read one typed row per data line: ``file_name``, the schema's columns and a ``malformed`` flag."""
    return parse_rows(read_fields(spark, path), schema)


def explore_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of unknown schema, taking names from the header and inferring types in an extra scan."""
    return spark.read.options(
        header=True, inferSchema=True, mode="PERMISSIVE", escape='"'
    ).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``file_name`` (the file URI), 1-based ``line_no`` and ``raw_line``.

    Large files are split into blocks, and each task numbers its own rows. These row IDs are
    materialized to keep them stable, then offset by the line counts of the file's preceding blocks.
    """
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path)
    with_metadata = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
    )
    indexed_lines = staged(
        with_metadata.toDF("file_name", "block_start", "counter", "raw_line")
    )
    keyed_lines = indexed_lines.withColumn(
        "block", concat_ws(" ", "file_name", "block_start")
    )

    block_stats = keyed_lines.groupBy("block", "file_name", "block_start").agg(
        count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    block_offsets = staged(
        block_stats.select("block", (last_line_no - col("last_counter")).alias("shift"))
    )
    line_no = (col("counter") + col("shift")).alias("line_no")
    return lookup_join(keyed_lines, block_offsets, "block").select(
        "file_name", line_no, "raw_line"
    )


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``file_name`` and a ``fields`` array, skipping headers and empty or space-only lines."""
    lines = read_lines(spark, path).withColumn(
        "line", strip_carriage_return(col("raw_line"))
    )
    return _fields(
        lines.filter((col("line_no") > 1) & ~is_blank(col("line"))),
        col("file_name"),
        col("line"),
    )


def stream_fields(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream ``read_fields`` rows, reading each file once. Lines of only control characters are also skipped."""
    reader = spark.readStream.schema("line string").options(**_WHOLE_LINE_OPTIONS)
    lines = reader.option("maxFilesPerTrigger", files_per_batch).csv(path)
    return _fields(
        lines, col("_metadata.file_path"), strip_carriage_return(col("line"))
    )


def parse_rows(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``fields`` into the schema's columns by position, keeping malformed rows.

    Empty, missing and unparsable fields become null, and extra fields are ignored. A row is flagged
    ``malformed`` if its field count differs from the schema or a non-empty numeric field fails to parse.
    """
    raw_fields = {name: get("fields", position) for position, name in enumerate(schema)}
    parsed_columns = [
        parse_field(raw_fields[name], data_type).alias(name)
        for name, data_type in schema.items()
    ]
    is_malformed = size("fields") != len(schema)
    for name, data_type in schema.items():
        if data_type != "string":
            is_malformed |= isnull(name) & (raw_fields[name] != "")
    return lines.select("file_name", "fields", *parsed_columns).select(
        "file_name", *schema, is_malformed.alias("malformed")
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    return (
        parse_decimal(text) if data_type == "double" else parse_integer(text, data_type)
    )


def _fields(lines: DataFrame, file_uri: Column, line: Column) -> DataFrame:
    return lines.select(
        _extract_file_name(file_uri).alias("file_name"),
        split_fields(line).alias("fields"),
    )


def _extract_file_name(file_uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return when(
            text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
        ).otherwise(text)

    # Folder names are percent-encoded twice: as a partition value, and again as part of a URI.
    folder_name = substring_index(
        substring_index(file_uri, "/file_name=", -1), f"{PARTS_SUFFIX}/", 1
    )
    file_name = substring_index(file_uri, "/", -1)
    return when(
        file_uri.contains("/file_name="), percent_decode(percent_decode(folder_name))
    ).otherwise(percent_decode(file_name))
