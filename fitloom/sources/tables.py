"""Readers for input tables, stored as ``<name>.parquet`` files or folders under one data folder."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.sources.schemas import TABLE_SCHEMAS, to_ddl

MAX_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of both existing and newly added files."""
    # A streaming source path must be a folder or a glob. A glob also matches single-file tables.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(escaped_dir, "{" + name + "}"))


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model weights. Reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
