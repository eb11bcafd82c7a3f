"""Helpers for processing partitions in Python with bounded memory and materialising intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.execution import staged

Item = TypeVar("Item")

READ_BATCH_ROWS = 256
OUTPUT_BATCH_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 512
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return staged(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def batch_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each once its total weight reaches or exceeds ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_func(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, READ_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, READ_BATCH_ROWS).columns
                )
            )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of row tuples, transferring data as Arrow batches.

    Invalid UTF-8 in string columns is replaced with U+FFFD, because Python cannot decode it.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    text_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if field.type in (pa.string(), pa.binary())
    ]

    def estimate_row_bytes(row: tuple) -> int:
        return ROW_OVERHEAD_BYTES + sum(len(row[index] or "") for index in text_indices)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batch_by_weight(
            func(iter_row_tuples(batches)), estimate_row_bytes, OUTPUT_BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    valid_utf8_columns = {
        name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(valid_utf8_columns).mapInArrow(
        process_partition, spark_schema
    )
