"""Spark execution helpers for partitioning, caching, checkpointing and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, octet_length, zeroifnull

from fitloom.functions.literals import quote_identifier
from fitloom.sources.folders import (
    get_folder_size,
    new_scratch_folder,
    resolve_shared_folder,
)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
QUEUED_TASKS_PER_CORE = 4
SMALL_SCAN_BYTES_PER_CORE = 128 * 2**20
# Round training task counts to this multiple to match typical core counts and avoid a mostly idle final wave.
TASK_COUNT_STEP = 8
MAX_TRAINING_TASKS = 50_000


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a parameter table to the driver. Raise ``ValueError`` rather than truncate above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"There are more than {limit:,} {description}, too many to send to every task."
        )
    return collected


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet. Loses partitioning, but is smaller and faster to read than ``checkpoint`` at scale."""
    staging_dir = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost blocks are recomputed.

    The cache is populated eagerly so that concurrent jobs do not each compute it and joins have size statistics.
    """
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Repartition a small scan evenly across all cores before expensive per-row work.

    Inputs with enough files or bytes to saturate the cluster are returned without a shuffle. A unique
    ``key`` makes the row order deterministic across task retries.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return rows
    if (
        sum(get_folder_size(spark, unquote(file)) for file in files)
        > cores * SMALL_SCAN_BYTES_PER_CORE
    ):
        return rows
    return (
        repartition_deterministically(rows, key, cores)
        if key
        else rows.repartition(cores)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of strings, numbers and numeric arrays in a single pass."""
    sizes = [
        octet_length(quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    sizes += [
        8 * array_size(quote_identifier(name))
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(map(zeroifnull, sizes), lit(8 * (len(rows.columns) + 2)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_partition_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the partition count needed to stay within ``bytes_per_task``, with at least one per core.

    The session's shuffle partition count is fixed, so the memory a task needs to hash or sort a
    partition grows with the input. This function scans ``rows``, so materialize it first.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(rows) / bytes_per_task),
    )


@dataclass(frozen=True)
class PartitionRowLimits:
    """Target minimum (``least``) and maximum (``most``) rows per partition for model training."""

    least: int
    most: int

    def tasks_for(self, row_count: int, wave: int = TASK_COUNT_STEP) -> int:
        """Return the training task count, filling each wave of tasks before adding another.

        Extra tasks are costly because each sends statistics for the whole model on every iteration.
        Training that uses no randomness can pass the cluster's core count as ``wave``.
        """
        required_tasks = wave * math.ceil(row_count / (self.most * wave))
        return max(1, min(row_count // self.least, required_tasks, MAX_TRAINING_TASKS))


def repartition_deterministically(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition and sort by a unique key so that the layout depends only on the data.

    Spark ML's random draws depend on partition and row position, so a seed alone does not make a model
    reproducible. This layout is independent of input files, cluster size and task retries.
    """
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_job: int = 1,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Jobs with enough tasks to saturate the cluster run sequentially, since running them together
    would only make them compete for cache memory.
    """
    job_slots = (
        QUEUED_TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(tasks_per_job, 1)
    )
    pool = ThreadPoolExecutor(min(max(job_slots, 1), MAX_CONCURRENT_JOBS))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
