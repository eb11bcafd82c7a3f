"""Base classes and helpers for checkpointed streaming jobs that can be restarted safely."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitloom.execution import cached
from fitloom.sources.stored import KeyedTable, StoredTable
from fitloom.sources.tables import create_local_table


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    On restart, Spark replays the last uncommitted micro-batch, so every job's writes must be
    idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations, output mode and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval`` such as '1 minute', or ``availableNow`` if omitted."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the query, block until it terminates and return the result."""
        query = self.start(stream_df, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class DeduplicatingStreamJob(StreamJob):
    """Add each row to a table exactly once, regardless of late or duplicate delivery.

    A watermark would drop late rows, and without one Spark's state would grow unbounded on the
    executors, so seen keys are tracked in a Parquet table instead. That table is sorted by the
    first-arrival time, ``received_at``, which duplicates share. Rows above its high-water mark are
    always new; for the rest, only the Parquet pages covering their arrival times are read.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, table: StoredTable):
        super().__init__(spark, folder)
        self.key = key
        self.table = table
        self.seen = StoredTable(spark, f"{folder}/seen", sorted_by="arrival")

    @abstractmethod
    def measure(self, df: DataFrame) -> DataFrame:
        """Project each row to its key and any values the job needs. Only these are shuffled for deduplication."""

    def summarise(self, measures_df: DataFrame) -> DataFrame:
        """Convert the deduplicated output of ``measure`` into the rows to append to the table."""
        return measures_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        empty_df = create_local_table(self.spark, [], stream_df.schema.toDDL())
        self.table.create(self.summarise(self.measure(empty_df)).schema)
        return stream_df.writeStream.foreachBatch(self._take_in)

    def result(self) -> DataFrame:
        return self.table.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the seen keys last, so a replayed batch does not drop its unwritten rows as duplicates.
        keys_df = batch_df.select(self.key, unix_micros("received_at").alias("arrival"))
        high_water_mark = lit(self.seen.notes().get("newest_arrival")).cast("bigint")
        if is_new_batch(self.table, batch_id):
            deduplicated_df = self.measure(batch_df).distinct()
            with ExitStack() as stack:
                if self.seen.exists():
                    candidate_keys = stack.enter_context(
                        cached(
                            keys_df.filter(col("arrival") <= high_water_mark).distinct()
                        )
                    )
                    duplicate_keys = stack.enter_context(
                        cached(self.seen.look_up(candidate_keys))
                    )
                    deduplicated_df = deduplicated_df.join(
                        duplicate_keys, self.key, "left_anti"
                    )
                self.table.append(self.summarise(deduplicated_df), batch_id=batch_id)
        if is_new_batch(self.seen, batch_id):
            (max_arrival,) = keys_df.agg(
                greatest(F.max("arrival"), high_water_mark)
            ).first()
            self.seen.append(
                keys_df.distinct(), batch_id=batch_id, newest_arrival=max_arrival
            )


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return True if the batch is not yet committed to the table. Each write must record its ``batch_id``."""
    return table.notes().get("batch_id", -1) < batch_id


def open_counts_table(
    spark: SparkSession, path: str, group: Sequence[str], max_parts: int = 1
) -> KeyedTable:
    """Open a table with one row per group, whose non-key columns are summed across batches.

    By default, each batch rewrites the table with updated totals. Increase ``max_parts`` for
    high-cardinality grouping keys.
    """
    return KeyedTable(spark, path, partial(_sum_counts, group=group), max_parts)


def _sum_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in group)
    )
