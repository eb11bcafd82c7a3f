"""Helpers for document tables, which may have null or duplicate ids and arbitrarily named extra columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
)

from fitloom.execution import spread
from fitloom.llm.tasks import stored
from fitloom.sources.tables import table_path

MAX_BROADCAST_SERIALS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(column_name: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text``, partitioned for expensive per-row processing."""
    return spread(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_or_empty("text").alias("text"),
        )
    )


@dataclass(frozen=True)
class Corpus:
    """A document table that pairs each input ``row`` with a unique surrogate key, ``serial``.

    Serials increase with ``doc_id``. Rows that share an id are treated as separate documents,
    ordered by the SHA-256 of their text. Rows with a null id sort last.
    """

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Use ``doc_id`` as the serial if one scan shows it is unique and non-null; otherwise sort and number rows."""
        rows = docs.select(struct("*").alias("row"))
        row_count, distinct_id_count = docs.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            return cls(rows.withColumn("serial", col("row.doc_id").cast("long")))
        sort_keys = (
            asc_nulls_last("row.doc_id"),
            sha2(text_or_empty("row.text"), 256),
            "arrival",
        )
        sorted_rows = rows.withColumn("arrival", spark_partition_id()).orderBy(
            *sort_keys
        )
        return cls(
            stored(
                sorted_rows.select("row", monotonically_increasing_id().alias("serial"))
            )
        )

    def texts(self) -> DataFrame:
        """Return ``serial``, ``doc_id`` and non-null ``text`` for each document."""
        doc_id = col("row.doc_id").cast("long").alias("doc_id")
        return spread(
            self.rows.select("serial", doc_id, text_or_empty("row.text").alias("text")),
            key=["serial"],
        )

    def texts_of(self, selected_docs: DataFrame) -> DataFrame:
        """Return ``texts`` filtered to the documents whose serial appears in ``selected_docs``."""
        return self.texts().join(_with_serial_ids(selected_docs), "serial", "left_semi")

    def without(self, excluded_docs: DataFrame) -> DataFrame:
        """Return the input rows whose serial is not in ``excluded_docs``, with their original columns."""
        return self.rows.join(
            _with_serial_ids(excluded_docs), "serial", "left_anti"
        ).select("row.*")


def _with_serial_ids(df: DataFrame) -> DataFrame:
    """Select and count the serials. Small sets are broadcast to avoid shuffling text; others use a shuffle join."""
    serials = stored(df.select("serial"))
    return broadcast(serials) if serials.count() <= MAX_BROADCAST_SERIALS else serials
