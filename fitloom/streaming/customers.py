"""Streaming jobs for customer updates: churn risk scoring and the churn-by-contract crosstab.

Neither job uses Spark's state store. Each micro-batch is deduplicated to one row per customer and
upserted by version, so stale and duplicate updates never override newer records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from fitloom.execution import cached
from fitloom.functions.numbers import parse_decimal
from fitloom.operators.crosstabs import as_category
from fitloom.operators.forest import Forest
from fitloom.plans.churn.models import train_and_save_risk_model, with_churn_probability
from fitloom.plans.churn.prepare import CHARGE_COLUMNS, read_cleaned_subscribers
from fitloom.plans.churn.updates import (
    VERSION_SCHEMA,
    to_customer_states,
    current_states,
)
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.stored import KeyedTable, StoredTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.job import StreamJob, is_new_batch

CROSSTAB_KEYS = ["contract", "churn"]


class RiskScoring(StreamJob):
    """Maintain each updated customer's churn probability, based on their latest update."""

    def __init__(self, spark: SparkSession, folder: str, model: Forest):
        super().__init__(spark, folder)
        self.model = model
        self.table = KeyedTable(spark, f"{folder}/table", current_states)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        key_columns = ["customer_id", "changed_at", "update_id"]
        scores_df = with_churn_probability(
            stream_df.select(*key_columns, *CHARGE_COLUMNS), self.model
        ).select(*key_columns, "scored", "probability")
        self.table.create(scores_df.schema)
        return scores_df.writeStream.foreachBatch(
            lambda batch_df, _: self.table.append(current_states(batch_df))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("changed_at")


class ContractCrosstab(StreamJob):
    """Maintain counts of billed customers by contract and churn value.

    A second table stores each customer's cell assignment, sorted by a hash of the customer ID. Each
    micro-batch reads only the Parquet pages containing its customers, decrements their old cells and
    increments their new ones. Other customers are not recounted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.placements = KeyedTable(
            spark, f"{folder}/placements", current_states, sorted_by="id_hash"
        )
        self.table = StoredTable(spark, f"{folder}/table")

    def start_from(self, subscribers: DataFrame) -> None:
        """Initialize the crosstab from the extract if it does not exist. Must be called before the stream starts."""
        if not self.table.exists():
            assignments = self.placements.replace(
                current_states(_to_cell_assignments(subscribers))
            )
            self.table.replace(_sum_cell_deltas(_to_cell_deltas(assignments, 1)))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _to_cell_assignments(stream_df).writeStream.foreachBatch(self._move)

    def result(self) -> DataFrame:
        return self.table.read()

    def _move(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the crosstab first, tagged with the batch ID, to keep replays idempotent: either the
        # crosstab is already updated, or the cell assignments are still in their pre-batch state.
        with cached(current_states(batch_df)) as updates_df:
            if is_new_batch(self.table, batch_id):
                with cached(
                    self.placements.look_up(updates_df.select("customer_id", "id_hash"))
                ) as previous_df:
                    current_df = current_states(previous_df.unionByName(updates_df))
                    counts_and_deltas = (
                        self.table.read()
                        .unionByName(_to_cell_deltas(previous_df, -1))
                        .unionByName(_to_cell_deltas(current_df, 1))
                    )
                    self.table.replace(
                        _sum_cell_deltas(counts_and_deltas), batch_id=batch_id
                    )
            self.placements.append(updates_df)


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score churn risk for streaming customer updates, using a forest trained once before the first batch.

    Returns one row per updated customer, based on their latest update. Out-of-order updates do not
    override newer ones.
    """
    folder = f"{resolve_job_folder(spark, output_dir)}/churn_risks"
    if Journal(spark, f"{folder}/model").latest() is None:
        train_and_save_risk_model(
            read_cleaned_subscribers(spark, data_dir), f"{folder}/model"
        )
    job = RiskScoring(spark, folder, Forest.load(spark, f"{folder}/model"))
    return job.run(stream_table(spark, data_dir, "subscriber_updates"), interval)


def stream_churn_crosstab(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Build the churn-by-contract crosstab from the subscriber extract and apply streaming updates.

    Each customer with valid total charges is counted once, based on their latest state. Cells whose
    count falls to zero are dropped.
    """
    job = ContractCrosstab(
        spark, f"{resolve_job_folder(spark, output_dir)}/contract_crosstab"
    )
    job.start_from(read_table(spark, data_dir, "subscribers"))
    return job.run(stream_table(spark, data_dir, "subscriber_updates"), interval)


def _to_cell_assignments(df: DataFrame) -> DataFrame:
    is_billed = parse_decimal(col("total_charges")).isNotNull().alias("billed")
    cell_columns = [as_category(name).alias(name) for name in CROSSTAB_KEYS]
    return to_customer_states(df).select(
        "customer_id",
        xxhash64("customer_id").alias("id_hash"),
        *VERSION_SCHEMA,
        *cell_columns,
        is_billed,
    )


def _to_cell_deltas(assignments: DataFrame, delta: int) -> DataFrame:
    return assignments.filter("billed").select(
        *CROSSTAB_KEYS, lit(delta).alias("customers")
    )


def _sum_cell_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*CROSSTAB_KEYS)
        .agg(F.sum("customers").alias("customers"))
        .filter(col("customers") != 0)
    )
