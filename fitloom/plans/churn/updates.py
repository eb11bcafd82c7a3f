"""Maintain the current state of each customer, handling late, duplicate and out-of-order updates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit, xxhash64

from fitloom.execution import collect_bounded
from fitloom.functions.times import period_index, period_start
from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.drift import categorical_drift, numeric_drift
from fitloom.operators.ordered import latest_per_key
from fitloom.plans.churn.prepare import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    CHARGE_COLUMNS,
)
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.stored import KeyedTable, StoredTable
from fitloom.sources.tables import read_table

# Ordering columns for picking a customer's latest state. Extract rows lack the first two, so any update supersedes them.
VERSION_SCHEMA = {
    "changed_at": "timestamp",
    "update_id": "bigint",
    "record_id": "bigint",
}
ATTRIBUTE_COLUMNS = tuple(name for name in CUSTOMER_SCHEMA if name != "customer_id")
DELIVERY_PERIOD = timedelta(days=7)
MAX_DELIVERIES = 100_000


def to_customer_states(df: DataFrame) -> DataFrame:
    """Align extract rows or updates to a common schema of version columns and customer attributes."""
    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in VERSION_SCHEMA.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(*VERSION_SCHEMA, *CUSTOMER_SCHEMA)


def current_states(states: DataFrame) -> DataFrame:
    """Return the latest record for each non-null customer id, without merging attributes across versions."""
    version_columns = [name for name in VERSION_SCHEMA if name in states.columns]
    # A customer is new only if none of their records comes from the extract, regardless of which is latest.
    aggregates = {"is_new": bool_and("is_new")} if "is_new" in states.columns else None
    return latest_per_key(
        states.filter(isnotnull("customer_id")),
        ["customer_id"],
        version_columns,
        aggregates,
    )


class CustomerTable:
    """Persisted table of current customer states, with all attributes and with charges cast to doubles."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, current_states)

    def start_from(self, subscribers: DataFrame) -> None:
        """Load the extract, unless the table exists already."""
        if not self._table.exists():
            self._table.replace(self._changes(subscribers, is_new=False), deliveries={})

    def merge(self, updates: DataFrame, period: timedelta = DELIVERY_PERIOD) -> None:
        """Upsert the updates in batches, one per period of ``received_at``.

        Each processed batch's fingerprint is stored in the table metadata, so a rerun skips unchanged
        batches and resumes after an interruption. Reprocessing a batch is idempotent.
        """
        received_at = col("received_at")
        fingerprint_expr = F.sum(xxhash64("update_id").cast("decimal(38,0)")).cast(
            "string"
        )
        fingerprints_df = updates.groupBy(period_index(received_at, period)).agg(
            fingerprint_expr
        )
        batches = sorted(collect_bounded(fingerprints_df, MAX_DELIVERIES, "deliveries"))
        processed_batches = self._table.notes().get("deliveries", {})
        pending_batches = [
            (batch_id, fingerprint)
            for batch_id, fingerprint in batches
            if processed_batches.get(str(batch_id)) != fingerprint
        ]

        for batch_id, fingerprint in pending_batches:
            start, end = (
                period_start(lit(bound), period) for bound in (batch_id, batch_id + 1)
            )
            processed_batches[str(batch_id)] = fingerprint
            changes_df = self._changes(
                updates.filter((received_at >= start) & (received_at < end)),
                is_new=True,
            )
            self._table.append(changes_df, deliveries=processed_batches)

    def read(self, attributes: Sequence[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
        """Return each customer's id, current ``update_id``, ``is_new`` (not in the extract) and the given attributes."""
        current_df = self._table.select(
            "customer_id", *VERSION_SCHEMA, "is_new", *attributes
        )
        return current_df.select("customer_id", "update_id", "is_new", *attributes)

    @staticmethod
    def _changes(df: DataFrame, is_new: bool) -> DataFrame:
        return cast_to_doubles(
            current_states(to_customer_states(df)), CHARGE_COLUMNS
        ).withColumn("is_new", lit(is_new))


def churn_merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all updates into the customer table, quarantining rows with a null customer id.

    Returns one row per customer: their latest update (ties go to the highest update id), or their last
    extract row if they have no updates. That record is used in full, including nulls. A rerun with the
    same ``output_dir`` processes only new or changed batches.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    updates = read_table(spark, data_dir, "subscriber_updates")

    missing_id_df = (
        to_customer_states(subscribers)
        .unionByName(to_customer_states(updates))
        .filter(isnull("customer_id"))
    )
    StoredTable(spark, f"{job_dir}/rows_without_customer").replace(
        missing_id_df.distinct()
    )

    customer_table = CustomerTable(spark, f"{job_dir}/customers")
    customer_table.start_from(subscribers)
    customer_table.merge(updates)
    return customer_table.read(["tenure", "contract", *CHARGE_COLUMNS, "churn"])


def churn_update_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each raw attribute between the extract and the updates, to decide when to retrain.

    Returns one row per attribute, with the ``measure`` used for its type and a ``distance`` from 0 to 1.
    Updates are deduplicated first.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    updates = read_table(spark, data_dir, "subscriber_updates")
    categorical_drift_df = categorical_drift(
        subscribers,
        updates.select("update_id", *CATEGORICAL_COLUMNS).distinct(),
        CATEGORICAL_COLUMNS,
    )
    numeric_drift_df = numeric_drift(
        subscribers,
        updates.select("update_id", *NUMERIC_COLUMNS).distinct(),
        NUMERIC_COLUMNS,
    )
    return categorical_drift_df.union(numeric_drift_df)
