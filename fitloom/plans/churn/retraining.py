"""Retrain the churn model on newer customer states and select the old or new model by out-of-time validation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.execution import run_concurrently, spread, staged
from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.evaluation import accuracy_metrics, confusion_counts
from fitloom.operators.forest import ForestTrainer
from fitloom.plans.churn.models import risk_trainer
from fitloom.plans.churn.prepare import (
    CHARGE_COLUMNS,
    clean_subscribers,
    filter_trainable_rows,
    with_churn_label,
)
from fitloom.plans.churn.updates import (
    VERSION_SCHEMA,
    to_customer_states,
    current_states,
)
from fitloom.report import Report
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.tables import read_table

CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)


def churn_retraining_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    output_dir: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Compare a model trained on the extract with one trained on the latest pre-cutoff states, and save the better.

    Returns both churn probabilities for each distinct usable update at or after the cutoff. These updates
    are held out from both models. The selected model is saved as ``churn_model``; the old one is selected
    only if it makes strictly more correct predictions. A timezone-naive cutoff is treated as UTC.
    """
    subscribers, updates = (
        read_table(spark, data_dir, name)
        for name in ("subscribers", "subscriber_updates")
    )
    is_before_cutoff = col("changed_at") < cutoff.replace(
        tzinfo=cutoff.tzinfo or timezone.utc
    )
    history_df = to_customer_states(subscribers).unionByName(
        to_customer_states(updates.filter(is_before_cutoff))
    )
    latest_df = current_states(
        history_df.select("customer_id", *VERSION_SCHEMA, *CHARGE_COLUMNS, "churn")
    )
    billed_df = staged(
        cast_to_doubles(latest_df, CHARGE_COLUMNS).dropna(subset="total_charges")
    )

    trainers = {
        "old": risk_trainer(clean_subscribers(subscribers)),
        "new": risk_trainer(billed_df, "customer_id"),
    }
    forests = dict(
        zip(
            trainers,
            run_concurrently(
                spark, ForestTrainer.fit, trainers.values(), trainers["old"].tasks
            ),
        )
    )

    holdout_df = spread(
        filter_trainable_rows(clean_subscribers(updates.filter(~is_before_cutoff)))
        .select("update_id", "churn", *CHARGE_COLUMNS)
        .distinct()
    )
    for name, forest in forests.items():
        holdout_df = forest.score(holdout_df, prefix=f"{name}_").withColumnRenamed(
            f"{name}_prediction", name
        )
    scored_df = staged(with_churn_label(holdout_df))

    confusion_df = confusion_counts(
        scored_df.unpivot("label", list(forests), "model", "prediction"), ["model"]
    )
    metrics_df = accuracy_metrics(confusion_df, ["model"])
    metric_rows = sorted(metrics_df.collect())
    correct_counts = {row.model: row.correct for row in metric_rows}
    best_model_name = (
        "old" if correct_counts.get("old", 0) > correct_counts.get("new", 0) else "new"
    )
    forests[best_model_name].save(
        spark, f"{resolve_job_folder(spark, output_dir)}/churn_model"
    )

    report = report or Report()
    report.rows(
        "Confusion counts and accuracy on the later updates",
        metrics_df.columns,
        metric_rows,
    )
    report.value("Model kept", best_model_name)
    usable_states_col = (
        lit(trainers["new"].row_count).cast("bigint").alias("usable_states")
    )
    best_model_col = lit(best_model_name).alias("kept_model")
    return scored_df.select(
        "update_id",
        "churn",
        usable_states_col,
        "old_probability",
        "new_probability",
        best_model_col,
    )
