"""End-to-end churn job: profile and clean the extract, train a random forest, and evaluate it on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.execution import cached, spread, staged
from fitloom.operators import profiling
from fitloom.operators.crosstabs import crosstabs
from fitloom.operators.encoding import CategoryEncoder
from fitloom.operators.forest import ForestTrainer
from fitloom.operators.scaling import ColumnScaler
from fitloom.operators.splitting import training_rows, with_split
from fitloom.plans.churn import explore
from fitloom.plans.churn.features import FEATURES, feature_table, with_model_columns
from fitloom.plans.churn.models import PREDICTION_COLUMNS, held_out_accuracy
from fitloom.plans.churn.prepare import (
    CHARGE_COLUMNS,
    clean_subscribers,
    filter_trainable_rows,
)
from fitloom.report import Report
from fitloom.sources.inputs import read_input
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.tables import table_path


def run_churn_job(
    spark: SparkSession,
    location: str,
    input_format: str = "parquet",
    report: Report | None = None,
) -> DataFrame:
    """Profile and clean billing records, train a random forest to predict churn, and evaluate it on the test set.

    Returns each trainable row's label (0 for the majority class), its 70:30 split assignment, and the
    probability and prediction from a forest fitted on the two charge columns of the training set.
    """
    report = report or Report()
    subscribers = read_input(spark, "subscribers", location, input_format, report)
    trainable_df = filter_trainable_rows(clean_subscribers(subscribers)).select(
        "record_id", "churn", *CHARGE_COLUMNS, *explore.CROSSTAB_ATTRIBUTES
    )
    with cached(with_split(spread(trainable_df), "record_id")) as split_df:
        _report_profiles(subscribers, split_df, report)
        return _predict(split_df, report)


def churn_prediction_job(
    spark: SparkSession, data_dir: str, report: Report | None = None
) -> DataFrame:
    """Run the end-to-end churn job on the subscribers table."""
    return run_churn_job(spark, table_path(data_dir, "subscribers"), report=report)


def _report_profiles(
    subscribers: DataFrame, cleaned_df: DataFrame, report: Report
) -> None:
    row_count = subscribers.count()
    report.preview("First rows", subscribers)
    report.value("Rows", row_count)
    report.schema("Schema", subscribers)
    report.value("Unusable rows dropped", row_count - cleaned_df.count())
    report.schema("Schema after cleaning", cleaned_df)
    crosstabs_df = crosstabs(cleaned_df, "churn", explore.CROSSTAB_ATTRIBUTES)

    def get_crosstab(attribute: str) -> DataFrame:
        return (
            crosstabs_df.filter(col("attribute") == attribute)
            .drop("attribute")
            .orderBy("attribute_value", "churn")
        )

    report.tables(
        {
            "Raw column profiles": profiling.raw_profile(
                subscribers, list(CUSTOMER_SCHEMA), explore.MISSING_CHARGES_SENTINEL
            ),
            "Total charges after cleaning": profiling.numeric_profile(
                cleaned_df, ["total_charges"]
            ),
            "Class counts": explore.class_counts(cleaned_df),
            **{
                f"Churn by {name}": get_crosstab(name)
                for name in explore.CROSSTAB_ATTRIBUTES
            },
            "Charges per class": explore.charges_by_class(cleaned_df),
            "Correlation of the charges": explore.charges_correlation(cleaned_df),
        }
    )


def _predict(split_df: DataFrame, report: Report) -> DataFrame:
    encoder = CategoryEncoder.fit(split_df, ["contract", "churn"])
    prepared_df = with_model_columns(
        split_df,
        encoder,
        ColumnScaler.fit(training_rows(split_df), ["total_charges"]).rounded(),
    )
    report.value("Contracts encoded", encoder.sizes["contract"])
    report.table(
        "Churn values and their labels",
        prepared_df.select("label", "churn").distinct().orderBy("label"),
    )
    report.preview("First feature rows", feature_table(prepared_df))

    forest = ForestTrainer(training_rows(prepared_df), "record_id", FEATURES).fit()
    predictions_df = staged(forest.score(prepared_df).select(*PREDICTION_COLUMNS))
    report.table(
        "Test confusion counts and accuracy", held_out_accuracy(predictions_df)
    )
    return predictions_df
