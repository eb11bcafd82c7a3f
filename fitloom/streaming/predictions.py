"""Monitor deployed models by streaming their prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fitloom.functions.metrics import Confusion
from fitloom.functions.times import utc_date
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.tables import stream_table
from fitloom.streaming.job import DeduplicatingStreamJob, open_counts_table

MODEL_DAY_KEYS = ["run_name", "model_name", "scored_day"]


class DailyConfusion(DeduplicatingStreamJob):
    """Each model's confusion counts and accuracy per UTC day of scoring. Late entries correct their day.

    Entries without a label and a prediction of 0 or 1 are counted as ``unjudged``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            "log_id",
            open_counts_table(spark, f"{folder}/table", MODEL_DAY_KEYS),
        )

    def measure(self, batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn("scored_day", utc_date(col("scored_at")))
        return dated_df.select("log_id", *MODEL_DAY_KEYS, "label", "prediction")

    def summarise(self, measured_df: DataFrame) -> DataFrame:
        matrix = Confusion.counting(col("label"), col("prediction"))
        return measured_df.groupBy(*MODEL_DAY_KEYS).agg(
            *matrix.cells(), (count("*") - matrix.total()).alias("unjudged")
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "accuracy", Confusion.from_columns().accuracy()
        )


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Daily confusion counts and accuracy of every model, from the prediction log read as a stream."""
    job = DailyConfusion(
        spark, f"{resolve_job_folder(spark, output_dir)}/daily_confusion"
    )
    return job.run(
        stream_table(spark, data_dir, "prediction_log").drop("score"), interval
    )
