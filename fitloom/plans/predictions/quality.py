"""Evaluation metrics for every run and model in the prediction log.

Records are evaluated only if they have a true label of 0 or 1 and a prediction of 0 or 1 or,
for score-based metrics, a finite score. Duplicate log records are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.metrics import is_binary
from fitloom.functions.numbers import is_finite
from fitloom.operators import curves, evaluation
from fitloom.sources.tables import read_table

MODEL_KEYS = ["run_name", "model_name"]


def confusion_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of each logged model."""
    return evaluation.accuracy_metrics(
        _read_confusion_cells(spark, data_dir), MODEL_KEYS
    )


def hard_prediction_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of every model's 0/1 predictions.

    ``roc_area`` is null unless both labels occur, and ``pr_area`` unless label 1 does.
    """
    return evaluation.auc_metrics(_read_confusion_cells(spark, data_dir), MODEL_KEYS)


def f1_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each logged model."""
    return evaluation.per_label_metrics(
        _read_confusion_cells(spark, data_dir), MODEL_KEYS
    )


def better_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of each run's TF-IDF and word-count models by balanced accuracy; ties go to 'counts'.

    Runs missing either model are excluded. ``better_model`` is null if a model was evaluated on only one class.
    """
    confusion_df = _read_confusion_cells(spark, data_dir).filter(
        col("model_name").isin("tfidf", "counts")
    )
    return evaluation.compare_models(
        confusion_df, challenger="tfidf", default="counts", by=["run_name"]
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's full ROC and precision-recall curves: what each possible threshold would give.

    One row per distinct score, as ``threshold``. Scores at or above it are called positive.
    """
    return curves.threshold_curve(_read_scores(spark, data_dir), MODEL_KEYS)


def score_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact areas under the ROC and precision-recall curves of every model's scores.

    ``roc_area`` is the chance that a positive outscores a negative, ties counting half.
    """
    return curves.curve_areas(_read_scores(spark, data_dir), MODEL_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1, since 0.5 works poorly for imbalanced classes."""
    return curves.best_threshold(_read_scores(spark, data_dir), MODEL_KEYS)


def score_gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains by score decile, to help decide how many cases to act on."""
    return curves.cumulative_gains(
        _read_scores(spark, data_dir), MODEL_KEYS, parts=10
    ).withColumnRenamed("part", "decile")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve: mean score versus observed positive rate in ten bins."""
    return curves.calibration_curve(_read_scores(spark, data_dir), MODEL_KEYS, bands=10)


def approx_score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC with quantile sketches, for logs with high-cardinality scores."""
    return curves.approximate_roc_area(_read_scores(spark, data_dir), MODEL_KEYS)


def _read_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = _read_labelled_predictions(spark, data_dir).filter(
        is_binary(col("prediction"))
    )
    return evaluation.confusion_counts(
        _deduplicate_entries(valid_df, "prediction"), MODEL_KEYS
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduplicate_entries(
        _read_labelled_predictions(spark, data_dir).filter(is_finite(col("score"))),
        "score",
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").filter(is_binary(col("label")))


def _deduplicate_entries(log_df: DataFrame, prediction_col: str) -> DataFrame:
    """Deduplicate log records. Rows sharing an id are identical, so a hash aggregate on the needed columns suffices."""
    return log_df.select("log_id", *MODEL_KEYS, "label", prediction_col).distinct()
