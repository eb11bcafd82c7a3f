"""Binary classification metrics, all derived from a single confusion matrix aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fitloom.functions.metrics import CONFUSION_COLUMNS, Confusion


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's confusion matrix from the ``label`` and ``prediction`` columns."""
    return predictions_df.groupBy(*by).agg(
        *Confusion.counting(col("label"), col("prediction")).cells()
    )


def accuracy_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix with total, correct and incorrect counts, and accuracy."""
    matrix = Confusion.from_columns()
    return confusion_df.select(
        *by,
        matrix.total().alias("total"),
        *CONFUSION_COLUMNS,
        matrix.correct().alias("correct"),
        matrix.wrong().alias("wrong"),
        matrix.accuracy().alias("accuracy"),
    )


def auc_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the 0/1 predictions."""
    matrix = Confusion.from_columns()
    roc_auc = matrix.balanced_accuracy()
    pr_auc = matrix.precision_recall_area()
    return confusion_df.select(*by, roc_auc.alias("roc_area"), pr_auc.alias("pr_area"))


def per_label_metrics(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 for each label with non-zero support."""
    matrix = Confusion.from_columns()

    def build_metrics_struct(label: int) -> Column:
        return struct(
            lit(label).alias("label"),
            matrix.support(label).alias("support"),
            matrix.predicted(label).alias("predicted"),
            matrix.precision(label).alias("label_precision"),
            matrix.recall(label).alias("label_recall"),
            matrix.f1(label).alias("f1"),
        )

    return confusion_df.select(
        *by, inline(array(build_metrics_struct(0), build_metrics_struct(1)))
    ).filter(col("support") > 0)


def compare_models(
    confusion_df: DataFrame, challenger: str, default: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare two models by balanced accuracy, returning ``<model>_area`` for each and ``better_model``.

    ``confusion_df`` has one row per group and ``model_name``; groups missing either model are dropped.
    Ties go to the default model. ``better_model`` is null if either score is undefined.
    """
    models = [challenger, default]
    pivot_exprs = [
        F.max(when(col("model_name") == model, col(cell))).alias(f"{model}_{cell}")
        for model in models
        for cell in CONFUSION_COLUMNS
    ]
    pivoted_df = (
        confusion_df.groupBy(*by)
        .agg(*pivot_exprs)
        .dropna(subset=[f"{model}_{CONFUSION_COLUMNS[0]}" for model in models])
    )

    matrices = [Confusion.from_columns(f"{model}_") for model in models]
    scores = [
        matrix.balanced_accuracy().alias(f"{model}_area")
        for model, matrix in zip(models, matrices)
    ]
    challenger_wins = (
        matrices[0].balanced_accuracy_order() > matrices[1].balanced_accuracy_order()
    )
    return pivoted_df.select(
        *by,
        *scores,
        when(challenger_wins, challenger)
        .when(~challenger_wins, default)
        .alias("better_model"),
    )
