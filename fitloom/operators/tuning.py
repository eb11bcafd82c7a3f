"""Hyperparameter tuning with cross-validated grid search.

``CrossValidator`` refits the feature pipeline for every setting and scans a fold once per model.
Here the feature pipeline is fitted once per fold, on the other folds only. All settings are trained
on it concurrently, sharing work where possible, and evaluated in one pass over the validation fold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, product
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitloom.execution import run_concurrently
from fitloom.functions.metrics import Confusion
from fitloom.operators.classifiers import Classifier, Trainer, predicted_label
from fitloom.operators.splitting import NUM_FOLDS

Metric = Callable[[Confusion], Column]


@dataclass(frozen=True)
class Trial:
    """A hyperparameter setting and its per-fold scores, which are None where the metric is undefined."""

    setting: Any
    fold_scores: list[float | None]

    @property
    def mean_score(self) -> float | None:
        valid_scores = [score for score in self.fold_scores if score is not None]
        return fmean(valid_scores) if valid_scores else None


@dataclass(frozen=True)
class GridSearchResult:
    """All trials in grid order, the best trial, and its model refitted on all folds."""

    trials: list[Trial]
    best: Trial
    model: Classifier

    def summary(self, test_score: float | None) -> list[tuple]:
        """Return (setting, fold scores, mean score, is best, test score) per trial. Only the best has a test score."""
        test_score_if_best = {True: test_score, False: None}
        return [
            (
                trial.setting,
                trial.fold_scores,
                trial.mean_score,
                trial is self.best,
                test_score_if_best[trial is self.best],
            )
            for trial in self.trials
        ]


def grid_search(
    train_df: DataFrame,
    make_trainer: Callable[[DataFrame], Trainer],
    param_grid: Sequence,
    metric: Metric,
    folds: int = NUM_FOLDS,
) -> GridSearchResult:
    """Cross-validate each setting using the ``fold`` column and refit the one with the highest mean score.

    Ties are broken by grid order.
    """
    spark = train_df.sparkSession
    fold_col = col("fold")
    # The extra fold index matches no rows, so the last trainer uses the full training set.
    train_subsets = [train_df.filter(fold_col != fold) for fold in range(folds + 1)]
    *trainers, final_trainer = run_concurrently(spark, make_trainer, train_subsets)
    fit_jobs = list(product(final_trainer.families(param_grid), range(folds)))
    fitted_families = run_concurrently(
        spark,
        lambda job: trainers[job[1]].fit_family(job[0]),
        fit_jobs,
        final_trainer.tasks,
    )
    models = dict(
        zip(
            ((fold, setting) for family, fold in fit_jobs for setting in family),
            chain.from_iterable(fitted_families),
        )
    )

    def evaluate_fold(fold: int) -> list[float | None]:
        return evaluate_models(
            [models[fold, setting] for setting in param_grid],
            train_df.filter(fold_col == fold),
            metric,
        )

    scores = zip(*run_concurrently(spark, evaluate_fold, range(folds)))
    trials = [
        Trial(setting, list(fold_scores))
        for setting, fold_scores in zip(param_grid, scores)
    ]
    best_trial = max(
        trials,
        key=lambda trial: (trial.mean_score is not None, trial.mean_score or 0.0),
    )
    return GridSearchResult(trials, best_trial, final_trainer.fit(best_trial.setting))


def evaluate_models(
    models: Sequence[Classifier], df: DataFrame, metric: Metric
) -> list[float | None]:
    """Evaluate all models on labelled data in one pass. Features shared by consecutive models are prepared once."""
    predictions_df, prediction_cols = df, []
    for previous_model, model in zip([None, *models], models):
        if not model.prepares_like(previous_model):
            predictions_df = model.prepare(
                predictions_df.select(*df.columns, *prediction_cols)
            )
        prediction_cols.append(f"_prediction_{len(prediction_cols)}")
        predictions_df = predictions_df.withColumn(
            prediction_cols[-1], predicted_label(model.probability())
        )
    scores = [
        metric(Confusion.counting(col("label"), col(name))).alias(name)
        for name in prediction_cols
    ]
    return list(predictions_df.agg(*scores).first())
