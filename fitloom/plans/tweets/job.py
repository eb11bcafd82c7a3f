"""End-to-end text classification job: tune, evaluate and save TF-IDF and word-count classifiers for later scoring."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitloom.execution import checkpoint, run_concurrently
from fitloom.functions.metrics import CONFUSION_COLUMNS, Confusion
from fitloom.operators import evaluation
from fitloom.operators.logistic import TextClassifier
from fitloom.operators.splitting import held_out_rows, training_rows
from fitloom.plans.tweets.features import label_counts
from fitloom.plans.tweets.feed import PostClassifier
from fitloom.plans.tweets.models import FEATURE_ESTIMATORS, cached_terms, tune
from fitloom.plans.tweets.prepare import (
    deduplicate_posts,
    read_stop_words,
    with_split_and_fold,
    tokenise_posts,
)
from fitloom.report import Report
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.inputs import read_input
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_table, read_table, table_path

PREDICTION_COLUMN_TO_MODEL = {
    f"{model_name}_prediction": model_name for model_name in FEATURE_ESTIMATORS
}
MODEL_FOLDER = "tuned_classifier"
MODEL_KEYS = ["model_name"]


@dataclass(frozen=True)
class Tuning:
    """Tuning result: both models with the better one selected, all predictions, and test set confusion counts."""

    classifier: PostClassifier
    predictions: DataFrame
    cells: DataFrame

    @classmethod
    def run(cls, tweets: DataFrame, stop_words: list[str]) -> "Tuning":
        with cached_terms(with_split_and_fold(tweets), stop_words) as tokenised_df:
            tune_model = partial(tune, training_rows(tokenised_df))
            searches = run_concurrently(
                tweets.sparkSession,
                tune_model,
                FEATURE_ESTIMATORS,
                tokenised_df.rdd.getNumPartitions(),
            )
            models = {
                model_name: search.model
                for model_name, search in zip(FEATURE_ESTIMATORS, searches)
            }
            predictions = checkpoint(
                _with_model_predictions(models, tokenised_df).select(
                    "tweet_id", "label", "split", *PREDICTION_COLUMN_TO_MODEL
                )
            )

        test_df = held_out_rows(predictions).withColumnsRenamed(
            PREDICTION_COLUMN_TO_MODEL
        )
        unpivoted_df = test_df.unpivot("label", list(models), *MODEL_KEYS, "prediction")
        confusion_df = checkpoint(evaluation.confusion_counts(unpivoted_df, MODEL_KEYS))
        comparison = evaluation.compare_models(
            confusion_df, challenger="tfidf", default="counts"
        ).first()
        better_model = (
            comparison.better_model
            if comparison and comparison.better_model
            else "counts"
        )
        return cls(
            PostClassifier(stop_words, models, better_model), predictions, confusion_df
        )


def run_tweet_job(
    spark: SparkSession,
    location: str,
    input_format: str = "parquet",
    report: Report | None = None,
    stop_words: list[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune a TF-IDF and a word-count classifier on labelled tweets, evaluate both, and select the better one.

    Returns every tweet with label 0 or 1, its 70:30 train/test assignment, both models' predictions, and
    the name of the model with the higher balanced accuracy on the test set; ties go to 'counts'.
    Both models are saved as ``tuned_classifier``, and the selected one is used to score new posts.
    ``stop_words`` defaults to Spark's English list.
    """
    report = report or Report()
    stop_words = (
        StopWordsRemover.loadDefaultStopWords("english")
        if stop_words is None
        else stop_words
    )
    raw_df = read_input(spark, "tweets", location, input_format, report)
    report.preview("First rows", raw_df)
    report.value("Rows", raw_df.count())
    report.schema("Schema", raw_df)
    report.table(
        "Distinct labels and their counts", label_counts(raw_df).orderBy("label")
    )

    tuning = Tuning.run(raw_df, stop_words)
    tuning.classifier.save(
        spark, f"{resolve_job_folder(spark, output_dir)}/{MODEL_FOLDER}"
    )
    for model_name, model in tuning.classifier.models.items():
        report.value(f"Penalty chosen for {model_name}", model.penalty)
    report.tables(
        {
            "Test areas under the ROC and precision-recall curves": evaluation.auc_metrics(
                tuning.cells, MODEL_KEYS
            ),
            "Test F1 per label": evaluation.per_label_metrics(tuning.cells, MODEL_KEYS),
            "Test confusion counts and accuracy": evaluation.accuracy_metrics(
                tuning.cells, MODEL_KEYS
            ),
        }
    )
    report.value("Better model", tuning.classifier.chosen)
    return tuning.predictions.withColumn("better_model", lit(tuning.classifier.chosen))


def tweet_classifier_job(
    spark: SparkSession,
    data_dir: str,
    report: Report | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the text classification job with the tweets and stop words tables in ``data_dir``."""
    stop_words = read_stop_words(spark, data_dir)
    return run_tweet_job(
        spark, table_path(data_dir, "tweets"), "parquet", report, stop_words, output_dir
    )


def tweet_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both tuned classifiers' hyperparameters and test metrics: confusion counts, AUCs and per-label F1.

    Returns one row per model. AUCs are computed from the 0/1 predictions, and F1 is null for a label
    that is absent from the test set.
    """
    tuning = Tuning.run(
        read_table(spark, data_dir, "tweets"), read_stop_words(spark, data_dir)
    )
    row_count = tuning.predictions.count()
    models = tuning.classifier.models
    param_rows = [
        (name, model.penalty.l1_share, model.penalty.strength, row_count)
        for name, model in models.items()
    ]
    params_df = create_local_table(
        spark,
        param_rows,
        "model_name string, l1_share double, penalty double, labelled_rows bigint",
    )

    matrix = Confusion.from_columns()
    joined_df = params_df.join(tuning.cells, MODEL_KEYS, "left").fillna(
        0, CONFUSION_COLUMNS
    )
    return joined_df.select(
        *params_df.columns,
        matrix.total().alias("total"),
        *CONFUSION_COLUMNS,
        matrix.correct().alias("correct"),
        matrix.wrong().alias("wrong"),
        matrix.balanced_accuracy().alias("roc_area"),
        matrix.precision_recall_area().alias("pr_area"),
        *(
            when(matrix.support(label) > 0, matrix.f1(label)).alias(f"f1_label{label}")
            for label in (0, 1)
        ),
        lit(tuning.classifier.chosen).alias("better_model"),
    )


def feed_tuned_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and save both classifiers, then load them to score the labelled tweets and every feed post.

    Returns one row per ``source`` and id, with both probabilities and the better model's prediction.
    Feed posts have a null label and split. The result is also written to ``tuned_scores``.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    tweets = read_table(spark, data_dir, "tweets")
    Tuning.run(tweets, read_stop_words(spark, data_dir)).classifier.save(
        spark, f"{job_dir}/{MODEL_FOLDER}"
    )
    classifier = PostClassifier.load(spark, f"{job_dir}/{MODEL_FOLDER}")

    def score_source(source: str, posts: DataFrame) -> DataFrame:
        return _with_model_predictions(
            classifier.models, tokenise_posts(posts, classifier.stop_words)
        ).select(
            lit(source).alias("source"),
            *posts.drop("tweet").columns,
            *(f"{model_name}_probability" for model_name in classifier.models),
            lit(classifier.chosen).alias("better_model"),
            col(f"{classifier.chosen}_prediction").alias("prediction"),
        )

    tweet_scores = score_source("tweets", with_split_and_fold(tweets).drop("fold"))
    feed_scores = deduplicate_posts(
        score_source(
            "feed",
            read_table(spark, data_dir, "tweet_feed").select("tweet_id", "tweet"),
        )
    )
    return StoredTable(spark, f"{job_dir}/tuned_scores").replace(
        tweet_scores.unionByName(feed_scores, allowMissingColumns=True)
    )


def _with_model_predictions(
    models: dict[str, TextClassifier], terms: DataFrame
) -> DataFrame:
    for model_name, model in models.items():
        terms = model.score(terms, prefix=f"{model_name}_")
    return terms
