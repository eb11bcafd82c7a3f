"""Models fitted on the labelled tweets: classifier tuning, term coefficients and topic clustering."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.execution import cached, checkpoint, run_concurrently
from fitloom.functions.metrics import Confusion
from fitloom.functions.vectors import vector_sum
from fitloom.operators.hashing import HashedTfidf
from fitloom.operators.kmeans import fit_clusterings
from fitloom.operators.logistic import Penalty, TextTrainer
from fitloom.operators.splitting import held_out_rows, training_rows
from fitloom.operators.tuning import GridSearchResult, grid_search, evaluate_models
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans.tweets.prepare import (
    labelled,
    read_stop_words,
    read_tokenised_tweets,
    with_split_and_fold,
    tokenise_posts,
)
from fitloom.sources.tables import create_local_table, read_table

FEATURE_ESTIMATORS = {"tfidf": HashedTfidf.fit, "counts": Vocabulary.fit}
PENALTY_GRID = [
    Penalty(l1_ratio, strength)
    for l1_ratio in (0.0, 0.5, 1.0)
    for strength in (0.1, 0.2)
]
RIDGE = Penalty(l1_share=0.0, strength=0.1)
ELASTIC_NET = Penalty(l1_share=0.5, strength=0.1)
NUM_TOPICS = 4


def cached_terms(
    tweets: DataFrame, stop_words: list[str]
) -> AbstractContextManager[DataFrame]:
    """Tokenise tweets once across all cores and cache them for reuse, with ``terms`` replacing the text."""
    return cached(tokenise_posts(tweets, stop_words).drop("tweet", "tokens"))


def tune(training: DataFrame, model_name: str) -> GridSearchResult:
    """Select the regularisation penalty for the 'tfidf' or 'counts' model by cross-validated balanced accuracy."""
    make_trainer = partial(TextTrainer, fit_features=FEATURE_ESTIMATORS[model_name])
    return grid_search(
        training, make_trainer, PENALTY_GRID, Confusion.balanced_accuracy
    )


def tweet_tfidf_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for six penalties on hashed TF-IDF, and the best one's test score.

    Scores are balanced accuracies on three shared folds. The ``chosen`` setting has the highest mean;
    ties go to the first setting.
    """
    return _build_grid_search_table(spark, data_dir, "tfidf")


def tweet_counts_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for six penalties on count vectors, and the best one's test score.

    Scores are balanced accuracies on three shared folds, each using a vocabulary fitted on the other
    two.
    """
    return _build_grid_search_table(spark, data_dir, "counts")


def tweet_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's coefficient under ridge and elastic-net regularisation.

    ``weight`` is the change in the log odds of label 1 per occurrence. The intercept is listed under
    the term '(intercept)'. The result is empty unless both labels are present.
    """
    tweets = labelled(read_table(spark, data_dir, "tweets"))
    penalties = {"ridge": RIDGE, "elastic": ELASTIC_NET}
    rows = []
    if tweets.select("label").distinct().count() == 2:
        with cached_terms(tweets, read_stop_words(spark, data_dir)) as training:
            trainer = TextTrainer(training, Vocabulary.fit)
        for penalty_kind, model in zip(
            penalties,
            run_concurrently(spark, trainer.fit, penalties.values(), trainer.tasks),
        ):
            rows.append((penalty_kind, "(intercept)", model.intercept))
            rows.extend(
                (penalty_kind, term, weight)
                for term, weight in zip(model.features.terms, model.weights)
            )
    return create_local_table(
        spark, rows, "penalty_kind string, term string, weight double"
    )


def tweet_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tweets into four topics with k-means on L2-normalised TF-IDF vectors, excluding zero vectors."""
    tweets = read_tokenised_tweets(spark, data_dir)
    vocabulary = Vocabulary.fit(tweets)
    idf = vocabulary.idf(read_table(spark, data_dir, "tweets").count())

    counts = vocabulary.transform(tweets).select(
        "tweet_id", col("features").alias("counts", metadata={})
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf or [0.0]), inputCol="counts", outputCol="weights"
    )
    normalised_df = Normalizer(inputCol="weights", outputCol="features").transform(
        idf_scaler.transform(counts)
    )
    known_terms = vector_sum(col("counts")).cast("bigint").alias("known_terms")
    points = checkpoint(
        normalised_df.select("tweet_id", known_terms, "features")
    ).filter(vector_sum(col("features")) > 0)

    (kmeans_model,) = fit_clusterings(points, "tweet_id", points.count(), [NUM_TOPICS])
    return kmeans_model.assign(points).select("tweet_id", "known_terms", "cluster")


def _build_grid_search_table(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    tweets = with_split_and_fold(read_table(spark, data_dir, "tweets"))
    stop_words = read_stop_words(spark, data_dir)
    with cached_terms(tweets, stop_words) as tokenised_df:
        search = tune(training_rows(tokenised_df), model_name)
        (test_score,) = evaluate_models(
            [search.model], held_out_rows(tokenised_df), Confusion.balanced_accuracy
        )
        row_count = tokenised_df.count()

    rows = [
        (setting_id, penalty.l1_share, penalty.strength, row_count, *scores)
        for setting_id, (penalty, *scores) in enumerate(
            search.summary(test_score), start=1
        )
    ]
    schema = (
        "setting int, l1_share double, penalty double, labelled_rows bigint, "
        "fold_scores array<double>, mean_score double, chosen boolean, test_score double"
    )
    return create_local_table(spark, rows, schema)
