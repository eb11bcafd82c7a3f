"""Text preprocessing and feature extraction for the labelled tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fitloom.functions.text import clean_text
from fitloom.operators.crosstabs import class_shares
from fitloom.operators.hashing import bucket_term_counts, with_bucket_weights
from fitloom.operators.terms import term_label_correlations
from fitloom.operators.vocabulary import Vocabulary, build_vocabulary_table
from fitloom.plans.tweets.prepare import (
    labelled,
    read_stop_words,
    read_tokenised_tweets,
    with_split_and_fold,
    tokenise_posts,
)
from fitloom.sources.tables import read_table


def label_counts(tweets: DataFrame) -> DataFrame:
    """Count rows per label using the SQL view ``training_tweets``."""
    return class_shares(tweets, view="training_tweets", column="label")


def tweet_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per label, including invalid labels. The ``training_tweets`` view stays available for SQL queries."""
    return label_counts(read_table(spark, data_dir, "tweets"))


def tweet_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each tweet and remove punctuation."""
    return read_table(spark, data_dir, "tweets").select(
        "tweet_id", clean_text(col("tweet")).alias("clean_text")
    )


def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's tokens before and after stop word removal.

    ``tokens`` are the runs of a-z and 0-9 after punctuation is removed, so "Don't" becomes 'dont'.
    ``terms`` are the tokens that are not stop words. Both are empty for null text.
    """
    return read_tokenised_tweets(spark, data_dir).select("tweet_id", "tokens", "terms")


def tweet_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each tweet's terms into 400 buckets and compute each bucket's count and TF-IDF weight.

    ``term_buckets`` is index-aligned with ``terms``; ``counts`` and ``weights`` are index-aligned with
    the distinct ``buckets``. A bucket that occurs in only one tweet has weight 0.
    """
    weighted = with_bucket_weights(
        read_tokenised_tweets(spark, data_dir),
        read_table(spark, data_dir, "tweets").count(),
    )
    return weighted.select(
        "tweet_id", "terms", "term_buckets", "buckets", "counts", "weights"
    )


def tweet_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms in each of the TF-IDF model's 400 buckets, to interpret weights and assess hash collisions."""
    return bucket_term_counts(read_tokenised_tweets(spark, data_dir))


def tweet_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms among those that occur in at least two tweets.

    ``term_index`` is zero-based, ordered by ``occurrences`` descending, then by term. Tweets are not filtered by label.
    """
    vocabulary = build_vocabulary_table(read_tokenised_tweets(spark, data_dir))
    return vocabulary.select(
        "term", "term_index", "occurrences", col("holders").alias("tweet_count")
    )


def tweet_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's sparse count vector over the vocabulary, one row per non-zero entry."""
    tweets = read_tokenised_tweets(spark, data_dir)
    return Vocabulary.fit(tweets).counts(tweets, "tweet_id")


def tweet_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency per label and its correlation with the label.

    ``correlation`` is measured between term presence and label 1. Terms found in only one tweet are excluded.
    """
    tweets = labelled(read_table(spark, data_dir, "tweets"))
    class_sizes = tweets.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    correlations = term_label_correlations(
        tokenise_posts(tweets, read_stop_words(spark, data_dir)), class_sizes
    )
    return correlations.withColumnsRenamed(
        {"holders_0": "tweets_0", "holders_1": "tweets_1"}
    )


def tweet_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled tweets to a deterministic 70:30 train/test split, and training rows to three folds."""
    return with_split_and_fold(read_table(spark, data_dir, "tweets")).select(
        "tweet_id", "label", "split", "fold"
    )
