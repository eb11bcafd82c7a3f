"""Loading and preprocessing of tweets and feed posts, shared by all text jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.execution import collect_bounded, spread, estimate_partition_count
from fitloom.functions.metrics import is_binary
from fitloom.operators.splitting import with_folds, with_split
from fitloom.operators.terms import with_terms
from fitloom.sources.tables import read_table

MAX_STOP_WORDS = 100_000
# Deduplicating posts and counting terms by author uses over ten times the input size in memory.
POST_BYTES_PER_TASK = 16 * 2**20


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return [row.word for row in rows]


def tokenise_posts(posts: DataFrame, stop_words: list[str]) -> DataFrame:
    """Add ``tokens`` and ``terms`` to rows read from a table, parallelising across all cores."""
    return with_terms(spread(posts), "tweet", stop_words)


def read_tokenised_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and tokenise all hand-labelled tweets, regardless of label and including reposts."""
    return tokenise_posts(
        read_table(spark, data_dir, "tweets"), read_stop_words(spark, data_dir)
    )


def labelled(tweets: DataFrame) -> DataFrame:
    """Filter to tweets with label 0 or 1. The others were skipped or never annotated."""
    return tweets.filter(is_binary(col("label")))


def with_split_and_fold(tweets: DataFrame) -> DataFrame:
    """Filter to labelled tweets and add the ``split`` and ``fold`` columns."""
    return with_folds(with_split(labelled(tweets), "tweet_id"), "tweet_id")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Drop redelivered posts. They are exact duplicates, so whole rows can be hashed instead of sorted by id."""
    return posts.distinct()


def estimate_post_partitions(posts: DataFrame) -> int:
    """Estimate the partition count needed to hash stored posts, including their text, with bounded memory per task."""
    return estimate_partition_count(posts, POST_BYTES_PER_TASK)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of every distinct feed post."""
    posts = read_table(spark, data_dir, "tweet_feed").select("tweet_id", "tweet")
    return deduplicate_posts(
        posts.repartition(estimate_post_partitions(posts), "tweet_id")
    )
