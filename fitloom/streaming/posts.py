"""Streaming jobs over the post feed: predictions, term statistics and vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, count_if, size, try_divide

from fitloom.execution import spread
from fitloom.functions.text import inverse_document_frequency, keep_words
from fitloom.functions.times import utc_date, utc_hour
from fitloom.operators.terms import MIN_DOCUMENT_FREQUENCY, term_counts, with_terms
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans.tweets.feed import PostClassifier, train_and_save_post_classifier
from fitloom.plans.tweets.prepare import read_stop_words, tokenise_posts
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.stored import MAX_PARTS, StoredTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.job import DeduplicatingStreamJob, open_counts_table

# Sentinel term added to every post, so its document frequency is the total post count. Real terms are never empty.
ALL_POSTS_KEY = ""


class PostScoring(DeduplicatingStreamJob):
    """Appends each post's probability and prediction to a table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, classifier: PostClassifier):
        super().__init__(
            spark, folder, "tweet_id", StoredTable(spark, f"{folder}/table")
        )
        self.classifier = classifier

    def measure(self, batch_df: DataFrame) -> DataFrame:
        posts_df = batch_df.select(
            "tweet_id", utc_date(col("posted_at")).alias("posted_day"), "tweet"
        )
        return self.classifier.score(spread(posts_df)).drop("known_terms")


class TermFrequencies(DeduplicatingStreamJob):
    """Maintains the occurrence count and document frequency of each term.

    Each new post changes every term's inverse document frequency, so IDF is computed at read time
    and a micro-batch writes only the terms it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_words: list[str]):
        super().__init__(
            spark,
            folder,
            "tweet_id",
            open_counts_table(spark, f"{folder}/table", ["term"], MAX_PARTS),
        )
        self.stop_words = stop_words

    def measure(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("tweet_id", "tweet")

    def summarise(self, measured_df: DataFrame) -> DataFrame:
        tokenised_df = with_terms(measured_df, "tweet", self.stop_words)
        return term_counts(
            tokenised_df.select(array_append("terms", ALL_POSTS_KEY).alias("terms"))
        )

    def result(self) -> DataFrame:
        counts_df = self.table.read()
        is_term = col("term") != ALL_POSTS_KEY
        total_posts = counts_df.filter(~is_term).select("holders").scalar()
        frequent_df = counts_df.filter(
            is_term & (col("holders") >= MIN_DOCUMENT_FREQUENCY)
        ).withColumnRenamed("holders", "post_count")
        return frequent_df.withColumn(
            "idf", inverse_document_frequency(col("post_count"), total_posts)
        )


class VocabularyCoverage(DeduplicatingStreamJob):
    """Tracks the fraction of term occurrences found in a fixed vocabulary, per UTC hour of posting."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: list[str],
        vocabulary: list[str],
    ):
        super().__init__(
            spark,
            folder,
            "tweet_id",
            open_counts_table(spark, f"{folder}/table", ["hour_start"]),
        )
        self.stop_words = stop_words
        self.vocabulary = vocabulary

    def measure(self, batch_df: DataFrame) -> DataFrame:
        return with_terms(spread(batch_df), "tweet", self.stop_words).select(
            "tweet_id",
            utc_hour(col("posted_at")).alias("hour_start"),
            size("terms").alias("used"),
            size(keep_words("terms", self.vocabulary)).alias("known"),
        )

    def summarise(self, measured_df: DataFrame) -> DataFrame:
        return measured_df.groupBy("hour_start").agg(
            count("*").alias("posts"),
            F.sum("used").alias("all_terms"),
            F.sum("known").alias("known_terms"),
            count_if(col("known") == 0).alias("uncovered_posts"),
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "coverage", try_divide("known_terms", "all_terms")
        )


def stream_tweet_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each post with the saved classifier, which is trained once before the first micro-batch.

    Returns one row per post with its UTC posting date, regardless of late or duplicate deliveries.
    """
    folder = f"{resolve_job_folder(spark, output_dir)}/post_scoring"
    if Journal(spark, f"{folder}/model").latest() is None:
        train_and_save_post_classifier(spark, data_dir, f"{folder}/model")
    job = PostScoring(spark, folder, PostClassifier.load(spark, f"{folder}/model"))
    return job.run(stream_table(spark, data_dir, "tweet_feed"), interval)


def stream_term_idf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute counts and inverse document frequency for terms that appear in at least two feed posts."""
    job = TermFrequencies(
        spark,
        f"{resolve_job_folder(spark, output_dir)}/term_frequencies",
        read_stop_words(spark, data_dir),
    )
    return job.run(stream_table(spark, data_dir, "tweet_feed"), interval)


def stream_vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute hourly coverage of the feed by the labelled tweets' vocabulary. A drop signals a need to retrain.

    ``coverage`` is the fraction of term occurrences in the vocabulary, and ``uncovered_posts`` counts posts
    with no in-vocabulary terms. Late-arriving posts update the hour in which they were posted.
    """
    folder = f"{resolve_job_folder(spark, output_dir)}/vocabulary_coverage"
    vocabulary_journal = Journal(spark, f"{folder}/words")
    if vocabulary_journal.latest() is None:
        stop_words = read_stop_words(spark, data_dir)
        vocabulary = Vocabulary.fit(
            tokenise_posts(read_table(spark, data_dir, "tweets"), stop_words)
        )
        vocabulary_journal.append(
            {"stop_words": stop_words, "vocabulary": vocabulary.terms}
        )
    job = VocabularyCoverage(spark, folder, **vocabulary_journal.require_latest())
    return job.run(stream_table(spark, data_dir, "tweet_feed"), interval)
