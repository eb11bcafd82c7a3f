"""Term weighting and classification of new feed posts, using models fitted on the labelled tweets.

All queries deduplicate posts that were delivered more than once.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, explode_outer

from fitloom.execution import spread
from fitloom.functions.literals import array_literal
from fitloom.operators.classifiers import predicted_label
from fitloom.operators.logistic import TextClassifier, TextTrainer
from fitloom.operators.ordered import top_n
from fitloom.operators.skew import KeyProfile
from fitloom.operators.terms import (
    term_counts_by_group,
    top_terms_per_group,
    with_terms,
)
from fitloom.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from fitloom.plans.tweets.models import RIDGE, cached_terms
from fitloom.plans.tweets.prepare import (
    labelled,
    deduplicate_posts,
    read_posts,
    read_stop_words,
    estimate_post_partitions,
    tokenise_posts,
)
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table, table_path

TERMS_PER_AUTHOR = 5


@dataclass(frozen=True)
class PostClassifier:
    """Classifier for raw posts. Holds the stop words, named models with their features, and the selected model name."""

    stop_words: list[str]
    models: dict[str, TextClassifier]
    chosen: str

    @classmethod
    def fit(cls, tweets: DataFrame, stop_words: list[str]) -> "PostClassifier":
        """Fit a ridge logistic regression on the count vectors of all labelled tweets."""
        with cached_terms(labelled(tweets), stop_words) as training:
            trainer = TextTrainer(training, Vocabulary.fit)
        return cls(stop_words, {"counts": trainer.fit(RIDGE)}, "counts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostClassifier":
        payload = Journal(spark, path).require_latest()
        models = {
            name: TextClassifier.from_dict(model)
            for name, model in payload["models"].items()
        }
        return cls(payload["stop_words"], models, payload["chosen"])

    @property
    def model(self) -> TextClassifier:
        return self.models[self.chosen]

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).append(asdict(self))

    def score(self, posts: DataFrame) -> DataFrame:
        """Replace ``tweet`` with ``known_terms``, ``probability`` and ``prediction``. Supports streaming DataFrames."""
        prepared = self.model.prepare(with_terms(posts, "tweet", self.stop_words))
        known_terms = (
            self.model.features.known_terms().cast("bigint").alias("known_terms")
        )
        probability = self.model.probability().alias("probability")
        scored = prepared.select(*posts.drop("tweet").columns, known_terms, probability)
        return scored.withColumn("prediction", predicted_label(col("probability")))


def train_and_save_post_classifier(
    spark: SparkSession, data_dir: str, path: str
) -> None:
    """Train on all labelled tweets and save the classifier as a new version under ``path``."""
    PostClassifier.fit(
        read_table(spark, data_dir, "tweets"), read_stop_words(spark, data_dir)
    ).save(spark, path)


def score_posts(
    spark: SparkSession, model_dir: str, location: str, output_dir: str | None = None
) -> DataFrame:
    """Score Parquet files of posts with a saved classifier, and write the scores as a table.

    Returns one row per distinct post. Posts with no ``known_terms`` get the intercept-only probability.
    """
    scores = _score_posts(
        PostClassifier.load(spark, model_dir),
        spark.read.parquet(location).select("tweet_id", "tweet"),
    )
    return StoredTable(
        spark, f"{resolve_job_folder(spark, output_dir)}/post_scores"
    ).replace(scores)


def feed_batch_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the classifier and save it as ``post_classifier``, then load it to score every feed post."""
    job_dir = resolve_job_folder(spark, output_dir)
    train_and_save_post_classifier(spark, data_dir, f"{job_dir}/post_classifier")
    return score_posts(
        spark, f"{job_dir}/post_classifier", table_path(data_dir, "tweet_feed"), job_dir
    )


def feed_author_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of posts flagged as abusive per author. Null authors are grouped into one row."""
    classifier = PostClassifier.fit(
        read_table(spark, data_dir, "tweets"), read_stop_words(spark, data_dir)
    )
    posts = read_table(spark, data_dir, "tweet_feed").select(
        "tweet_id", "author_id", "tweet"
    )
    agg_exprs = [
        count("*").alias("posts"),
        F.sum("prediction").alias("flagged"),
        avg("prediction").alias("flagged_share"),
        avg("probability").alias("mean_probability"),
    ]
    return _score_posts(classifier, posts).groupBy("author_id").agg(*agg_exprs)


def feed_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each post's vocabulary terms, using document frequencies from the labelled tweets.

    Returns one row per post and term, with term frequency ``n``. The feed does not affect the IDF values.
    """
    tweets = read_table(spark, data_dir, "tweets")
    stop_words = read_stop_words(spark, data_dir)
    vocabulary = Vocabulary.fit(tokenise_posts(tweets, stop_words))
    idf = array_literal(vocabulary.idf(tweets.count()), "double")[col("term_index")]
    posts = with_terms(read_posts(spark, data_dir), "tweet", stop_words)
    return vocabulary.counts(posts, "tweet_id").select(
        "tweet_id", "term", "n", (col("n") * idf).alias("weight")
    )


def feed_author_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top five terms by TF-IDF, treating all of an author's posts as one document.

    Terms used by only one author and posts with a null author are excluded. Ties are broken by term.
    """
    feed = read_table(spark, data_dir, "tweet_feed")
    authored_posts = feed.select("author_id", "tweet_id", "tweet").dropna(
        subset="author_id"
    )
    key_profile = KeyProfile.of(authored_posts, "author_id")
    stop_words = read_stop_words(spark, data_dir)

    def count_terms_by_author(posts: DataFrame) -> DataFrame:
        return term_counts_by_group(
            with_terms(deduplicate_posts(posts), "tweet", stop_words), "author_id"
        )

    # One shuffle by author covers both deduplication and counting. Hot keys are partitioned by post and term instead.
    num_partitions = estimate_post_partitions(authored_posts)
    regular_posts = authored_posts.filter(~key_profile.is_hot).repartition(
        num_partitions, "author_id"
    )
    hot_key_posts = authored_posts.filter(key_profile.is_hot).repartition(
        num_partitions, "tweet_id"
    )
    term_counts = count_terms_by_author(regular_posts).union(
        count_terms_by_author(hot_key_posts)
    )
    return top_terms_per_group(
        term_counts, "author_id", key_profile.values, TERMS_PER_AUTHOR
    )


def feed_approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 5,000 most frequent terms as candidates for the next vocabulary.

    ``estimate`` is guaranteed to within 1/100,000 of total occurrences. A sketch with that error bound
    needs about as many counters as there are distinct terms per task, so plain pre-aggregated counts
    cost no more, merge in parallel, and happen to be exact.
    """
    posts = read_posts(spark, data_dir)
    terms = with_terms(posts, "tweet", read_stop_words(spark, data_dir)).select(
        explode_outer("terms").alias("term")
    )
    counts = terms.dropna().groupBy("term").agg(count("*").alias("estimate"))
    ranked = top_n(
        counts, [desc("estimate"), asc("term")], VOCABULARY_SIZE, "term_rank"
    )
    return ranked.select("term_rank", "term", "estimate")


def _score_posts(classifier: PostClassifier, posts: DataFrame) -> DataFrame:
    """Score posts, then deduplicate them, so that only a few numeric columns are shuffled rather than the text."""
    return deduplicate_posts(classifier.score(spread(posts)))
