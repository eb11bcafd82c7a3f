"""Rows hashed or sorted per task must stay bounded as the feed grows, even with few shuffle partitions configured."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, spark_partition_id

from fitloom.operators import terms
from fitloom.operators.skew import lookup_join
from fitloom.plans.tweets import feed, prepare
from fitloom.plans.tweets.sql import AUTHOR_TOP_TERMS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_tables,
)

POSTS_PER_CORE = 800


@pytest.fixture
def feed_dir(spark, tmp_path, monkeypatch):
    """Write a feed sized for about four tasks per core, at roughly 200 posts or 1,000 terms per task."""
    monkeypatch.setattr(prepare, "POST_BYTES_PER_TASK", 13_000, raising=False)
    monkeypatch.setattr(terms, "USAGE_BYTES_PER_TASK", 44_000, raising=False)
    rng = random.Random(7)
    words = [f"w{index}" for index in range(500)]
    # Synthetic posts with skew (one author writes 10% of them) and some duplicates.
    posts = [
        {
            "tweet_id": key,
            "author_id": key // 4 if key % 10 else -1,
            "tweet": " ".join(rng.choices(words, k=5)),
        }
        for key in range(POSTS_PER_CORE * spark.sparkContext.defaultParallelism)
    ]
    return write_tables(tmp_path, tweet_feed=posts + posts[::25])


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_author_term_counting_and_ranking_use_bounded_partitions(
    spark, feed_dir, monkeypatch
):
    max_partition_sizes = []

    def track_partition_size(transform):
        def wrapper(df, *args):
            max_partition_sizes.append(max_partition_rows(df))
            return transform(df, *args)

        return wrapper

    monkeypatch.setattr(
        feed, "top_terms_per_group", track_partition_size(feed.top_terms_per_group)
    )
    monkeypatch.setattr(
        terms, "top_per_group", track_partition_size(terms.top_per_group)
    )
    assert_matches_sql(
        feed.feed_author_top_terms(spark, feed_dir), feed_dir, AUTHOR_TOP_TERMS
    )
    max_rows_counted, max_rows_ranked = max_partition_sizes
    assert max_rows_counted < 2_000 and max_rows_ranked < 2_000


def test_post_deduplication_uses_bounded_partitions(spark, feed_dir):
    posts_df = prepare.read_posts(spark, feed_dir)
    assert posts_df.count() == POSTS_PER_CORE * spark.sparkContext.defaultParallelism
    assert max_partition_rows(posts_df) < 400


def test_lookup_join_uses_requested_task_count_above_broadcast_threshold(spark):
    df = spark.range(3_000).withColumn("key", least("id", lit(2_000)))
    lookup_df = spark.range(2_500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(df, lookup_df, "key", max_broadcast_bytes=1_000, tasks=20)
    assert_same_rows(collect_rows(joined_df), collect_rows(df.join(lookup_df, "key")))
    assert max_partition_rows(joined_df) < 300
