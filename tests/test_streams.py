"""Streaming jobs must produce the same final result regardless of micro-batch boundaries or restarts."""

import random
from itertools import count

import numpy as np
import pytest

from fitloom.plans.cars.prepare import MEAN_COLUMNS
from fitloom.plans.cars.prototypes import car_kmeans_from_prototypes
from fitloom.plans.churn import sql as churn_sql
from fitloom.plans.churn.models import churn_score_updates
from fitloom.plans.churn.updates import churn_merge_updates
from fitloom.plans.tweets.feed import feed_batch_scoring
from fitloom.sources.folders import Journal
from fitloom.sources.schemas import CSV_LAYOUTS
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import stream_table
from fitloom.streaming import cars, customers, posts, predictions, sql
from tests import brute_force
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    column_values,
    append_table_file,
    collect_rows,
    write_tables,
)


class Interrupted(Exception):
    pass


@pytest.fixture
def in_deliveries(spark, tmp_path, monkeypatch):
    """Return a runner that randomly splits a table into three batches and runs a job after each arrives.

    For the second batch, a failure is injected before the first commit. The job is then restarted with
    one more commit allowed per attempt until it succeeds, to exercise recovery from crashes between writes.
    """
    original_append = Journal.append

    def run_with_injected_failure(job, data_dir, commits_allowed):
        commit_counter = count()

        def commit_or_fail(journal, entry):
            if next(commit_counter) == commits_allowed:
                raise Interrupted
            original_append(journal, entry)

        with monkeypatch.context() as patcher:
            patcher.setattr(Journal, "append", commit_or_fail)
            try:
                return job(spark, data_dir, tmp_path / "out")
            except Exception as error:
                assert "Interrupted" in repr(error) + str(error)
                return None

    def run_in_batches(job, table):
        rows = random.Random(5).sample(
            EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
        )
        data_dir = write_tables(
            tmp_path / "in", **EDGE_CASE_TABLES | {table: rows[0::3]}
        )
        job(spark, data_dir, tmp_path / "out")
        append_table_file(data_dir, table, rows[1::3])
        assert run_with_injected_failure(job, data_dir, commits_allowed=0) is None
        assert any(
            run_with_injected_failure(job, data_dir, commits_allowed) is not None
            for commits_allowed in range(1, 9)
        )
        append_table_file(data_dir, table, rows[2::3])
        return job(spark, data_dir, tmp_path / "out")

    return run_in_batches


@pytest.mark.parametrize(
    "job, table, definition",
    [
        (posts.stream_term_idf, "tweet_feed", sql.TERM_FREQUENCIES),
        (posts.stream_vocabulary_coverage, "tweet_feed", sql.VOCABULARY_COVERAGE),
        (predictions.stream_daily_confusion, "prediction_log", sql.DAILY_CONFUSION),
        (customers.stream_churn_crosstab, "subscriber_updates", sql.CONTRACT_CROSSTAB),
        (churn_merge_updates, "subscriber_updates", churn_sql.MERGED_CUSTOMERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_result_matches_full_table_sql(
    in_deliveries, odd_dir, job, table, definition
):
    assert_matches_sql(in_deliveries(job, table), odd_dir, definition)


def test_stream_scores_each_post_once_and_matches_batch_scoring(
    spark, in_deliveries, odd_dir
):
    posted_days = {
        post["tweet_id"]: post["posted_at"].date()
        for post in EDGE_CASE_TABLES["tweet_feed"]
    }
    batch_df = feed_batch_scoring(spark, odd_dir).drop("known_terms")
    expected = [
        {"tweet_id": row["tweet_id"], "posted_day": posted_days[row["tweet_id"]]} | row
        for row in collect_rows(batch_df)
    ]
    assert_same_rows(
        collect_rows(in_deliveries(posts.stream_tweet_scoring, "tweet_feed")), expected
    )


def test_stream_keeps_churn_score_of_latest_update_per_customer(
    spark, in_deliveries, odd_dir
):
    sorted_updates = sorted(
        EDGE_CASE_TABLES["subscriber_updates"],
        key=lambda row: (row["changed_at"], row["update_id"]),
    )
    latest_update_ids = {
        row["customer_id"]: row["update_id"]
        for row in sorted_updates
        if row["customer_id"] is not None
    }
    batch_df = churn_score_updates(spark, odd_dir).select(
        "customer_id", "update_id", "scored", "probability"
    )
    expected = [
        row
        for row in collect_rows(batch_df)
        if row["update_id"] in latest_update_ids.values()
    ]
    assert_same_rows(
        collect_rows(
            in_deliveries(customers.stream_churn_scoring, "subscriber_updates")
        ),
        expected,
    )


def test_streaming_kmeans_counts_each_car_once(in_deliveries, odd_dir):
    clusters, (_, raw) = collect_rows(
        in_deliveries(cars.stream_car_kmeans, "cars")
    ), brute_force.kept_cars(odd_dir)
    means = np.array([[row[name] for name in MEAN_COLUMNS] for row in clusters])
    cluster_sizes = column_values(clusters, "members")
    assert sum(cluster_sizes) == len(raw)
    assert np.array(column_values(clusters, "centre")) == pytest.approx(
        means * brute_force.scale_factors(raw)
    )
    # Exclude horsepower, since earlier batches were imputed with the running mean at that time.
    non_imputed_indices = [
        index for index, name in enumerate(MEAN_COLUMNS) if name != "mean_horsepower"
    ]
    assert (cluster_sizes @ means)[non_imputed_indices] == pytest.approx(
        raw.sum(axis=0)[non_imputed_indices]
    )


def test_streaming_kmeans_has_lower_cost_than_prototypes(spark, medium_dir):
    (_, raw), (_, initial_centres) = brute_force.kept_cars(
        medium_dir
    ), brute_force.prototypes(medium_dir)
    points = raw * brute_force.scale_factors(raw)
    centres = column_values(
        collect_rows(cars.stream_car_kmeans(spark, medium_dir)), "centre"
    )
    distances = brute_force.squared_distances(points, centres)
    cost = distances.min(axis=1).sum()
    assert (
        cost
        < brute_force.squared_distances(
            points, initial_centres * brute_force.scale_factors(raw)
        )
        .min(axis=1)
        .sum()
    )
    assert cost <= 1.05 * brute_force.within_cluster_sse(
        points, distances.argmin(axis=1)
    )


def test_single_micro_batch_matches_batch_kmeans_from_prototypes(spark, medium_dir):
    history = collect_rows(car_kmeans_from_prototypes(spark, medium_dir))
    last_iteration = max(column_values(history, "iteration"))
    final_clusters = index_by_key(
        [row for row in history if row["iteration"] == last_iteration], "prototype_id"
    )
    assert last_iteration > 5
    for row in collect_rows(cars.stream_car_kmeans(spark, medium_dir)):
        assert row["members"] == final_clusters[row["prototype_id"]]["members"]
        assert row["centre"] == pytest.approx(
            final_clusters[row["prototype_id"]]["centre"]
        )


def test_running_stream_picks_up_new_files(spark, odd_dir, tmp_path):
    log_rows = EDGE_CASE_TABLES["prediction_log"]
    data_dir = write_tables(tmp_path / "in [a]", prediction_log=log_rows[:50])
    job = predictions.DailyConfusion(spark, f"{tmp_path}/out")
    query = job.start(
        stream_table(spark, data_dir, "prediction_log", files_per_batch=1),
        interval="1 second",
    )
    try:
        append_table_file(data_dir, "prediction_log", [])
        query.processAllAvailable()
        append_table_file(data_dir, "prediction_log", log_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), odd_dir, sql.DAILY_CONFUSION)


def test_car_profile_counts_each_input_file_once(spark, tmp_path):
    def write_csv(name, *lines):
        (tmp_path / "in" / name).write_text(
            "\r\n".join([CSV_LAYOUTS["cars"].header, *lines]), newline=""
        )

    def profile_horsepower():
        profile = index_by_key(
            collect_rows(
                cars.profile_car_files(spark, f"{tmp_path}/in", tmp_path / "out")
            ),
            "column_name",
        )
        return [
            profile["horsepower"][name] for name in ("n", "missing", "mean", "stddev")
        ]

    (tmp_path / "in").mkdir()
    assert profile_horsepower() == [0, 0, None, None]
    write_csv("first.csv", "1,1,1,90,1,1,1,1,a", "1,1,1,?,1,1,1,1,b", "1,1,1,500")
    assert profile_horsepower() == profile_horsepower() == [1, 1, 90, None]
    write_csv("second.csv", '1,1,1,100,1,1,1,1,"c, d"', "1,1,1, 110 ,1,1,1,1,e")
    assert profile_horsepower() == [3, 1, 100, 10]


def test_rows_with_null_customer_id_are_quarantined(spark, odd_dir, tmp_path):
    churn_merge_updates(spark, odd_dir, tmp_path)
    quarantined_rows = collect_rows(
        StoredTable(spark, f"{tmp_path}/rows_without_customer").read()
    )
    null_key_rows = [
        row
        for row in EDGE_CASE_TABLES["subscribers"]
        + EDGE_CASE_TABLES["subscriber_updates"]
        if row["customer_id"] is None
    ]
    expected = {(row.get("record_id"), row.get("update_id")) for row in null_key_rows}
    assert {
        (row["record_id"], row["update_id"]) for row in quarantined_rows
    } == expected
    assert len(quarantined_rows) == len(expected)
