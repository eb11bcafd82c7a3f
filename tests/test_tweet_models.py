"""Check text classifiers, hashed features and topic clusters against NumPy references and held-out metrics."""

import math
from collections import Counter, defaultdict
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from fitloom.plans.tweets import features, feed, models
from fitloom.plans.tweets.job import (
    feed_tuned_scoring_job,
    tweet_classifier_job,
    tweet_model_evaluation,
)
from fitloom.plans.tweets.prepare import read_posts
from fitloom.sources.stored import StoredTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    column_values,
    write_shuffled_tables,
    collect_rows,
    read_table_rows,
    write_tables,
)


def get_confusion_counts(row):
    return Counter(
        {
            (label, prediction): row[f"label{label}_pred{prediction}"]
            for label in (0, 1)
            for prediction in (0, 1)
        }
    )


def compute_f1(confusion, label):
    return (
        2
        * confusion[label, label]
        / (2 * confusion[label, label] + confusion[0, 1] + confusion[1, 0])
    )


def test_both_saved_models_reproduce_evaluation_metrics(spark, filled_dir, tmp_path):
    scores = collect_rows(feed_tuned_scoring_job(spark, filled_dir, tmp_path))
    assert_same_rows(
        collect_rows(StoredTable(spark, f"{tmp_path}/tuned_scores").read()), scores
    )
    tweets = index_by_key(
        [row for row in scores if row["source"] == "tweets"], "tweet_id"
    )
    posts = index_by_key([row for row in scores if row["source"] == "feed"], "tweet_id")
    assert tweets.keys() == set(
        column_values(brute_force.read_labelled_tweets(filled_dir), "tweet_id")
    )
    assert posts.keys() == set(
        column_values(read_table_rows(filled_dir, "tweet_feed"), "tweet_id")
    )
    assert all(
        row["prediction"] == (row[f"{row['better_model']}_probability"] > 0.5)
        for row in scores
    )

    classifier = feed.PostClassifier.load(spark, f"{tmp_path}/tuned_classifier")
    evaluations = index_by_key(
        collect_rows(tweet_model_evaluation(spark, filled_dir)), "model_name"
    )
    assert evaluations.keys() == {"tfidf", "counts"}
    for name, metrics in evaluations.items():
        confusion = Counter(
            (row["label"], row[f"{name}_probability"] > 0.5)
            for row in scores
            if row["split"] == "test"
        )
        recalls = [
            confusion[label, label] / (confusion[label, 0] + confusion[label, 1])
            for label in (0, 1)
        ]
        assert (
            get_confusion_counts(metrics),
            metrics["total"],
            metrics["labelled_rows"],
        ) == (confusion, confusion.total(), len(tweets))
        assert metrics["roc_area"] == pytest.approx(np.mean(recalls))
        assert [metrics["f1_label0"], metrics["f1_label1"]] == pytest.approx(
            [compute_f1(confusion, 0), compute_f1(confusion, 1)]
        )
        assert (metrics["l1_share"], metrics["penalty"]) == astuple(
            classifier.models[name].penalty
        )
        assert metrics["better_model"] == classifier.chosen

        model_scores_df = replace(classifier, chosen=name).score(
            read_posts(spark, filled_dir)
        )
        assert all(
            row["probability"] == posts[row["tweet_id"]][f"{name}_probability"]
            for row in collect_rows(model_scores_df)
        )


def test_job_selects_model_with_best_held_out_auc(
    spark, filled_dir, medium_dir, tmp_path, report
):
    predictions = index_by_key(
        collect_rows(tweet_classifier_job(spark, filled_dir, report, tmp_path)),
        "tweet_id",
    )
    tweets = brute_force.read_labelled_tweets(filled_dir)
    assert {key: row["label"] for key, row in predictions.items()} == {
        row["tweet_id"]: row["label"] for row in tweets
    }

    test_rows = [row for row in predictions.values() if row["split"] == "test"]
    labels = column_values(test_rows, "label")
    test_predictions = {
        name: column_values(test_rows, f"{name}_prediction")
        for name in ("tfidf", "counts")
    }
    auc_by_model = {
        name: brute_force.roc_area(labels, test_predictions[name])
        for name in test_predictions
    }
    best_model = (
        "tfidf" if auc_by_model["tfidf"] > auc_by_model["counts"] + 1e-12 else "counts"
    )
    assert (
        set(column_values(predictions.values(), "better_model"))
        == {best_model}
        == {report.sections["Better model"]}
    )
    reported_auc = report.sections[
        "Test areas under the ROC and precision-recall curves"
    ]
    assert {
        row["model_name"]: row["roc_area"] for row in reported_auc
    } == pytest.approx(auc_by_model)
    if filled_dir == medium_dir:
        assert min(auc_by_model.values()) >= 0.65

    confusion_by_model = {
        name: Counter(zip(labels, test_predictions[name])) for name in test_predictions
    }
    f1 = {
        (row["model_name"], row["label"]): row["f1"]
        for row in report.sections["Test F1 per label"]
    }
    assert f1 == pytest.approx(
        {
            (name, label): compute_f1(confusion_by_model[name], label)
            for name in test_predictions
            for label in (0, 1)
        }
    )
    assert {
        row["model_name"]: get_confusion_counts(row)
        for row in report.sections["Test confusion counts and accuracy"]
    } == confusion_by_model
    label_counts = {
        row["label"]: row["label_count"]
        for row in report.sections["Distinct labels and their counts"]
    }
    assert label_counts == Counter(
        column_values(read_table_rows(filled_dir, "tweets"), "label")
    )
    assert (
        report.sections["Rows"] == sum(label_counts.values())
        and len(report.sections["First rows"]) == 5
    )

    rescored_df = feed.score_posts(
        spark, f"{tmp_path}/tuned_classifier", f"{filled_dir}/tweets.parquet"
    )
    rescored_predictions = {
        row["tweet_id"]: row["prediction"] for row in collect_rows(rescored_df)
    }
    assert all(
        rescored_predictions[key] == row[f"{best_model}_prediction"]
        for key, row in predictions.items()
    )

    predictions_by_terms = defaultdict(set)
    for tweet in tweets:
        row = predictions[tweet["tweet_id"]]
        predictions_by_terms[tuple(sorted(tweet["terms"]))].add(
            (row["tfidf_prediction"], row["counts_prediction"])
        )
    assert all(
        len(distinct_predictions) == 1
        for distinct_predictions in predictions_by_terms.values()
    )


@pytest.mark.parametrize(
    "search", [models.tweet_tfidf_grid_search, models.tweet_counts_grid_search]
)
def test_grid_search_selects_first_trial_with_best_score(
    spark, filled_dir, medium_dir, search
):
    trials = collect_rows(search(spark, filled_dir))
    param_grid = [
        (1, 0.0, 0.1),
        (2, 0.0, 0.2),
        (3, 0.5, 0.1),
        (4, 0.5, 0.2),
        (5, 1.0, 0.1),
        (6, 1.0, 0.2),
    ]
    assert [
        (trial["setting"], trial["l1_share"], trial["penalty"]) for trial in trials
    ] == param_grid
    assert set(column_values(trials, "labelled_rows")) == {
        len(brute_force.read_labelled_tweets(filled_dir))
    }
    best_trial = max(trials, key=lambda trial: trial["mean_score"])
    for trial in trials:
        assert trial["mean_score"] == pytest.approx(sum(trial["fold_scores"]) / 3)
        assert (
            trial["chosen"]
            == (trial is best_trial)
            == (trial["test_score"] is not None)
        )
    if filled_dir == medium_dir:
        assert best_trial["test_score"] >= 0.65


def test_cross_validation_excludes_validation_fold_from_training(spark, small_dir):
    folds = {
        row["tweet_id"]: row["fold"]
        for row in collect_rows(features.tweet_split_and_folds(spark, small_dir))
    }
    tweets = brute_force.read_labelled_tweets(small_dir)
    expected = []
    for fold in range(3):
        validation_rows = [
            tweet for tweet in tweets if folds[tweet["tweet_id"]] == fold
        ]
        train_rows = [
            tweet for tweet in tweets if folds[tweet["tweet_id"]] not in (fold, None)
        ]
        predictions = (
            brute_force.LogisticProblem(train_rows, l1_share=0).probabilities(
                validation_rows
            )
            > 0.5
        )
        expected.append(
            brute_force.roc_area(column_values(validation_rows, "label"), predictions)
        )
    assert collect_rows(models.tweet_counts_grid_search(spark, small_dir))[0][
        "fold_scores"
    ] == pytest.approx(expected)


def test_logistic_weights_minimise_regularised_objective(spark, filled_dir):
    weight_rows = collect_rows(models.tweet_logistic_weights(spark, filled_dir))
    for penalty_kind, l1_ratio in (("ridge", 0.0), ("elastic", 0.5)):
        problem = brute_force.problem_of(filled_dir, l1_ratio)
        weights = {
            row["term"]: row["weight"]
            for row in weight_rows
            if row["penalty_kind"] == penalty_kind
        }
        assert weights.keys() == {"(intercept)", *problem.terms}
        objective = problem.objective(
            np.array([weights[term] for term in problem.terms]), weights["(intercept)"]
        )
        assert objective == pytest.approx(
            problem.objective(*problem.minimiser), rel=1e-4
        )


def test_single_class_input_returns_no_weights(spark, odd_dir, tmp_path):
    tweets = [
        tweet for tweet in read_table_rows(odd_dir, "tweets") if tweet["label"] != 0
    ]
    assert models.tweet_logistic_weights(
        spark, write_tables(tmp_path, tweets=tweets)
    ).isEmpty()


def test_feed_scores_and_author_rates_match_reference_model(
    spark, filled_dir, tmp_path
):
    problem = brute_force.problem_of(filled_dir, 0.0)
    posts = brute_force.read_posts_with_terms(filled_dir, "tweet_feed")
    scores_by_id = index_by_key(
        collect_rows(feed.feed_batch_scoring(spark, filled_dir, tmp_path)), "tweet_id"
    )
    scores = [scores_by_id[post["tweet_id"]] for post in posts]
    assert column_values(scores, "probability") == pytest.approx(
        problem.probabilities(posts), abs=0.002
    )
    assert (
        column_values(scores, "known_terms")
        == brute_force.count_matrix(posts, problem.terms).sum(axis=1).tolist()
    )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scores)
    assert_same_rows(
        collect_rows(StoredTable(spark, f"{tmp_path}/post_scores").read()), scores
    )

    scores_by_author = defaultdict(list)
    for post, score in zip(posts, scores):
        scores_by_author[post["author_id"]].append(score)
    expected = [
        {
            "author_id": author_id,
            "posts": len(author_scores),
            "flagged": sum(column_values(author_scores, "prediction")),
            "flagged_share": sum(column_values(author_scores, "prediction"))
            / len(author_scores),
            "mean_probability": sum(column_values(author_scores, "probability"))
            / len(author_scores),
        }
        for author_id, author_scores in scores_by_author.items()
    ]
    assert_same_rows(
        collect_rows(feed.feed_author_flag_rates(spark, filled_dir)), expected
    )


def test_hashed_tfidf_weights_match_reference(spark, any_dir, medium_dir):
    hashed = index_by_key(
        collect_rows(features.tweet_hashed_tfidf(spark, any_dir)), "tweet_id"
    )
    tweets = brute_force.read_posts_with_terms(any_dir, "tweets")
    assert {key: row["terms"] for key, row in hashed.items()} == {
        row["tweet_id"]: row["terms"] for row in tweets
    }

    bucket_by_term = {
        term: bucket
        for row in hashed.values()
        for term, bucket in zip(row["terms"], row["term_buckets"])
    }
    doc_freqs = Counter(
        bucket for row in hashed.values() for bucket in set(row["term_buckets"])
    )
    idf = {
        bucket: math.log((len(tweets) + 1) / (doc_freq + 1)) if doc_freq >= 2 else 0
        for bucket, doc_freq in doc_freqs.items()
    }
    assert set(doc_freqs) <= set(range(400))
    for row in hashed.values():
        assert row["term_buckets"] == [bucket_by_term[term] for term in row["terms"]]
        counts = sorted(Counter(row["term_buckets"]).items())
        assert list(zip(row["buckets"], row["counts"], strict=True)) == counts
        assert row["weights"] == pytest.approx(
            [count * idf[bucket] for bucket, count in counts]
        )
    if any_dir == medium_dir:
        assert max(Counter(bucket_by_term.values()).values()) <= 0.01 * len(
            bucket_by_term
        )


def test_bucket_collisions_match_hashing_tf(spark, any_dir):
    occurrences = Counter(
        term
        for tweet in brute_force.read_posts_with_terms(any_dir, "tweets")
        for term in tweet["terms"]
    )
    single_term_df = spark.createDataFrame(
        [([term],) for term in sorted(occurrences)], "terms array<string>"
    )
    buckets = defaultdict(Counter)
    for (term,), vector in (
        HashingTF(numFeatures=400, inputCol="terms").transform(single_term_df).collect()
    ):
        buckets[int(vector.indices[0])][term] = occurrences[term]
    expected = [
        {
            "bucket": bucket,
            "term": term,
            "occurrences": n,
            "share": n / term_counts.total(),
        }
        for bucket, term_counts in buckets.items()
        for term, n in term_counts.items()
    ]
    assert_same_rows(
        collect_rows(features.tweet_bucket_collisions(spark, any_dir)), expected
    )


def test_topic_clustering_assigns_most_tweets_to_nearest_centroid(
    spark, filled_dir, tmp_path
):
    topics = index_by_key(
        collect_rows(models.tweet_topic_clusters(spark, filled_dir)), "tweet_id"
    )
    tweets = brute_force.read_posts_with_terms(filled_dir, "tweets")
    counts = brute_force.count_matrix(tweets, brute_force.vocabulary(tweets))
    weights = counts * np.log((len(tweets) + 1) / ((counts > 0).sum(axis=0) + 1))
    nonzero_mask = weights.any(axis=1)
    tweet_ids = np.array(column_values(tweets, "tweet_id"))[nonzero_mask].tolist()
    assert {key: row["known_terms"] for key, row in topics.items()} == dict(
        zip(tweet_ids, counts[nonzero_mask].sum(axis=1))
    )

    points = weights[nonzero_mask] / np.linalg.norm(
        weights[nonzero_mask], axis=1, keepdims=True
    )
    cluster_ids = np.array([topics[key]["cluster"] for key in tweet_ids])
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert brute_force.share_nearest_own_mean(points, cluster_ids) >= 0.9
    rerun_df = models.tweet_topic_clusters(
        spark, write_shuffled_tables(filled_dir, tmp_path, "tweets", "stop_words")
    )
    assert index_by_key(collect_rows(rerun_df), "tweet_id") == topics


def test_split_and_folds_have_expected_proportions_per_label(
    spark, medium_dir, tmp_path
):
    assignments = collect_rows(features.tweet_split_and_folds(spark, medium_dir))
    assert (
        index_by_key(assignments, "tweet_id").keys()
        == index_by_key(brute_force.read_labelled_tweets(medium_dir), "tweet_id").keys()
    )
    assert all((row["fold"] is None) == (row["split"] == "test") for row in assignments)
    for labels in ({0}, {1}, {0, 1}):
        fold_counts = Counter(
            row["fold"] for row in assignments if row["label"] in labels
        )
        train_count = fold_counts.total() - fold_counts[None]
        assert (
            abs(train_count - 0.7 * fold_counts.total())
            <= 4 * math.sqrt(0.21 * fold_counts.total()) + 1
        )
        assert all(
            abs(fold_counts[fold] - train_count / 3) <= 2 * math.sqrt(train_count) + 1
            for fold in range(3)
        )
    assert_same_rows(
        collect_rows(
            features.tweet_split_and_folds(
                spark, write_shuffled_tables(medium_dir, tmp_path, "tweets")
            )
        ),
        assignments,
    )
