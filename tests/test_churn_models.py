"""Tests for the churn random forests, train/test split and segments, using holdout metrics and brute-force references."""

import math
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from fitloom.operators.forest import Forest, ForestParams, ForestTrainer
from fitloom.operators.splitting import held_out_rows, training_rows, with_split
from fitloom.plans.churn import models
from fitloom.plans.churn.explore import (
    CROSSTAB_ATTRIBUTES,
    churn_class_counts,
    churn_clean_table,
)
from fitloom.plans.churn.features import churn_train_test_split
from fitloom.plans.churn.job import churn_prediction_job
from fitloom.plans.churn.prepare import (
    NUMERIC_COLUMNS,
    CHARGE_COLUMNS,
    clean_subscribers,
    read_cleaned_subscribers,
    filter_trainable_rows,
    with_churn_label,
)
from fitloom.plans.churn.retraining import CUTOFF, churn_retraining_job
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import table_path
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


def assert_predicts_every_row(predictions, customers):
    class_counts = Counter(column_values(customers, "churn"))
    majority_class = "Yes" if class_counts["Yes"] > class_counts["No"] else "No"
    labels = {
        row["record_id"]: int(row["churn"] != majority_class) for row in customers
    }
    assert {
        key: row["label"] for key, row in index_by_key(predictions, "record_id").items()
    } == labels
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in predictions
    )


def held_out(predictions):
    return [row for row in predictions if row["split"] == "test"]


def compute_auc(predictions):
    return brute_force.roc_area(
        column_values(predictions, "label"), column_values(predictions, "probability")
    )


def test_job_predicts_every_trainable_row_and_reports_metrics(spark, any_dir, report):
    predictions = collect_rows(churn_prediction_job(spark, any_dir, report))
    customers = brute_force.read_trainable_customers(any_dir)
    assert_predicts_every_row(predictions, customers)

    probabilities_by_charges = defaultdict(set)
    by_id = index_by_key(predictions, "record_id")
    for row in customers:
        probabilities_by_charges[row["monthly_charges"], row["total_charges"]].add(
            by_id[row["record_id"]]["probability"]
        )
    assert all(
        len(probabilities) == 1 for probabilities in probabilities_by_charges.values()
    )

    assert report.sections["Rows"] == len(read_table_rows(any_dir, "subscribers"))
    assert report.sections["Rows"] - report.sections["Unusable rows dropped"] == len(
        customers
    )
    (metrics,) = report.sections["Test confusion counts and accuracy"]
    assert metrics["total"] == len(held_out(predictions))
    assert metrics["correct"] == sum(
        row["label"] == row["prediction"] for row in held_out(predictions)
    )


def test_job_generalises_and_is_independent_of_file_layout(
    spark, medium_dir, tmp_path, report
):
    predictions = collect_rows(churn_prediction_job(spark, medium_dir, report))
    test_rows = held_out(predictions)
    assert compute_auc(test_rows) >= 0.65
    baseline_accuracy = 1 - np.mean(column_values(test_rows, "label"))
    assert (
        np.mean([row["label"] == row["prediction"] for row in test_rows])
        >= baseline_accuracy - 0.03
    )

    shuffled_predictions = collect_rows(
        churn_prediction_job(
            spark, write_shuffled_tables(medium_dir, tmp_path, "subscribers"), report
        )
    )
    assert index_by_key(shuffled_predictions, "record_id") == index_by_key(
        predictions, "record_id"
    )


def test_forest_matches_mllib_baseline(spark, medium_dir):
    df = with_split(
        with_churn_label(
            filter_trainable_rows(read_cleaned_subscribers(spark, medium_dir))
        ),
        "record_id",
    )
    actual = collect_rows(
        ForestTrainer(training_rows(df), "record_id", CHARGE_COLUMNS)
        .fit()
        .score(held_out_rows(df))
    )

    features_df = VectorAssembler(
        inputCols=CHARGE_COLUMNS, outputCol="features"
    ).transform(df)
    baseline_model = RandomForestClassifier(maxDepth=10, numTrees=50, seed=1123).fit(
        training_rows(features_df)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    expected = collect_rows(
        baseline_model.transform(held_out_rows(features_df)).select(
            "record_id", "label", probability
        )
    )

    assert column_values(actual, "record_id") == column_values(expected, "record_id")
    assert compute_auc(actual) == pytest.approx(compute_auc(expected), abs=0.01)
    assert (
        np.corrcoef(
            column_values(actual, "probability"), column_values(expected, "probability")
        )[0, 1]
        > 0.95
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path, report):
    before = index_by_key(
        collect_rows(models.churn_forest_all_features(spark, small_dir, report)),
        "record_id",
    )
    test_ids = set(column_values(held_out(before.values()), "record_id"))
    input_rows = read_table_rows(small_dir, "subscribers")
    relabelled = [
        row | {"churn": "No"} if row["record_id"] in test_ids else row
        for row in input_rows
    ]
    after = collect_rows(
        models.churn_forest_all_features(
            spark, write_tables(tmp_path, subscribers=relabelled[::-1]), report
        )
    )
    assert all(
        row["probability"] == before[row["record_id"]]["probability"] for row in after
    )


def test_forest_on_all_features_predicts_every_trainable_row(
    spark, any_dir, medium_dir, report
):
    predictions = collect_rows(models.churn_forest_all_features(spark, any_dir, report))
    assert_predicts_every_row(
        predictions, brute_force.read_trainable_customers(any_dir, NUMERIC_COLUMNS)
    )
    if any_dir == medium_dir:
        assert compute_auc(held_out(predictions)) >= 0.73


def test_duplicate_feature_rows_do_not_inflate_noise_importance(spark):
    def random_int_sql(seed, upper_bound):
        return f"pmod(xxhash64(id, {seed}), {upper_bound})"

    df = spark.range(100_000).selectExpr(
        "id", f"{random_int_sql(1, 4)} AS real", f"{random_int_sql(2, 4)} AS noise"
    )
    df = df.selectExpr("*", f"int({random_int_sql(3, 10)} < 2 + 2 * real) AS label")
    features_df = VectorAssembler(
        inputCols=["real", "noise"], outputCol="features"
    ).transform(df)
    baseline_model = RandomForestClassifier(maxDepth=10, numTrees=50, seed=1123).fit(
        features_df
    )
    noise_importance = (
        ForestTrainer(df, "id", ["real", "noise"]).fit().importances()["noise"]
    )
    assert noise_importance == pytest.approx(
        baseline_model.featureImportances[1], abs=0.01
    )


@pytest.mark.parametrize("most_listed", [256, 0])
def test_forest_encodes_null_separately_and_scores_unseen_categories(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr("fitloom.operators.encoding.MAX_LISTED_CATEGORIES", most_listed)
    colours = ["red", "red", None, "null", ""] * 20
    examples = [
        (key, 1, colour, int(colour is None)) for key, colour in enumerate(colours)
    ]
    train_df = spark.createDataFrame(
        examples, "id int, size int, colour string, label int"
    )
    ForestTrainer(train_df, "id", ["size"], ["colour"]).fit(
        ForestParams(max_depth=2, trees=5)
    ).save(spark, str(tmp_path))
    inference_df = spark.createDataFrame(
        [(1, None), (1, "null"), (1, ""), (1, "new")], "size int, colour string"
    )
    scored = collect_rows(Forest.load(spark, str(tmp_path)).score(inference_df))
    assert column_values(scored, "prediction") == [1, 0, 0, 0]
    with pytest.raises(ValueError, match="colour has 4 categories"):
        ForestTrainer(train_df, "id", ["size"], ["colour"], max_categories=3)


def test_job_report_is_complete_with_high_cardinality_contracts(
    spark, small_dir, tmp_path, report
):
    input_rows = [
        row | {"contract": f"c{index % 300}"}
        for index, row in enumerate(read_table_rows(small_dir, "subscribers"))
    ]
    data_dir = write_tables(tmp_path, subscribers=input_rows)
    churn_prediction_job(spark, data_dir, report)
    customers = brute_force.read_trainable_customers(data_dir)
    sections = report.sections

    for name in CROSSTAB_ATTRIBUTES:
        crosstab = (
            collect_rows(sections["Churn by contract"])
            if name == "contract"
            else sections[f"Churn by {name}"]
        )
        cells = {(row["attribute_value"], row["churn"]): row["n"] for row in crosstab}
        values = [
            {None: "null", "No internet service": "No"}.get(row[name], str(row[name]))
            for row in customers
        ]
        counts = Counter(zip(values, column_values(customers, "churn")))
        assert cells == {
            (value, churn): counts[value, churn]
            for value in values
            for churn in ("Yes", "No")
        }

    monthly, total = (column_values(customers, name) for name in CHARGE_COLUMNS)
    non_null_counts = {
        name: len(input_rows) - column_values(input_rows, name).count(None)
        for name in CUSTOMER_SCHEMA
    }
    class_means = {
        (churn, name): np.mean(
            [row[name] for row in customers if row["churn"] == churn]
        )
        for churn in ("Yes", "No")
        for name in CHARGE_COLUMNS
    }
    assert len(sections["First rows"]) == 5 and sections["Schema"].names == list(
        input_rows[0]
    )
    assert {
        row["column_name"]: row["n"] for row in sections["Raw column profiles"]
    } == non_null_counts
    assert sections["Total charges after cleaning"][0]["mean"] == pytest.approx(
        np.mean(total)
    )
    assert {
        row["churn"]: row["churn_count"] for row in sections["Class counts"]
    } == Counter(column_values(customers, "churn"))
    reported_means = {
        (row["churn"], row["column_name"]): row["mean"]
        for row in sections["Charges per class"]
    }
    assert reported_means == pytest.approx(class_means)
    assert sections["Correlation of the charges"][0]["correlation"] == pytest.approx(
        np.corrcoef(monthly, total)[0, 1]
    )
    assert sections["Contracts encoded"] == len(
        set(column_values(customers, "contract"))
    )
    assert (
        len(sections["First feature rows"][0]["contract_one_hot"])
        == sections["Contracts encoded"] - 1
    )


def test_retraining_selects_the_more_accurate_model(
    spark, medium_dir, tmp_path, report
):
    updates = {
        row["update_id"]: row
        for row in read_table_rows(medium_dir, "subscriber_updates")
    }.values()
    pre_cutoff = sorted(
        (row for row in updates if row["changed_at"] < CUTOFF),
        key=itemgetter("changed_at", "update_id"),
    )
    post_cutoff = [row for row in updates if row["changed_at"] >= CUTOFF]
    snapshot = sorted(
        read_table_rows(medium_dir, "subscribers"), key=itemgetter("record_id")
    )
    latest_by_customer = {
        row["customer_id"]: row
        for row in snapshot + pre_cutoff
        if row["customer_id"] is not None
    }

    def is_trainable(row):
        return row["churn"] in ("Yes", "No") and all(
            brute_force.number(row[name]) is not None for name in CHARGE_COLUMNS
        )

    predictions = index_by_key(
        collect_rows(
            churn_retraining_job(spark, medium_dir, output_dir=tmp_path, report=report)
        ),
        "update_id",
    )
    rows = list(predictions.values())
    assert predictions.keys() == set(
        column_values(filter(is_trainable, post_cutoff), "update_id")
    )
    assert set(column_values(rows, "usable_states")) == {
        sum(map(is_trainable, latest_by_customer.values()))
    }

    churned = np.array(column_values(rows, "churn")) == "Yes"
    probabilities = {
        name: np.array(column_values(rows, f"{name}_probability"))
        for name in ("old", "new")
    }
    correct_counts = {
        name: ((probabilities[name] > 0.5) == churned).sum() for name in probabilities
    }
    selected_model = "old" if correct_counts["old"] > correct_counts["new"] else "new"
    assert (
        min(brute_force.roc_area(churned, scores) for scores in probabilities.values())
        >= 0.65
    )
    assert set(column_values(rows, "kept_model")) == {selected_model}
    reported_metrics = report.sections[
        "Confusion counts and accuracy on the later updates"
    ]
    assert {row["model"]: row["correct"] for row in reported_metrics} == correct_counts

    updates_path = table_path(medium_dir, "subscriber_updates")
    rescored = index_by_key(
        collect_rows(
            models.score_customer_states(spark, f"{tmp_path}/churn_model", updates_path)
        ),
        "update_id",
    )
    assert [rescored[key]["probability"] for key in predictions] == probabilities[
        selected_model
    ].tolist()

    relabelled = pre_cutoff + [row | {"churn": "Yes"} for row in post_cutoff]
    relabelled_dir = write_tables(
        tmp_path / "in", subscribers=snapshot, subscriber_updates=relabelled
    )
    relabelled_predictions = index_by_key(
        collect_rows(churn_retraining_job(spark, relabelled_dir, report=report)),
        "update_id",
    )
    assert all(
        [relabelled_predictions[key][f"{name}_probability"] for key in predictions]
        == probabilities[name].tolist()
        for name in probabilities
    )


def test_feature_importances_are_ranked_and_normalised(spark, any_dir, medium_dir):
    ranking = sorted(
        collect_rows(models.churn_feature_importance(spark, any_dir)),
        key=lambda row: row["importance_rank"],
    )
    customers = brute_force.read_trainable_customers(any_dir, NUMERIC_COLUMNS)
    assert column_values(ranking, "importance_rank") == list(range(1, 20))
    assert ranking == sorted(
        ranking, key=lambda row: (-row["importance"], row["attribute"])
    )
    assert set(column_values(ranking, "usable_rows")) == {len(customers)}
    assert sum(column_values(ranking, "importance")) == pytest.approx(
        1 if customers else 0
    )
    if any_dir == medium_dir:
        get_rank = column_values(ranking, "attribute").index
        assert max(get_rank("tenure"), get_rank("contract")) < min(
            get_rank("gender"), get_rank("partner")
        )


def test_grid_search_selects_the_best_mean_accuracy(spark, filled_dir, medium_dir):
    trials = collect_rows(models.churn_forest_grid_search(spark, filled_dir))
    customers = brute_force.read_trainable_customers(filled_dir)
    assert [(trial["max_depth"], trial["trees"]) for trial in trials] == [
        (5, 25),
        (5, 50),
        (10, 25),
        (10, 50),
    ]
    best_trial = max(trials, key=lambda trial: trial["mean_accuracy"])
    for trial in trials:
        assert trial["usable_rows"] == len(customers)
        assert trial["mean_accuracy"] == pytest.approx(
            sum(trial["fold_accuracies"]) / 3
        )
        assert (
            trial["chosen"]
            == (trial is best_trial)
            == (trial["test_accuracy"] is not None)
        )
    if filled_dir == medium_dir:
        baseline_accuracy = column_values(customers, "churn").count("No") / len(
            customers
        )
        accuracies = [
            *column_values(trials, "mean_accuracy"),
            best_trial["test_accuracy"],
        ]
        assert all(
            baseline_accuracy - 0.05 <= accuracy <= 0.9 for accuracy in accuracies
        )


def test_saved_forest_scores_every_update_once(spark, any_dir, medium_dir, tmp_path):
    scores = collect_rows(models.churn_score_updates(spark, any_dir, tmp_path))
    updates = {
        row["update_id"]: row for row in read_table_rows(any_dir, "subscriber_updates")
    }
    assert index_by_key(scores, "update_id").keys() == updates.keys()
    for row in scores:
        assert row["scored"] == all(
            brute_force.number(updates[row["update_id"]][name]) is not None
            for name in CHARGE_COLUMNS
        )
        assert row["predicted_churn"] == (
            ("Yes" if row["probability"] > 0.5 else "No") if row["scored"] else None
        )
    assert_same_rows(
        collect_rows(StoredTable(spark, f"{tmp_path}/update_scores").read()), scores
    )

    updates_path = table_path(any_dir, "subscriber_updates")
    assert_same_rows(
        collect_rows(
            models.score_customer_states(spark, f"{tmp_path}/churn_model", updates_path)
        ),
        scores,
    )
    if any_dir == medium_dir:
        outcomes = [
            row | {"churn": updates[row["update_id"]]["churn"]}
            for row in scores
            if row["scored"]
        ]
        labelled_rows = [
            row | {"label": row["churn"] == "Yes"}
            for row in outcomes
            if row["churn"] in ("Yes", "No")
        ]
        assert compute_auc(labelled_rows) >= 0.65


def test_segment_stats_match_nearest_centroid_assignments(
    spark, filled_dir, medium_dir
):
    segments = sorted(
        collect_rows(models.churn_segments(spark, filled_dir)),
        key=lambda row: row["segment"],
    )
    customers = brute_force.read_trainable_customers(filled_dir, NUMERIC_COLUMNS)
    raw_features = np.array(
        [[row[name] for name in NUMERIC_COLUMNS] for row in customers]
    )
    points = raw_features * brute_force.scale_factors(raw_features)
    distances = brute_force.squared_distances(points, column_values(segments, "centre"))
    assignments = distances.argmin(axis=1)
    churned = np.array(column_values(customers, "churn")) == "Yes"

    assert column_values(segments, "segment") == [0, 1, 2, 3]
    assert column_values(segments, "centre") == sorted(
        column_values(segments, "centre")
    )
    for segment_id, segment in enumerate(segments):
        member_mask = assignments == segment_id
        assert (segment["members"], segment["churned"]) == (
            member_mask.sum(),
            churned[member_mask].sum(),
        )
        assert segment["cost"] == pytest.approx(
            distances[member_mask, segment_id].sum()
        )
    cost = sum(column_values(segments, "cost"))
    assert cost <= 1.05 * brute_force.within_cluster_sse(points, assignments)
    if filled_dir == medium_dir:
        assert cost <= 0.4 * brute_force.within_cluster_sse(points)


def test_split_is_unbiased_and_depends_only_on_record_id(spark, medium_dir, tmp_path):
    split_by_id = {
        row["record_id"]: row["split"]
        for row in collect_rows(churn_train_test_split(spark, medium_dir))
    }
    input_rows = read_table_rows(medium_dir, "subscribers")
    valid_rows = [
        row
        for row in input_rows
        if brute_force.number(row["total_charges"]) is not None
    ]
    ids = sorted(column_values(valid_rows, "record_id"))
    assert sorted(split_by_id) == ids

    ids_per_class = [
        [row["record_id"] for row in valid_rows if row["churn"] == churn]
        for churn in set(column_values(valid_rows, "churn"))
    ]
    for group in [ids, ids[: len(ids) // 2], ids[len(ids) // 2 :], *ids_per_class]:
        train_count = sum(split_by_id[key] == "train" for key in group)
        assert (
            abs(train_count - 0.7 * len(group)) <= 4 * math.sqrt(0.21 * len(group)) + 1
        )

    subset_rows = collect_rows(
        churn_train_test_split(
            spark, write_tables(tmp_path, subscribers=valid_rows[::-7])
        )
    )
    assert all(row["split"] == split_by_id[row["record_id"]] for row in subset_rows)


def test_cleaning_reports_dropped_rows_and_is_idempotent(
    spark, odd_dir, tmp_path, report
):
    cleaned_df = churn_clean_table(spark, odd_dir, tmp_path, report)
    dropped_count = len(read_table_rows(odd_dir, "subscribers")) - cleaned_df.count()
    assert (
        report.sections["Rows dropped for lack of total charges"] == dropped_count > 0
    )
    assert_same_rows(
        collect_rows(
            clean_subscribers(
                StoredTable(spark, f"{tmp_path}/clean_subscribers").read()
            )
        ),
        collect_rows(cleaned_df),
    )


def test_cleaned_rows_remain_queryable_as_a_view(spark, odd_dir):
    total_count = sum(
        column_values(collect_rows(churn_class_counts(spark, odd_dir)), "churn_count")
    )
    assert spark.sql("SELECT count(total_charges) FROM churn").first()[0] == total_count
