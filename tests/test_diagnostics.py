"""Tests for the diagnostic queries against hand-calculated or NumPy reference values."""

from collections import Counter

import numpy as np
import pytest

from fitloom.plans.cars.prototypes import car_segment_outliers
from fitloom.plans.churn.explore import churn_attribute_association
from fitloom.plans.churn.updates import churn_update_drift
from fitloom.plans.predictions.quality import score_calibration, score_gains_by_decile
from fitloom.sources.schemas import CAR_FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    column_values,
    collect_rows,
    write_tables,
)

SCORES_AND_LABELS = [
    (0.95, 1),
    (0.85, 1),
    (0.55, 1),
    (0.55, 0),
    (0.55, 0),
    (0.55, 0),
    (0.32, 0),
    (0.38, 0),
    (0.05, 1),
    (-2.0, 0),
]


@pytest.fixture
def log_dir(tmp_path):
    model_key = {"run_name": "r", "model_name": "m"}
    log_rows = [
        model_key | {"log_id": key, "score": score, "label": label}
        for key, (score, label) in enumerate(SCORES_AND_LABELS)
    ]
    return write_tables(tmp_path, prediction_log=log_rows)


def test_chi_square_and_cramers_v_match_numpy(spark, medium_dir):
    customers = brute_force.read_trainable_customers(medium_dir, ["total_charges"])
    actual_metrics = index_by_key(
        collect_rows(churn_attribute_association(spark, medium_dir)), "attribute"
    )
    for name in ("gender", "contract", "payment_method"):
        counts = Counter((row[name], row["churn"]) for row in customers)
        observed = np.array(
            [
                [counts[value, "Yes"], counts[value, "No"]]
                for value in set(column_values(customers, name))
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(customers)
        chi_square = ((observed - expected) ** 2 / expected).sum()
        expected_metrics = [
            len(observed),
            len(customers),
            chi_square,
            np.sqrt(chi_square / len(customers)),
        ]
        assert list(actual_metrics[name].values())[1:] == pytest.approx(
            expected_metrics
        )


def test_drift_for_categorical_and_numeric_columns(spark, tmp_path):
    snapshot = [
        {"record_id": key, "contract": value, "tenure": key}
        for key, value in enumerate("aaab")
    ]
    updates = [
        {"update_id": key, "contract": value, "tenure": 2 + key}
        for key, value in enumerate("abbcc")
    ]
    data_dir = write_tables(
        tmp_path, subscribers=snapshot, subscriber_updates=updates + updates[:1]
    )
    distances = {
        row["column_name"]: row["distance"]
        for row in collect_rows(churn_update_drift(spark, data_dir))
    }
    assert [
        distances[name] for name in ("contract", "tenure", "gender")
    ] == pytest.approx([0.55, 0.6, 0])


def test_outliers_are_the_cars_farthest_from_their_centroid(spark, medium_dir):
    (car_ids, raw_features), (prototype_ids, prototypes) = brute_force.kept_cars(
        medium_dir
    ), brute_force.prototypes(medium_dir)
    points = raw_features * brute_force.scale_factors(raw_features)
    centroids = prototypes * brute_force.scale_factors(raw_features)
    distances = brute_force.squared_distances(points, centroids)
    expected = []
    for segment, prototype_id in enumerate(prototype_ids):
        member_indices = np.flatnonzero(distances.argmin(axis=1) == segment)
        for rank, car_index in enumerate(
            sorted(member_indices, key=lambda i: (-distances[i, segment], car_ids[i]))[
                :10
            ],
            1,
        ):
            feature = CAR_FEATURES[
                np.abs(points[car_index] - centroids[segment]).argmax()
            ]
            expected.append(
                (
                    prototype_id,
                    rank,
                    car_ids[car_index],
                    float(distances[car_index, segment]),
                    feature,
                )
            )
    outliers_df = car_segment_outliers(spark, medium_dir)
    assert_same_rows(
        collect_rows(outliers_df),
        [dict(zip(outliers_df.columns, row)) for row in expected],
    )


def test_gains_prorate_tied_scores_across_deciles(spark, log_dir):
    deciles = collect_rows(score_gains_by_decile(spark, log_dir).orderBy("decile"))
    cumulative_gains = np.array([1, 2, 2.25, 2.5, 2.75, 3, 3, 3, 4, 4]) / 4
    assert column_values(deciles, "caught_share") == pytest.approx(cumulative_gains)
    assert column_values(deciles, "lift") == pytest.approx(
        cumulative_gains * 10 / np.arange(1, 11)
    )


def test_calibration_bins(spark, log_dir):
    bins_df = (
        score_calibration(spark, log_dir)
        .select("band", "cases", "mean_score", "positive_share")
        .orderBy("band")
    )
    expected = [
        [0, 2, -0.975, 0.5],
        [3, 2, 0.35, 0],
        [5, 4, 0.55, 0.25],
        [8, 1, 0.85, 1],
        [9, 1, 0.95, 1],
    ]
    assert np.array(bins_df.collect()) == pytest.approx(np.array(expected))
