"""Tests for k-means clustering of cars and embeddings against NumPy reference results."""

import numpy as np
import pytest

from fitloom.operators import kmeans
from fitloom.plans.cars import clusters, prototypes
from fitloom.plans.cars.job import car_clustering_job
from fitloom.plans.cars.prepare import MEAN_COLUMNS
from fitloom.plans.embeddings import embedding_kmeans
from fitloom.sources.schemas import CAR_FEATURES
from tests import brute_force
from tests.odd_rows import PROTOTYPES
from tests.support import (
    assert_same_rows,
    index_by_key,
    column_values,
    write_shuffled_tables,
    collect_rows,
    read_table_rows,
    write_tables,
)

WEIGHT_INDEX = CAR_FEATURES.index("weight")


def scaled_cars(data_dir):
    _, raw_features = brute_force.kept_cars(data_dir)
    return raw_features * brute_force.scale_factors(raw_features)


def scaled_prototypes(data_dir):
    ids, raw_features = brute_force.prototypes(data_dir)
    return ids, raw_features * brute_force.scale_factors(
        brute_force.kept_cars(data_dir)[1]
    )


def assert_converged(points, centroids):
    """Assert that the centroids are close to their cluster means and sorted by ascending car weight."""
    distances = brute_force.squared_distances(points, centroids)
    assert distances.min(axis=1).sum() <= 1.05 * brute_force.within_cluster_sse(
        points, distances.argmin(axis=1)
    )
    assert [centroid[WEIGHT_INDEX] for centroid in centroids] == sorted(
        centroid[WEIGHT_INDEX] for centroid in centroids
    )


def test_job_assigns_every_valid_car_to_its_nearest_centroid(
    spark, filled_dir, medium_dir, report
):
    cars_by_id = index_by_key(
        collect_rows(car_clustering_job(spark, filled_dir, report)), "car_id"
    )
    (ids, raw_features), points = brute_force.kept_cars(filled_dir), scaled_cars(
        filled_dir
    )
    assert cars_by_id.keys() == set(ids)
    cars = [cars_by_id[car_id] for car_id in ids]
    centroids = [
        next(car["centre"] for car in cars if car["cluster"] == cluster)
        for cluster in range(4)
    ]
    distances = brute_force.squared_distances(points, centroids)

    assert column_values(cars, "horsepower") == pytest.approx(
        raw_features[:, CAR_FEATURES.index("horsepower")]
    )
    assert column_values(cars, "cluster") == distances.argmin(axis=1).tolist()
    assert column_values(cars, "squared_distance") == pytest.approx(
        distances.min(axis=1)
    )
    assert_converged(points, centroids)

    input_rows = read_table_rows(filled_dir, "cars")
    cost = report.sections["Within-cluster sum of squares"]
    missing_count = sum(
        brute_force.number(car["horsepower"]) is None for car in input_rows
    )
    assert report.sections["Missing horsepower values"] == missing_count
    assert report.sections["Cars dropped"] == len(input_rows) - len(ids)
    assert cost == pytest.approx(distances.min(axis=1).sum())
    if filled_dir == medium_dir:
        assert cost <= 0.4 * brute_force.within_cluster_sse(points)


def test_clusters_are_independent_of_file_layout(spark, medium_dir, tmp_path):
    shuffled_report_df = clusters.car_cluster_report(
        spark, write_shuffled_tables(medium_dir, tmp_path, "cars")
    )
    assert_same_rows(
        collect_rows(shuffled_report_df),
        collect_rows(clusters.car_cluster_report(spark, medium_dir)),
    )


def test_report_summarises_each_cluster_in_unscaled_units(spark, filled_dir):
    summaries = sorted(
        collect_rows(clusters.car_cluster_report(spark, filled_dir)),
        key=lambda row: row["cluster"],
    )
    (_, raw_features), points = brute_force.kept_cars(filled_dir), scaled_cars(
        filled_dir
    )
    distances = brute_force.squared_distances(
        points, column_values(summaries, "centre")
    )
    assert column_values(summaries, "cluster") == [0, 1, 2, 3]
    for cluster, row in enumerate(summaries):
        member_mask = distances.argmin(axis=1) == cluster
        assert (row["members"], row["kept_cars"]) == (
            member_mask.sum(),
            len(raw_features),
        )
        assert row["cost"] == pytest.approx(distances[member_mask, cluster].sum())
        assert [row[name] for name in MEAN_COLUMNS] == pytest.approx(
            raw_features[member_mask].mean(axis=0)
        )


def test_cost_for_each_k_matches_returned_centroids(spark, filled_dir, medium_dir):
    fits = collect_rows(clusters.car_choose_k(spark, filled_dir))
    points = scaled_cars(filled_dir)
    assert [(fit["k"], len(fit["centres"])) for fit in fits] == [
        (k, k) for k in range(2, 9)
    ]
    for fit in fits:
        assert fit["cost"] == pytest.approx(
            brute_force.squared_distances(points, fit["centres"]).min(axis=1).sum()
        )
        assert fit["base_cost"] == pytest.approx(brute_force.within_cluster_sse(points))
        assert_converged(points, fit["centres"])
        if filled_dir == medium_dir:
            assert fit["cost"] / fit["base_cost"] < (0.25 if fit["k"] == 8 else 0.55)


def test_cluster_crosstab_matches_k3_and_k4_assignments(spark, filled_dir):
    pairs = collect_rows(clusters.car_three_vs_four_clusters(spark, filled_dir))
    points = scaled_cars(filled_dir)
    assignments = {}
    for k in (3, 4):
        centroids = {pair[f"cluster_of_{k}"]: pair[f"centre_of_{k}"] for pair in pairs}
        assert_converged(points, [centroids[cluster] for cluster in range(k)])
        assignments[k] = brute_force.squared_distances(
            points, [centroids[cluster] for cluster in range(k)]
        ).argmin(axis=1)
    assert len(pairs) == 12
    for pair in pairs:
        assert (
            pair["members"]
            == (
                (assignments[4] == pair["cluster_of_4"])
                & (assignments[3] == pair["cluster_of_3"])
            ).sum()
        )


@pytest.mark.parametrize("distinct_cars", [1, 3, 4])
def test_rare_cars_get_their_own_clusters_in_skewed_data(
    spark, tmp_path, distinct_cars
):
    templates = [
        {name: value for name in CAR_FEATURES} | {"horsepower": str(value)}
        for value in (1, 2, 50, 4000)
    ]
    cars = [
        car | {"car_id": key}
        for key, car in enumerate(templates[:distinct_cars] + templates[:1] * 3000)
    ]
    summaries = collect_rows(
        clusters.car_cluster_report(spark, write_tables(tmp_path, cars=cars))
    )
    assert sorted(column_values(summaries, "members")) == [1] * (distinct_cars - 1) + [
        3001
    ]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_silhouette_scores_match_pairwise_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points, (ids, centroids) = scaled_cars(data_dir), scaled_prototypes(data_dir)
    assignments = brute_force.squared_distances(points, centroids).argmin(axis=1)
    scores = np.zeros(len(points))
    for car_index, distances in enumerate(
        brute_force.squared_distances(points, points)
    ):
        same_cluster = assignments == assignments[car_index]
        if same_cluster.sum() > 1:
            intra_cluster_distance = distances[same_cluster].sum() / (
                same_cluster.sum() - 1
            )
            nearest_cluster_distance = min(
                distances[assignments == cluster].mean()
                for cluster in set(assignments) - {assignments[car_index]}
            )
            scores[car_index] = (
                nearest_cluster_distance - intra_cluster_distance
            ) / max(intra_cluster_distance, nearest_cluster_distance)

    expected = [
        {
            "prototype_id": ids[c],
            "members": int((assignments == c).sum()),
            "silhouette": float(scores[assignments == c].mean()),
        }
        for c in set(assignments)
    ]
    assert_same_rows(
        collect_rows(prototypes.car_segment_silhouette(spark, data_dir)), expected
    )


def test_silhouette_is_null_for_a_single_segment(spark, tmp_path):
    cars = [
        dict.fromkeys(CAR_FEATURES, 4) | {"car_id": key, "horsepower": "9"}
        for key in range(3)
    ]
    segments_df = prototypes.car_segment_silhouette(
        spark, write_tables(tmp_path, cars=cars, car_prototypes=PROTOTYPES)
    )
    assert collect_rows(segments_df) == [
        {"prototype_id": 2, "members": 3, "silhouette": None}
    ]


def test_kmeans_from_prototypes_matches_lloyds_algorithm(spark, filled_dir):
    points, (ids, centroids), expected = (
        scaled_cars(filled_dir),
        scaled_prototypes(filled_dir),
        [],
    )
    for iteration in range(1, 21):
        distances = brute_force.squared_distances(points, centroids)
        previous_centroids = centroids.copy()
        for cluster, prototype_id in enumerate(ids):
            member_mask = distances.argmin(axis=1) == cluster
            if member_mask.any():
                centroids[cluster] = points[member_mask].mean(axis=0)
            totals = {
                "members": int(member_mask.sum()),
                "cost": float(distances[member_mask, cluster].sum()),
            }
            expected.append(
                {"iteration": iteration, "prototype_id": prototype_id, **totals}
            )
            expected[-1]["centre"] = centroids[cluster].tolist()
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= 1e-4:
            break
    assert_same_rows(
        collect_rows(prototypes.car_kmeans_from_prototypes(spark, filled_dir)), expected
    )


def test_kmeans_resumes_from_checkpoint_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    expected = collect_rows(prototypes.car_kmeans_from_prototypes(spark, small_dir))
    calls = []
    original_cluster_totals = kmeans.cluster_totals

    def fail_on_third_call(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        return original_cluster_totals(*args)

    monkeypatch.setattr(kmeans, "cluster_totals", fail_on_third_call)
    with pytest.raises(InterruptedError):
        prototypes.car_kmeans_from_prototypes(spark, small_dir, tmp_path)
    assert_same_rows(
        collect_rows(prototypes.car_kmeans_from_prototypes(spark, small_dir, tmp_path)),
        expected,
    )
    assert len(calls) == max(column_values(expected, "iteration")) + 1


def test_kmeans_rejects_checkpoint_from_different_data(
    spark, small_dir, odd_dir, tmp_path
):
    prototypes.car_kmeans_from_prototypes(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="other centres"):
        prototypes.car_kmeans_from_prototypes(spark, small_dir, tmp_path)


def test_valid_embeddings_are_clustered(spark, filled_dir, report):
    rows_by_id = index_by_key(
        collect_rows(embedding_kmeans(spark, filled_dir, report)), "vec_id"
    )
    input_rows = read_table_rows(filled_dir, "embeddings")
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in input_rows
    }
    valid_vectors = {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    assert rows_by_id.keys() == valid_vectors.keys()

    raw_features = np.array(list(valid_vectors.values()))
    assignments = np.array([rows_by_id[key]["cluster"] for key in valid_vectors])
    points = raw_features * brute_force.scale_factors(raw_features)
    cost = sum(column_values(rows_by_id.values(), "squared_distance"))
    assert (
        1 - 1e-9 <= cost / brute_force.within_cluster_sse(points, assignments) <= 1.05
    )
    assert brute_force.share_nearest_own_mean(points, assignments) >= 0.9
    assert (
        column_values(report.sections["Cluster sizes and centres"], "members")
        == np.bincount(assignments).tolist()
    )
    assert set(assignments) == {0, 1, 2, 3}
