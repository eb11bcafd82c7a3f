"""Every query that fits a model must complete on empty or degenerate training data."""

import pytest

from fitloom.catalog import discover_queries
from fitloom.sources.schemas import CAR_FEATURES
from tests.odd_rows import PROTOTYPES, START
from tests.support import collect_rows, write_tables

# Expected row counts per query for input tables with zero rows, one row, or twenty near-identical rows.
ROW_COUNTS = {
    "churn_prediction_job": (0, 1, 20),
    "churn_forest_all_features": (0, 1, 20),
    "churn_feature_importance": (19, 19, 19),
    "churn_forest_grid_search": (4, 4, 4),
    "churn_retraining_job": (0, 0, 0),
    "churn_segments": (0, 1, 1),
    "stream_churn_scoring": (0, 1, 1),
    "car_clustering_job": (0, 1, 20),
    "car_delivery_assignment_job": (1, 1, 1),
    "car_choose_k": (7, 7, 7),
    "car_three_vs_four_clusters": (0, 1, 1),
    "car_kmeans_from_prototypes": (4, 4, 4),
    "car_segment_silhouette": (0, 1, 1),
    "stream_car_kmeans": (4, 4, 4),
    "embedding_kmeans": (0, 1, 20),
    "tweet_classifier_job": (0, 1, 20),
    "tweet_model_evaluation": (2, 2, 2),
    "feed_tuned_scoring_job": (0, 2, 40),
    "tweet_counts_grid_search": (6, 6, 6),
    "tweet_logistic_weights": (0, 0, 2),
    "tweet_topic_clusters": (0, 0, 0),
    "feed_author_flag_rates": (0, 1, 1),
    "stream_tweet_scoring": (0, 1, 20),
}
SIZES = (0, 1, 20)


@pytest.fixture(scope="module", params=SIZES)
def scarce(request, tmp_path_factory):
    keys = range(request.param)
    customer = {
        "customer_id": "only",
        "tenure": 1,
        "monthly_charges": 0.1,
        "total_charges": "0.1",
        "churn": "Yes",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("scarce"),
        subscribers=[customer | {"record_id": key} for key in keys],
        subscriber_updates=[
            customer | {"update_id": key, "changed_at": START, "received_at": START}
            for key in keys
        ],
        cars=[
            dict.fromkeys(CAR_FEATURES, 3) | {"car_id": key, "horsepower": "0.1"}
            for key in keys
        ],
        car_prototypes=PROTOTYPES,
        csv_lines=[
            {
                "line_id": 1,
                "dataset": "cars",
                "file_name": "a",
                "line_no": 2,
                "raw_line": "1,2,3,?,5,6,7,8,x",
            }
        ],
        tweets=[{"tweet_id": key, "label": key % 2, "tweet": "?!"} for key in keys],
        tweet_feed=[
            {"tweet_id": key, "posted_at": START, "received_at": START, "tweet": "zib"}
            for key in keys
        ],
        embeddings=[{"vec_id": key, "embedding": [0.1] * 64} for key in keys],
    )
    return data_dir, SIZES.index(request.param)


@pytest.mark.parametrize("name", ROW_COUNTS)
def test_query_returns_valid_output_on_degenerate_input(spark, scarce, name):
    data_dir, size_index = scarce
    rows = collect_rows(discover_queries()[name](spark, data_dir))
    assert len(rows) == ROW_COUNTS[name][size_index]
    assert not any("nan" in str(value) for row in rows for value in row.values())
    assert all(0 <= row["probability"] <= 1 for row in rows if "probability" in row)
