"""Test that sketch-based estimates match exact results within their stated error bounds."""

import bisect
import random
from collections import defaultdict
from operator import itemgetter

import pytest

from fitloom.plans.churn.explore import churn_approx_distinct, churn_approx_quantiles
from fitloom.plans.churn.prepare import NUMERIC_COLUMNS
from fitloom.plans.predictions.quality import approx_score_roc_area
from fitloom.plans.predictions.sql import CURVE_AREAS
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from tests import brute_force
from tests.support import (
    index_by_key,
    column_values,
    append_table_file,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_distinct_estimates_are_within_five_percent(spark, any_dir):
    estimates = index_by_key(
        collect_rows(churn_approx_distinct(spark, any_dir)), "column_name"
    )
    rows = read_table_rows(any_dir, "subscribers")
    assert estimates.keys() == CUSTOMER_SCHEMA.keys()
    for column_name, estimate in estimates.items():
        values = [
            repr(value)
            for value in column_values(rows, column_name)
            if value is not None
        ]
        assert estimate["n"] == len(values)
        assert estimate["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05
        )


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_appending_duplicate_rows_does_not_change_distinct_estimates(
    spark, tmp_path, size
):
    rows = [
        {
            "record_id": record_id,
            "customer_id": f"c{record_id}",
            "monthly_charges": record_id / 7,
        }
        for record_id in range(size)
    ]
    data_dir = write_tables(tmp_path, subscribers=rows)
    baseline_estimates = dict(
        churn_approx_distinct(spark, data_dir).drop("n").collect()
    )
    append_table_file(data_dir, "subscribers", rows[::-1])
    append_table_file(data_dir, "subscribers", rows[::3])
    assert (
        dict(churn_approx_distinct(spark, data_dir).drop("n").collect())
        == baseline_estimates
    )
    assert baseline_estimates["customer_id"] == pytest.approx(size, rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    values_by_group = defaultdict(list)
    for row in brute_force.read_trainable_customers(any_dir, ["total_charges"]):
        for column_name in NUMERIC_COLUMNS:
            if (value := brute_force.number(row[column_name])) is not None:
                bisect.insort(values_by_group[row["churn"], column_name], value)

    quantiles = collect_rows(churn_approx_quantiles(spark, any_dir))
    assert len(quantiles) == 5 * len(values_by_group)
    for row in quantiles:
        values = values_by_group[row["churn"], row["column_name"]]
        ranks = range(
            bisect.bisect_left(values, row["quantile"]) + 1,
            bisect.bisect_right(values, row["quantile"]) + 1,
        )
        assert row["n"] == len(values)
        assert (
            min(abs(rank - len(values) * row["pct"] / 100) for rank in ranks)
            <= 0.001 * len(values) + 1
        )


def assert_areas_are_close(spark, data_dir):
    def index_auc_by_model(rows):
        get_key = itemgetter("run_name", "model_name", "positives", "negatives")
        return {get_key(row): row["roc_area"] for row in rows}

    exact_auc = index_auc_by_model(run_sql(data_dir, CURVE_AREAS))
    assert index_auc_by_model(
        collect_rows(approx_score_roc_area(spark, data_dir))
    ) == pytest.approx(exact_auc, abs=0.003)


def test_roc_auc_is_within_error_bound(spark, any_dir):
    assert_areas_are_close(spark, any_dir)


def test_roc_auc_is_within_error_bound_for_clustered_scores_with_extreme_outliers(
    spark, tmp_path
):
    rng = random.Random(3)
    scores = (
        [7 + 1e-9 * rng.gauss(log_id % 2, 1) for log_id in range(20_000)]
        + [-1e300, 1e300]
        + [7.0] * 10_000
    )
    log_rows = [
        {
            "log_id": log_id,
            "run_name": "r",
            "model_name": "m",
            "label": log_id % 2,
            "score": score,
        }
        for log_id, score in enumerate(scores)
    ]
    assert_areas_are_close(spark, write_tables(tmp_path, prediction_log=log_rows))
