"""Physical plan checks for performance regressions that would only show up on large tables."""

import re

import pytest

from fitloom.catalog import discover_queries
from fitloom.plans.tweets.models import cached_terms
from fitloom.sources.tables import read_table

# Maximum number of shuffles allowed in each query's final plan.
SHUFFLE_COUNTS = {
    "churn_feature_table": 0,
    "churn_formula_features": 0,
    "churn_train_test_split": 0,
    "car_scaled_features": 0,
    "car_nearest_prototype": 0,
    "tweet_clean_text": 0,
    "tweet_split_and_folds": 0,
    "churn_numeric_profile": 1,
    "churn_contract_crosstab_wide": 1,
    "churn_encode_updates": 1,
    "car_correlation_matrix": 1,
    "car_segment_outliers": 1,
    "csv_file_validation": 1,
    "confusion_and_accuracy": 2,
    "csv_schema_inference": 2,
    "feed_approx_vocabulary": 2,
}
# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def explain(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def get_plan(name, mode="formatted"):
        discover_queries()[name](session, small_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_cross_joins_and_python_udfs(explain, name):
    plan = explain(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[name]
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_codegen_methods_stay_below_jit_size_limit(explain, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("churn_approx_quantiles")
    assert "In(churn, [No,Yes])" in plan
    assert (
        "ReadSchema: struct<tenure:int,monthly_charges:double,total_charges:string,churn:string>"
        in plan
    )


@pytest.mark.parametrize("name", ["feed_author_top_terms", "car_segment_outliers"])
def test_top_n_per_group_uses_partial_window_group_limit(explain, name):
    assert re.search(r"WindowGroupLimit .* Partial", explain(name, "simple"))


def test_vocabulary_limit_is_applied_before_indexing(explain):
    assert re.search(
        r"Window.*\n.*TakeOrderedAndProject\(limit=5000",
        explain("tweet_vocabulary", "simple"),
    )


def test_text_profile_uses_at_most_three_scans(explain):
    assert explain("churn_text_profile", "simple").count("FileScan") <= 3


@pytest.mark.parametrize("name", ["feed_term_tfidf", "feed_approx_vocabulary"])
def test_post_deduplication_avoids_sort_aggregate(explain, name):
    assert "SortAggregate" not in explain(name)


def test_training_tokenisation_uses_all_cores(spark, small_dir):
    with cached_terms(read_table(spark, small_dir, "tweets"), []) as terms_df:
        assert terms_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
