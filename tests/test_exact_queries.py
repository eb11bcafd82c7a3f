"""Tests for each query with an exact result against its reference SQL, on realistic, edge-case and empty tables."""

import pytest

from fitloom.plans.cars import explore as car_explore
from fitloom.plans.cars import prototypes
from fitloom.plans.cars import sql as car_sql
from fitloom.plans.churn import explore as churn_explore
from fitloom.plans.churn import features as churn_features
from fitloom.plans.churn import sql as churn_sql
from fitloom.plans.churn import updates
from fitloom.plans.intake import deliveries, overview
from fitloom.plans.intake import sql as intake_sql
from fitloom.plans.predictions import quality
from fitloom.plans.predictions import sql as quality_sql
from fitloom.plans.tweets import features as tweet_features
from fitloom.plans.tweets import feed
from fitloom.plans.tweets import sql as tweet_sql
from fitloom.streaming import customers, posts, predictions
from fitloom.streaming import sql as stream_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    churn_explore.churn_numeric_profile: churn_sql.NUMERIC_PROFILE,
    churn_explore.churn_text_profile: churn_sql.TEXT_PROFILE,
    churn_explore.churn_clean_table: churn_sql.CLEAN_TABLE,
    churn_explore.churn_class_counts: churn_sql.CLASS_COUNTS,
    churn_explore.churn_crosstabs: churn_sql.CROSSTABS,
    churn_explore.churn_contract_crosstab_wide: churn_sql.CONTRACT_CROSSTAB,
    churn_explore.churn_charges_by_class: churn_sql.CHARGES_BY_CLASS,
    churn_explore.churn_charges_correlation: churn_sql.CHARGES_CORRELATION,
    churn_features.churn_category_indexes: churn_sql.CATEGORY_INDEXES,
    churn_features.churn_feature_table: churn_sql.FEATURE_TABLE,
    churn_features.churn_formula_features: churn_sql.FORMULA_FEATURES,
    churn_features.churn_encode_updates: churn_sql.ENCODED_UPDATES,
    updates.churn_merge_updates: churn_sql.MERGED_CUSTOMERS,
    churn_explore.churn_attribute_association: churn_sql.ATTRIBUTE_ASSOCIATION,
    updates.churn_update_drift: churn_sql.UPDATE_DRIFT,
    car_explore.car_column_profile: car_sql.COLUMN_PROFILE,
    car_explore.car_correlation_matrix: car_sql.CORRELATION_MATRIX,
    car_explore.car_impute_horsepower: car_sql.IMPUTED_HORSEPOWER,
    car_explore.car_scaled_features: car_sql.SCALED_FEATURES,
    prototypes.car_nearest_prototype: car_sql.NEAREST_PROTOTYPE,
    prototypes.car_segment_profile: car_sql.SEGMENT_PROFILE,
    prototypes.car_segment_outliers: car_sql.SEGMENT_OUTLIERS,
    tweet_features.tweet_label_counts: tweet_sql.LABEL_COUNTS,
    tweet_features.tweet_clean_text: tweet_sql.CLEAN_TEXT,
    tweet_features.tweet_tokens: tweet_sql.TOKENS,
    tweet_features.tweet_vocabulary: tweet_sql.VOCABULARY,
    tweet_features.tweet_count_vectors: tweet_sql.COUNT_VECTORS,
    tweet_features.tweet_terms_by_label: tweet_sql.TERMS_BY_LABEL,
    feed.feed_term_tfidf: tweet_sql.FEED_TFIDF,
    feed.feed_author_top_terms: tweet_sql.AUTHOR_TOP_TERMS,
    feed.feed_approx_vocabulary: tweet_sql.FEED_VOCABULARY,
    quality.confusion_and_accuracy: quality_sql.CONFUSION_AND_ACCURACY,
    quality.hard_prediction_areas: quality_sql.HARD_PREDICTION_AREAS,
    quality.f1_by_label: quality_sql.F1_BY_LABEL,
    quality.better_model_per_run: quality_sql.BETTER_MODEL,
    quality.score_threshold_curve: quality_sql.THRESHOLD_CURVE,
    quality.score_curve_areas: quality_sql.CURVE_AREAS,
    quality.best_f1_threshold: quality_sql.BEST_F1_THRESHOLD,
    quality.score_gains_by_decile: quality_sql.GAINS_BY_DECILE,
    quality.score_calibration: quality_sql.CALIBRATION,
    overview.dataset_overview: intake_sql.DATASET_OVERVIEW,
    deliveries.csv_file_validation: intake_sql.FILE_VALIDATION,
    deliveries.csv_schema_inference: intake_sql.INFERRED_COLUMNS,
    posts.stream_term_idf: stream_sql.TERM_FREQUENCIES,
    posts.stream_vocabulary_coverage: stream_sql.VOCABULARY_COVERAGE,
    customers.stream_churn_crosstab: stream_sql.CONTRACT_CROSSTAB,
    predictions.stream_daily_confusion: stream_sql.DAILY_CONFUSION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), any_dir, REFERENCE_SQL[query])
