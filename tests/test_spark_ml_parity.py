"""Expressions that replace a Spark ML stage or evaluator must match its output on clean data."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml import feature as ml
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col

from fitloom.functions.text import clean_text
from fitloom.operators import curves, evaluation
from fitloom.operators.centres import silhouette_scores
from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.encoding import CategoryEncoder
from fitloom.operators.formula import formula_features
from fitloom.operators.kmeans import with_features
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans.cars.prepare import CarPoints
from fitloom.plans.cars.prototypes import Prototypes
from fitloom.plans.churn.prepare import (
    NUMERIC_COLUMNS,
    read_cleaned_subscribers,
    filter_trainable_rows,
)
from fitloom.plans.tweets.prepare import read_tokenised_tweets
from fitloom.sources.schemas import CAR_FEATURES
from fitloom.sources.tables import read_table


@pytest.fixture
def customers(spark, small_dir):
    return filter_trainable_rows(
        read_cleaned_subscribers(spark, small_dir), NUMERIC_COLUMNS
    ).filter("contract IN ('Monthly', '12 months', '24 months')")


@pytest.fixture
def judged(spark, small_dir):
    log_df = read_table(spark, small_dir, "prediction_log")
    valid_df = log_df.filter("label IN (0, 1) AND prediction IN (0, 1) AND score <= 1")
    return valid_df.withColumn("prediction", col("prediction").cast("double"))


def collect_matrix(df, column) -> np.ndarray:
    return np.array([row[0] for row in df.select(column).collect()])


def test_category_encoder_matches_string_indexer_and_one_hot_encoder(customers):
    indexer = ml.StringIndexer(inputCol="contract", outputCol="index")
    reference_model = Pipeline(
        stages=[indexer, ml.OneHotEncoder(inputCol="index", outputCol="hot")]
    ).fit(customers)
    encoder = CategoryEncoder.fit(customers, ["contract"])
    encoded_df = encoder.transform(reference_model.transform(customers))
    assert np.array_equal(
        collect_matrix(encoded_df, encoder.index("contract")),
        collect_matrix(encoded_df, "index"),
    )
    assert np.array_equal(
        collect_matrix(encoded_df, encoder.one_hot("contract")),
        collect_matrix(encoded_df, vector_to_array("hot")),
    )


@pytest.mark.parametrize(
    "formula", ["churn ~ tenure + contract + monthly_charges", "tenure ~ amounts"]
)
def test_formula_features_match_rformula(customers, formula):
    df = ml.VectorAssembler(inputCols=NUMERIC_COLUMNS, outputCol="amounts").transform(
        customers
    )
    actual_df = formula_features(df, formula)
    expected_df = ml.RFormula(formula=formula).fit(df).transform(df)
    assert np.array_equal(
        collect_matrix(actual_df, "features"),
        collect_matrix(expected_df, vector_to_array("features")),
    )
    assert np.array_equal(
        collect_matrix(actual_df, "label"), collect_matrix(expected_df, "label")
    )


def test_imputation_and_scaling_match_spark_ml(spark, small_dir):
    stages = [
        ml.Imputer(inputCol="horsepower", outputCol="horsepower"),
        ml.VectorAssembler(
            inputCols=list(CAR_FEATURES), outputCol="raw", handleInvalid="skip"
        ),
        ml.StandardScaler(inputCol="raw", outputCol="scaled"),
    ]
    numeric_df = cast_to_doubles(read_table(spark, small_dir, "cars"), CAR_FEATURES)
    cars = CarPoints.read(spark, small_dir)
    expected_df = Pipeline(stages=stages).fit(numeric_df).transform(numeric_df)
    assert collect_matrix(cars.rows, array(*cars.axes)) == pytest.approx(
        collect_matrix(expected_df, vector_to_array("scaled"))
    )


def test_silhouette_matches_clustering_evaluator(spark, small_dir):
    cars = CarPoints.read(spark, small_dir)
    centres = Prototypes.read(spark, small_dir).centres(cars.scaler)
    scores_df = silhouette_scores(cars.rows, cars.axes, centres)
    expected = ClusteringEvaluator(predictionCol="cluster").evaluate(
        with_features(cars.assign(centres), cars.axes)
    )
    actual = (
        sum(row.silhouette * row.members for row in scores_df.collect())
        / cars.scaler.row_count
    )
    assert actual == pytest.approx(expected)


def test_terms_and_vocabulary_match_spark_ml(spark, small_dir):
    tweets_df = (
        read_tokenised_tweets(spark, small_dir)
        .fillna("", "tweet")
        .withColumn("text", clean_text(col("tweet")))
    )
    stages = [
        ml.RegexTokenizer(inputCol="text", outputCol="their_tokens", pattern=r"\W"),
        ml.StopWordsRemover(inputCol="their_tokens", outputCol="their_terms"),
        ml.CountVectorizer(
            inputCol="their_terms", outputCol="counts", minDF=2, vocabSize=5_000
        ),
    ]
    reference_model = Pipeline(stages=stages).fit(tweets_df)
    assert (
        reference_model.transform(tweets_df)
        .filter("tokens != their_tokens OR terms != their_terms")
        .isEmpty()
    )
    assert sorted(Vocabulary.fit(tweets_df).terms) == sorted(
        reference_model.stages[-1].vocabulary
    )


def test_accuracy_and_f1_match_multiclass_evaluator(judged):
    confusion_df = evaluation.confusion_counts(judged)
    evaluator = MulticlassClassificationEvaluator()
    accuracy = evaluator.setMetricName("accuracy").evaluate(judged)
    assert evaluation.accuracy_metrics(confusion_df).first().accuracy == pytest.approx(
        accuracy
    )
    for row in evaluation.per_label_metrics(confusion_df).collect():
        evaluator.setParams(metricName="fMeasureByLabel", metricLabel=row.label)
        assert row.f1 == pytest.approx(evaluator.evaluate(judged))


@pytest.mark.parametrize(
    "area, metric", [("roc_area", "areaUnderROC"), ("pr_area", "areaUnderPR")]
)
def test_auc_matches_binary_classification_evaluator(judged, area, metric):
    evaluator = BinaryClassificationEvaluator(metricName=metric, numBins=0)
    prediction_auc = evaluation.auc_metrics(
        evaluation.confusion_counts(judged)
    ).first()[area]
    assert prediction_auc == pytest.approx(
        evaluator.setRawPredictionCol("prediction").evaluate(judged)
    )
    score_auc = curves.curve_areas(judged, []).first()[area]
    assert score_auc == pytest.approx(
        evaluator.setRawPredictionCol("score").evaluate(judged)
    )
