"""Churn models: random forests on all attributes or on charges only, hyperparameter tuning and segmentation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from fitloom.execution import cached, spread, staged
from fitloom.functions.metrics import Confusion
from fitloom.operators.centres import assign, cluster_profile
from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.encoding import CategoryEncoder
from fitloom.operators.evaluation import accuracy_metrics, confusion_counts
from fitloom.operators.forest import MAX_CATEGORIES, Forest, ForestParams, ForestTrainer
from fitloom.operators.kmeans import fit_clusterings, with_features
from fitloom.operators.scaling import ColumnScaler
from fitloom.operators.splitting import (
    held_out_rows,
    training_rows,
    with_folds,
    with_split,
)
from fitloom.operators.tuning import grid_search, evaluate_models
from fitloom.plans.churn.prepare import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    CHARGE_COLUMNS,
    read_cleaned_subscribers,
    filter_trainable_rows,
    with_churn_label,
)
from fitloom.report import Report
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_table, table_path

FOREST_GRID = [
    ForestParams(max_depth, num_trees)
    for max_depth in (5, 10)
    for num_trees in (25, 50)
]
PREDICTION_COLUMNS = ["record_id", "label", "split", "probability", "prediction"]
SEGMENTS = 4


def held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """One row of confusion counts and accuracy over the test rows."""
    return accuracy_metrics(confusion_counts(held_out_rows(predictions_df)))


def risk_trainer(cleaned_df: DataFrame, key: str = "record_id") -> ForestTrainer:
    """Build a churn model trainer over all trainable rows, with the two charge columns as features."""
    return ForestTrainer(
        with_churn_label(filter_trainable_rows(cleaned_df)), key, CHARGE_COLUMNS
    )


def train_and_save_risk_model(cleaned_df: DataFrame, path: str) -> None:
    """Train a random forest on the two charge columns and save it as a new version under ``path``."""
    risk_trainer(cleaned_df).fit().save(cleaned_df.sparkSession, path)


def with_churn_probability(states: DataFrame, model: Forest) -> DataFrame:
    """Add the churn ``probability`` to raw customer states. If a charge is missing, it is null and ``scored`` is false."""
    return model.score(cast_to_doubles(states, CHARGE_COLUMNS)).withColumn(
        "scored", isnotnull("probability")
    )


def churn_forest_all_features(
    spark: SparkSession,
    data_dir: str,
    report: Report | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit a random forest on all 19 attributes of the training set and return its predictions.

    Returns one row per trainable row with a non-null tenure, in both the training and test sets. ``label``
    is 0 for the majority class. The test set's confusion matrix counts are written to the report.
    """
    split_df = with_split(
        filter_trainable_rows(
            read_cleaned_subscribers(spark, data_dir), NUMERIC_COLUMNS
        ),
        "record_id",
    )
    label_encoder = CategoryEncoder.fit(split_df, ["churn"])
    labelled_df = label_encoder.transform(split_df).select(
        *split_df.columns, label_encoder.index("churn").alias("label")
    )
    forest = ForestTrainer(
        training_rows(labelled_df),
        "record_id",
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
        max_categories,
    ).fit()
    # Sort within partitions: similar rows follow the same tree paths and score much faster when adjacent.
    sorted_df = spread(labelled_df).sortWithinPartitions(*NUMERIC_COLUMNS)
    predictions_df = staged(forest.score(sorted_df).select(*PREDICTION_COLUMNS))
    (report or Report()).table(
        "Test confusion counts and accuracy", held_out_accuracy(predictions_df)
    )
    return predictions_df


def churn_feature_importance(
    spark: SparkSession, data_dir: str, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Rank the 19 attributes by feature importance in a random forest fitted on all trainable rows."""
    labelled_df = with_churn_label(
        filter_trainable_rows(
            read_cleaned_subscribers(spark, data_dir), NUMERIC_COLUMNS
        )
    )
    trainer = ForestTrainer(
        labelled_df, "record_id", NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, max_categories
    )
    ranked_features = sorted(
        trainer.fit().importances().items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (name, trainer.row_count, importance, rank)
        for rank, (name, importance) in enumerate(ranked_features, start=1)
    ]
    return create_local_table(
        spark,
        rows,
        "attribute string, usable_rows bigint, importance double, importance_rank int",
    )


def churn_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four random forest configurations on the charge columns and evaluate the best on the test set.

    Returns one row per configuration. All use the same three folds of the training set. The ``chosen`` one
    has the highest mean accuracy (ties go to the smaller forest) and is the only one refitted and tested.
    """
    folds_df = with_folds(
        with_split(
            with_churn_label(
                filter_trainable_rows(read_cleaned_subscribers(spark, data_dir))
            ),
            "record_id",
        ),
        "record_id",
    )
    with cached(
        folds_df.select("record_id", "split", "fold", "label", *CHARGE_COLUMNS)
    ) as df:
        row_count = df.count()
        make_trainer = partial(ForestTrainer, key="record_id", numbers=CHARGE_COLUMNS)
        search_result = grid_search(
            training_rows(df), make_trainer, FOREST_GRID, Confusion.accuracy
        )
        (test_accuracy,) = evaluate_models(
            [search_result.model], held_out_rows(df), Confusion.accuracy
        )

    rows = [
        (params.max_depth, params.trees, row_count, *scores)
        for params, *scores in search_result.summary(test_accuracy)
    ]
    schema = (
        "max_depth int, trees int, usable_rows bigint, fold_accuracies array<double>, "
        "mean_accuracy double, chosen boolean, test_accuracy double"
    )
    return create_local_table(spark, rows, schema)


def score_customer_states(
    spark: SparkSession, model_dir: str, location: str, output_dir: str | None = None
) -> DataFrame:
    """Score Parquet files of customer updates with a saved churn model and write the scores to a table.

    Returns one row per distinct update. Updates missing either charge are kept, with ``scored`` false and
    a null probability.
    """
    model = Forest.load(spark, model_dir)
    updates = (
        spark.read.parquet(location)
        .select("update_id", "customer_id", *CHARGE_COLUMNS)
        .distinct()
    )
    predicted_churn = (
        when(col("prediction") == 1, "Yes")
        .when(col("prediction") == 0, "No")
        .alias("predicted_churn")
    )
    scores_df = with_churn_probability(spread(updates), model).select(
        "update_id", "customer_id", "scored", "probability", predicted_churn
    )
    return StoredTable(
        spark, f"{resolve_job_folder(spark, output_dir)}/update_scores"
    ).replace(scores_df)


def churn_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the churn model, save it as ``churn_model``, then load it to score all customer updates."""
    job_dir = resolve_job_folder(spark, output_dir)
    train_and_save_risk_model(
        read_cleaned_subscribers(spark, data_dir), f"{job_dir}/churn_model"
    )
    return score_customer_states(
        spark,
        f"{job_dir}/churn_model",
        table_path(data_dir, "subscriber_updates"),
        job_dir,
    )


def churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four k-means segments by tenure and charges, and count churned customers in each.

    Segments are numbered in order of tenure, and churn is not a feature. ``centre`` and ``cost`` (the
    within-cluster sum of squared distances) are based on features scaled to unit standard deviation.
    """
    trainable_df = filter_trainable_rows(
        read_cleaned_subscribers(spark, data_dir), NUMERIC_COLUMNS
    )
    scaler = ColumnScaler.fit(trainable_df, NUMERIC_COLUMNS)
    scaled_df = scaler.transform(trainable_df)
    features_df = with_features(scaled_df, scaler.scaled_names)
    centres = fit_clusterings(features_df, "record_id", scaler.row_count, [SEGMENTS])[
        0
    ].centres

    churned_count = count_if(col("churn") == "Yes").alias("churned")
    profile_df = cluster_profile(
        assign(scaled_df, scaler.scaled_names, centres), centres, [churned_count]
    ).fillna(0, ["churned"])
    row_count = lit(scaler.row_count).cast("bigint").alias("usable_rows")
    return profile_df.select(
        col("cluster").alias("segment"),
        row_count,
        "centre",
        "members",
        "churned",
        "cost",
    )
