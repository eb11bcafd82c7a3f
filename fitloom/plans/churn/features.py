"""Feature engineering for the billing extract: category indexes, scaled charges, labels and the train/test split."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, isnotnull, isnull

from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.encoding import CategoryEncoder, category_indexes
from fitloom.operators.formula import formula_features
from fitloom.operators.scaling import ColumnScaler
from fitloom.operators.skew import lookup_join
from fitloom.operators.splitting import with_split
from fitloom.plans.churn.prepare import (
    CATEGORICAL_COLUMNS,
    has_known_churn,
    read_cleaned_subscribers,
    filter_trainable_rows,
)
from fitloom.sources.folders import resolve_job_folder
from fitloom.sources.schemas import CUSTOMER_SCHEMA
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

FEATURES = ["monthly_charges", "total_scaled"]
FORMULA = (
    "churn ~ tenure + monthly_charges + contract + internet_service + payment_method"
)


def with_model_columns(
    df: DataFrame, encoder: CategoryEncoder, scaler: ColumnScaler
) -> DataFrame:
    """Add the encoded contract, scaled total charges, feature array and ``label`` (0 for the majority class)."""
    encoded_df = encoder.transform(df).withColumns(
        {
            "contract_index": encoder.index("contract"),
            "contract_one_hot": encoder.one_hot("contract"),
            "total_scaled": scaler.scaled("total_charges"),
            "label": encoder.index("churn"),
        }
    )
    return encoded_df.withColumn("features", array(*FEATURES))


def feature_table(prepared_df: DataFrame) -> DataFrame:
    return prepared_df.select(
        "record_id",
        "contract_index",
        "contract_one_hot",
        "total_scaled",
        "features",
        "label",
    )


def save_encoding(cleaned_df: DataFrame, path: str) -> None:
    """Fit the contract indexes and the total charges scaler, and save both in a single table version."""
    indexes_df = category_indexes(cleaned_df, ["contract"]).select(
        "category", "category_index"
    )
    scaler_params = asdict(ColumnScaler.fit(cleaned_df, ["total_charges"]))
    StoredTable(cleaned_df.sparkSession, path).replace(
        indexes_df.toDF("contract", "contract_index"), scale=scaler_params
    )


def apply_encoding(df: DataFrame, path: str) -> DataFrame:
    """Add ``contract_index``, ``unseen_contract`` and ``total_scaled`` to raw rows using a saved encoding."""
    encoding_table = StoredTable(df.sparkSession, path)
    scaler = ColumnScaler(**encoding_table.notes()["scale"])
    indexed_df = lookup_join(
        cast_to_doubles(df, ["total_charges"]),
        encoding_table.read(),
        "contract",
        "left",
    )
    is_unseen = isnotnull("contract") & isnull("contract_index")
    return indexed_df.withColumns(
        {"unseen_contract": is_unseen, "total_scaled": scaler.scaled("total_charges")}
    )


def churn_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories of each string attribute and the churn label by descending frequency."""
    columns = [
        name
        for name in (*CATEGORICAL_COLUMNS, "churn")
        if CUSTOMER_SCHEMA[name] == "string"
    ]
    return category_indexes(read_cleaned_subscribers(spark, data_dir), columns)


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable row's indexed and one-hot contract, scaled total charges, feature vector and label.

    ``features`` holds monthly and scaled total charges, and ``label`` is 0 for the majority class. Both
    contract columns are null when the contract is null.
    """
    trainable_df = filter_trainable_rows(read_cleaned_subscribers(spark, data_dir))
    encoder = CategoryEncoder.fit(trainable_df, ["contract", "churn"])
    scaler = ColumnScaler.fit(trainable_df, ["total_charges"])
    return feature_table(with_model_columns(trainable_df, encoder, scaler))


def churn_formula_features(
    spark: SparkSession, data_dir: str, formula: str = FORMULA
) -> DataFrame:
    """Build the label and feature vector from a model formula, for rows with a known churn value."""
    labelled_df = (
        read_table(spark, data_dir, "subscribers")
        .filter(has_known_churn())
        .drop("customer_id")
    )
    return formula_features(
        cast_to_doubles(labelled_df, ["total_charges"]), formula, keep=["record_id"]
    )


def churn_encode_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode customer updates with the encoding fitted on the extract, flagging unseen contracts.

    Returns one row per distinct update. The encoding is saved as ``contract_encoding`` and applied from
    there, so each update is encoded independently of the others.
    """
    path = f"{resolve_job_folder(spark, output_dir)}/contract_encoding"
    save_encoding(read_cleaned_subscribers(spark, data_dir), path)
    updates = read_table(spark, data_dir, "subscriber_updates").select(
        "update_id", "contract", "total_charges"
    )
    encoded_df = apply_encoding(updates.distinct(), path)
    return encoded_df.select(
        "update_id", "contract_index", "unseen_contract", "total_scaled"
    )


def churn_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned row to the training or test set using a deterministic 70:30 split."""
    return with_split(read_cleaned_subscribers(spark, data_dir), "record_id").select(
        "record_id", "split"
    )
