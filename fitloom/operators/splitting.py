"""Deterministic train/test splits and cross-validation folds based on a hash of the row key.

``randomSplit`` depends on partitioning and row order, so its result changes with the file layout
and can even change when a task is retried. Hashing the key is reproducible, needs no shuffle, and
keeps existing assignments stable when new rows arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, when, xxhash64

SEED = 1123
TRAIN_FRACTION = 0.7
NUM_FOLDS = 3


def with_split(
    df: DataFrame, key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'train' with probability ``train_fraction``, otherwise 'test'."""
    return df.withColumn(
        "split",
        when(
            _hash_to_unit_interval(key, seed, "split") < train_fraction, "train"
        ).otherwise("test"),
    )


def with_folds(
    df: DataFrame, key: str, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, uniform over training rows and null for test rows. Requires a ``split`` column."""
    fold = floor(_hash_to_unit_interval(key, seed, "fold") * num_folds).cast("int")
    return df.withColumn("fold", when(col("split") == "train", fold))


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")


def _hash_to_unit_interval(key: str, seed: int, salt: str) -> Column:
    """Hash the key to a number in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), key), 11) / float(2**53)
