"""Hot key detection and salted joins for skewed data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitloom.execution import cached, estimate_size_bytes
from fitloom.functions.literals import quote_identifier

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 100_000
HOT_KEYS_PER_TASK = 10
SALT_BUCKETS = 512


@dataclass(frozen=True)
class KeyProfile:
    """The cardinality of a key column and a predicate matching rows with a hot key."""

    values: int
    is_hot: Column

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyProfile":
        """Profile a key column, treating a key as hot if its rows exceed a tenth of an average shuffle partition.

        Fewer than n keys can each account for more than 1/n of the rows, which bounds the number collected.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with cached(df.groupBy(key).count()) as key_counts_df:
            cardinality, row_count = key_counts_df.agg(
                count("*"), F.sum("count")
            ).first()
            hot_threshold = (row_count or 0) // min(
                num_partitions * HOT_KEYS_PER_TASK, MAX_HOT_KEYS
            )
            hot_hashes = (
                key_counts_df.filter(col("count") > hot_threshold)
                .select(xxhash64(key))
                .collect()
            )
        hash_literals = ", ".join(f"{key_hash}L" for (key_hash,) in hot_hashes)
        return cls(
            cardinality,
            expr(
                f"xxhash64({quote_identifier(key)}) IN ({hash_literals})"
                if hot_hashes
                else "false"
            ),
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Inner or left join a lookup table of string, numeric and numeric array columns.

    The lookup's size is estimated first, so it should be stored or checkpointed. It is broadcast if
    it fits within ``max_broadcast_bytes``. Otherwise a salted sort-merge join spreads each hot key
    over many tasks, replicating its lookup row for every salt. The shuffle uses ``tasks`` partitions,
    defaulting to the session setting.
    """
    if estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), key, how)

    is_hot = KeyProfile.of(df, key).is_hot
    row_salt = when(is_hot, pmod(F.hash(*df.columns), lit(SALT_BUCKETS))).otherwise(0)
    lookup_salts = explode(
        sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    )
    df, lookup_df = df.withColumn("_salt", row_salt), lookup_df.withColumn(
        "_salt", lookup_salts
    )
    if tasks:
        df, lookup_df = (
            side.repartition(tasks, quote_identifier(key), "_salt")
            for side in (df, lookup_df)
        )
    return df.join(lookup_df.hint("merge"), [key, "_salt"], how).drop("_salt")
