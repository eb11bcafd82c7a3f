"""Sort-based exact deduplication. Uses only built-in Spark functions and compares full texts rather than hashes."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    first,
    lag,
    last,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from fitloom.llm.corpus import Corpus
from fitloom.llm.tasks import stored
from fitloom.operators.skew import KeyProfile

RANGE_KEY_PREFIX_LENGTH = 48

Normaliser = Callable[[Column], Column]


def ascii_lower_case(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, lower() gives the same result in any locale and is several times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def exact_duplicate_groups(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = ascii_lower_case
) -> DataFrame:
    """Group rows with identical normalised text and mark the ``smallest`` or ``largest`` id in each group as kept.

    For each row, returns ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag,
    and the ``text_sha256`` of the normalised text. Null text is treated as empty. Duplicate rows
    are counted separately, and only one is kept. A row with a null id is kept only if its group
    has no non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    return _group_duplicates(Corpus.of(docs), keep, normalise).drop("serial")


def drop_exact_copies(
    docs: DataFrame, keep: str = "smallest", normalise: Normaliser = ascii_lower_case
) -> DataFrame:
    """Drop exact duplicates, returning the rows kept by ``exact_duplicate_groups`` unchanged with all columns."""
    corpus = Corpus.of(docs)
    return corpus.without(_group_duplicates(corpus, keep, normalise).filter("NOT kept"))


def _group_duplicates(corpus: Corpus, keep: str, normalise: Normaliser) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    keep_order = [
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id"),
        col("serial"),
    ]
    runs = stored(_find_sorted_runs(corpus.texts(), normalise, keep_order))

    # Salting splits a text into several runs across partitions. Merge them by sorting the first row of each run.
    content_window = Window.partitionBy("content").orderBy(*keep_order)
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.dropna(subset="content").select(
        "run",
        first("run").over(full_window).alias("first_run"),
        first("doc_id").over(full_window).alias("first_id"),
        F.sum("run_size").over(full_window).alias("all_rows"),
    )
    return runs.join(merged_runs, "run", "left").select(
        "serial",
        "doc_id",
        coalesce("first_id", "run_id").alias("keep_id"),
        coalesce("all_rows", "run_size").alias("group_size"),
        (col("serial") == coalesce("first_run", "run")).alias("kept"),
        "text_sha256",
    )


def _find_sorted_runs(
    texts: DataFrame, normalise: Normaliser, keep_order: list[Column]
) -> DataFrame:
    """Range-partition and sort the texts, then compare adjacent texts in full to find runs of duplicates.

    Spark samples the range keys to choose partition boundaries. To keep the sample small, the key
    is the text's prefix and length rather than the full text. Hot keys are salted to avoid skew.
    """
    content = col("content")
    range_key = concat_ws(
        " ", left(content, lit(RANGE_KEY_PREFIX_LENGTH)), octet_length(content)
    )
    normalised = texts.select(
        "serial", "doc_id", normalise(col("text")).alias("content")
    )
    keyed = normalised.withColumn("splitter", range_key)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = when(
        KeyProfile.of(keyed, "splitter").is_hot,
        pmod(xxhash64("serial"), lit(num_partitions)),
    )
    salted = keyed.withColumn("salt", salt).withColumn(
        "splitter", concat_ws("+", "splitter", "salt")
    )
    partitioned = salted.repartitionByRange("splitter")

    sorted_window = Window.partitionBy("splitter").orderBy("content", *keep_order)
    running_window = sorted_window.rowsBetween(Window.unboundedPreceding, 0)
    with_run_starts = partitioned.withColumn(
        "opens_run", ~content.eqNullSafe(lag(content).over(sorted_window))
    )
    run_head = last(
        when(col("opens_run"), struct("serial", "doc_id")), ignorenulls=True
    ).over(running_window)
    runs = with_run_starts.withColumn("head", run_head).select(
        *("serial", "doc_id", "splitter", "salt"),
        col("head.serial").alias("run"),
        col("head.doc_id").alias("run_id"),
        sha2(content, 256).alias("text_sha256"),
        when(col("opens_run") & col("salt").isNotNull(), content).alias("content"),
    )
    run_size = count("*").over(Window.partitionBy("splitter", "run"))
    return runs.withColumn("run_size", run_size).drop("splitter", "salt")
