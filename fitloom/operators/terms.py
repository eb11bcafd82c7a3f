"""Document tokenisation and corpus-level term statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    try_divide,
)

from fitloom.execution import staged, estimate_partition_count
from fitloom.functions.text import inverse_document_frequency, split_words, remove_words
from fitloom.operators.ordered import top_per_group
from fitloom.operators.skew import lookup_join

# Terms or buckets below this document frequency do not generalise to other documents.
MIN_DOCUMENT_FREQUENCY = 2
USAGE_BYTES_PER_TASK = 64 * 2**20


def with_terms(df: DataFrame, text_col: str, stop_words: Iterable[str]) -> DataFrame:
    """Add the non-null array columns ``tokens`` and ``terms`` (tokens with stop words removed)."""
    token_columns = {
        "tokens": array_remove("_pieces", ""),
        "terms": remove_words("_pieces", ["", *stop_words]),
    }
    return (
        df.withColumn("_pieces", split_words(col(text_col)))
        .withColumns(token_columns)
        .drop("_pieces")
    )


def term_counts(documents_df: DataFrame) -> DataFrame:
    """Return each ``term`` with its total count (``occurrences``) and document frequency (``holders``).

    Sorting a document's terms identifies each term's first occurrence within the row. Both counts are
    then sums that allow map-side aggregation, and no document id is shuffled. Supports streaming input.
    """
    sorted_df = documents_df.select(sort_array("terms").alias("terms"))
    exploded_df = sorted_df.select(
        "terms", posexplode_outer("terms").alias("position", "term")
    )
    is_first = ~get("terms", col("position") - 1).eqNullSafe(col("term"))
    flagged_df = exploded_df.filter(isnotnull("term")).select(
        "term", is_first.alias("is_first")
    )
    return flagged_df.groupBy("term").agg(
        F.count("*").alias("occurrences"), count_if("is_first").alias("holders")
    )


def term_label_correlations(
    documents_df: DataFrame,
    class_sizes: Sequence[int],
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return each term's document frequency per class and the correlation of its presence with ``label``.

    ``class_sizes`` holds the document counts for labels 0 and 1.
    """
    terms_df = documents_df.select(
        "label", explode(array_distinct("terms")).alias("term")
    )
    counts_df = terms_df.groupBy("term").agg(
        *(count_if(col("label") == c).alias(f"holders_{c}") for c in (0, 1))
    )

    negatives, positives = map(float, class_sizes)
    doc_freq = col("holders_0") + col("holders_1")
    covariance = col("holders_1") * negatives - col("holders_0") * positives
    correlation = try_divide(
        covariance,
        sqrt(doc_freq * (negatives + positives - doc_freq) * (negatives * positives)),
    )
    return counts_df.filter(doc_freq >= min_doc_freq).withColumn(
        "correlation", correlation
    )


def term_counts_by_group(documents_df: DataFrame, group: str) -> DataFrame:
    """Count the occurrences (``n``) of each ``term`` per group, without collecting a group's text into one row."""
    terms_df = documents_df.select(group, explode_outer("terms").alias("term")).filter(
        isnotnull("term")
    )
    return terms_df.groupBy(group, "term").agg(F.count("*").alias("n"))


def top_terms_per_group(
    usage: DataFrame,
    group: str,
    group_count: int,
    count: int,
    min_groups: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return the top ``count`` terms per group by TF-IDF, treating each group as one document.

    ``usage`` is the output of ``term_counts_by_group``.
    """
    usage = staged(usage)
    num_partitions = estimate_partition_count(usage, USAGE_BYTES_PER_TASK)
    doc_freq_df = (
        usage.groupBy("term")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") >= min_groups)
    )

    tf_idf = col("n") * inverse_document_frequency(
        col("holders"), lit(group_count).cast("bigint")
    )
    # Range partitions are balanced and co-locate a group's terms, unless there are too many for one task to sort.
    partitioned_df = lookup_join(
        usage, staged(doc_freq_df), "term", tasks=num_partitions
    ).repartitionByRange(num_partitions, group, "term")
    weighted_df = partitioned_df.select(group, "term", "n", tf_idf.alias("weight"))
    ranked_df = top_per_group(
        weighted_df, [group], [desc("weight"), asc("term")], count, "term_rank"
    )
    return ranked_df.select(group, "term_rank", "term", "n", "weight")
