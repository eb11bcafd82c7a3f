"""Fixed-width text features: terms hashed into buckets and weighted by inverse document frequency."""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    broadcast,
    col,
    explode,
    lit,
    size,
    sort_array,
    zip_with,
)

from fitloom.execution import staged
from fitloom.functions.literals import array_literal
from fitloom.functions.text import hash_bucket, inverse_document_frequency
from fitloom.functions.vectors import sparse_entries
from fitloom.operators.terms import MIN_DOCUMENT_FREQUENCY, term_counts

NUM_BUCKETS = 400


@dataclass(frozen=True)
class HashedTfidf:
    """Each bucket's inverse document frequency. Applying it needs no shuffle."""

    idf: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        buckets: int = NUM_BUCKETS,
        min_documents: int = MIN_DOCUMENT_FREQUENCY,
    ) -> "HashedTfidf":
        weighting = IDF(
            inputCol="bucket_counts", outputCol="features", minDocFreq=min_documents
        )
        return cls(
            Pipeline(stages=[_build_hashing_tf(buckets), weighting])
            .fit(documents)
            .stages[-1]
            .idf.toArray()
            .tolist()
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``features``, the sparse vector of the weighted bucket counts of ``terms``."""
        weights = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf),
            inputCol="bucket_counts",
            outputCol="features",
        )
        return weights.transform(_build_hashing_tf(len(self.idf)).transform(documents))

    def known_terms(self) -> Column:
        """Over transformed rows: how many of their terms count. Every term has a bucket."""
        return size("terms")


def bucket_term_counts(documents: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Every ``term`` with its ``bucket`` in ``HashedTfidf``, its ``occurrences``, and their ``share`` of the bucket."""
    hashed = _build_hashing_tf(buckets).transform(
        term_counts(documents).withColumn("terms", array("term"))
    )
    bucket = sparse_entries(col("bucket_counts"))[0]["index"].alias("bucket")
    terms = staged(hashed.select(bucket, "term", "occurrences"))
    totals = terms.groupBy("bucket").agg(F.sum("occurrences").alias("total"))
    share = col("occurrences") / col("total")
    return (
        terms.join(broadcast(totals), "bucket").withColumn("share", share).drop("total")
    )


def with_bucket_weights(
    documents: DataFrame,
    document_count: int,
    buckets: int = NUM_BUCKETS,
    min_documents: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Add hashed TF-IDF as plain arrays, in which every weight can be traced back to its terms.

    ``term_buckets`` has each term's bucket. ``buckets`` lists the distinct ones in ascending order,
    and ``counts`` and ``weights`` run alongside it. ``HashingTF`` cannot show a term's bucket in a
    query, so this uses SQL's hash, whose bucket numbers differ from those of ``HashedTfidf``.
    """
    hashed = documents.withColumn(
        "term_buckets", F.transform("terms", lambda term: hash_bucket(term, buckets))
    )
    holders = (
        hashed.select(explode(array_distinct("term_buckets")).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    weight = inverse_document_frequency(
        col("count"), lit(document_count).cast("bigint")
    )
    learnt = dict(
        holders.filter(col("count") >= min_documents).select("bucket", weight).collect()
    )
    idf = array_literal(
        (learnt.get(bucket, 0.0) for bucket in range(buckets)), "double"
    )

    # In the sorted buckets, a bucket's count is the distance from its first place to the next one's.
    ordered = col("_ordered")
    starts = col("_starts")
    ends = F.slice(array_append(starts, size(ordered) + 1), 2, size(starts))
    return (
        hashed.withColumn("_ordered", sort_array("term_buckets"))
        .withColumn("buckets", array_distinct(ordered))
        .withColumn(
            "_starts",
            F.transform(
                "buckets", lambda bucket: array_position(ordered, bucket).cast("int")
            ),
        )
        .withColumn("counts", zip_with(starts, ends, lambda start, end: end - start))
        .withColumn(
            "weights",
            zip_with("buckets", "counts", lambda bucket, count: count * idf[bucket]),
        )
        .drop("_ordered", "_starts")
    )


def _build_hashing_tf(buckets: int) -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="bucket_counts", numFeatures=buckets)
