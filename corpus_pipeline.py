"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the auxiliary tables ``labels``
and ``benchmark``. Every stage except the last is a filter that preserves the schema and row values.
Null text is treated as empty, identical rows are ordinary duplicates, rows with a null id are
filtered on their text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.exact_dedup import drop_exact_copies
from fitloom.llm.quality import drop_low_quality
from fitloom.llm.queries import (
    QUALITY_THRESHOLD,
    build_packed_pieces,
    train_quality_classifier,
)
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.tasks import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Keep all documents if there are no labels."""
    model = train_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_copies(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of a benchmark item."""
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        threshold=0.8,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
