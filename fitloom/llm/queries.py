"""Queries that run each operator on its full table with production parameters.

Results contain counts and digests instead of text, so runs can be audited and compared
without storing another copy of the corpus.
"""

import hashlib
import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fitloom.llm.chat import TURNS_PER_BLOCK, ChatTemplate, format_conversations
from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.decontamination import find_contamination
from fitloom.llm.exact_dedup import exact_duplicate_groups
from fitloom.llm.packing import pack_documents
from fitloom.llm.personal_data import find_personal_data
from fitloom.llm.quality import QualityModel, fit_quality_model, score_quality
from fitloom.llm.secret_scan import find_secrets
from fitloom.llm.simhash import near_duplicate_groups
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.llm.suffix_dedup import remove_repeated_bytes
from fitloom.llm.tasks import map_rows, stored
from fitloom.operators.skew import lookup_join

QUALITY_THRESHOLD = 0.3
LABEL_FOLDS = 5
TOKENIZER_NAME = "byte_bpe_50k.json"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats after keeping only the first occurrence of each 100-byte substring."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs that share at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, shingle_words=5, threshold=0.8)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(
        docs,
        train_quality_classifier(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def hilbert_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token sequences."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts for the four most common kinds."""
    findings = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _summarise_spans(findings, ("email", "ip", "card", "phone"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with match counts for each regex rule."""
    return _summarise_spans(
        find_secrets(read_corpus_table(spark, data_dir, "documents")),
        ("assign", "access", "hex"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats after dropping 13-word sequences that occur in an earlier document."""
    cleaned = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", _total_span_length("removed").alias("n_removed"), digest
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (largest id) with the same text, ignoring ASCII case."""
    return exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output alone.

    Digests are order-dependent, so each conversation's parts are hashed incrementally in order. Only
    conversations that may span multiple blocks need an extra shuffle for this.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, loss_spans in parts:
                parsed_turns = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in loss_spans
                )
                turns_hash.update(
                    "".join(
                        f"{turn.role}\n{turn.text}\n" for turn in parsed_turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    outside_first_block = turns.filter(
        isnull("turn") | ~col("turn").between(0, TURNS_PER_BLOCK - 1)
    )
    long_conv_ids = stored(
        outside_first_block.select("conv_id", lit(True).alias("is_long")).distinct()
    )
    flagged = lookup_join(
        turns.select("conv_id", "turn", "role", "text"),
        long_conv_ids,
        "conv_id",
        "left",
    )
    needs_shuffle = isnotnull("is_long") | isnull("conv_id")
    unsplit, split = (
        format_conversations(flagged.filter(cond), template)
        for cond in (~needs_shuffle, needs_shuffle)
    )
    shuffled = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return DataFrame.union(
        *(
            map_rows(df, compute_digests, f"conv_id long, {fields}")
            for df in (unsplit, shuffled)
        )
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, holding out a fifth of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = pack_documents(docs, tokenizer_file, sequence_length=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _summarise_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds
    ]
    digest = sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )
