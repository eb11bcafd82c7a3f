"""Remove word sequences that occur in an earlier document, using suffix automata."""

import math
import pickle
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.llm import passages
from fitloom.llm.automaton import SuffixAutomaton
from fitloom.llm.corpus import Corpus
from fitloom.llm.passages import (
    COPY,
    SPANS_TYPE,
    Passage,
    Span,
    WindowConfig,
    complement_spans,
    merge_spans,
)
from fitloom.llm.tasks import batch_by_weight, map_rows

SHARD_WORDS = 100_000
RESULT_SCHEMA = f"doc_id long, n_words long, removed {SPANS_TYPE}, kept binary"


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int | None = None,
    max_broadcast_words: int = 500_000,
    max_group: int = 2_000,
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates within a
    document are kept, and matching runs against the original input.

    The reference set holds the first occurrence of each candidate passage (see ``passages``). It is
    sharded, with one suffix automaton per shard. If it has at most ``max_broadcast_words`` words, the
    automata are broadcast and every document is matched against all of them. That scales quadratically
    with corpus size, so above the limit each automaton stays local to its task and only processes
    passages that could match it. The last three parameters never change the result.

    For each row, returns ``doc_id``, ``n_words``, the maximal ``removed`` spans as word offsets, and
    the ``kept`` words joined by spaces. Null text has no words. Rows with a duplicate or null id
    follow the ``Corpus`` ordering. Other columns are ignored, and empty input returns no rows.
    """
    config = WindowConfig(
        min_words,
        anchor_words or max(1, min_words // 2),
        of_words=True,
        within_document=False,
    )
    texts = Corpus.of(docs).texts()
    pieces = passages.find_shared_pieces(passages.documents_as_passages(texts), config)
    reference = pieces.filter(col("state") != COPY)
    word_count = reference.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    if word_count <= max_broadcast_words:
        cleaned = _dedup_with_broadcast_shards(
            texts, reference, math.ceil(word_count / SHARD_WORDS), min_words
        )
    else:
        cleaned = _dedup_with_partitioned_shards(texts, pieces, config, max_group)
    return cleaned.withColumn("kept", col("kept").cast("string"))


def _dedup_with_broadcast_shards(
    texts: DataFrame, reference: DataFrame, shard_count: int, min_words: int
) -> DataFrame:
    def build_automaton(rows: Iterator[tuple]) -> Iterator[tuple]:
        sources = (
            (serial, content.split(), merge_spans(spans))
            for serial, _, content, spans in rows
        )
        shard = [
            (serial, words[start:end])
            for serial, words, spans in sources
            for start, end in spans
        ]
        if shard:
            yield (pickle.dumps(tuple(SuffixAutomaton.of(sorted(shard)))),)

    ref_docs = (
        passages.with_spans(texts, reference)
        .dropna(subset="spans")
        .repartition(max(shard_count, 1), "serial")
    )
    pickled = [
        bytes(row.automaton)
        for row in map_rows(ref_docs, build_automaton, "automaton binary").collect()
    ]
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(pickled)

    def dedup_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        automata = [
            SuffixAutomaton(*pickle.loads(shard)) for shard in broadcast_shards.value
        ]
        for serial, doc_id, content in rows:
            words = content.split()
            spans = [
                span
                for automaton in automata
                for span in automaton.long_matches(words, serial, min_words)
            ]
            yield _remove_word_spans(doc_id, words, spans)

    return map_rows(
        texts.select("serial", "doc_id", col("text").cast("binary")),
        dedup_partition,
        RESULT_SCHEMA,
    )


def _dedup_with_partitioned_shards(
    texts: DataFrame, pieces: DataFrame, config: WindowConfig, max_group: int
) -> DataFrame:
    def find_duplicates(groups: Iterator[list[Passage]]) -> Iterator[tuple]:
        for batch in batch_by_weight(groups, len, SHARD_WORDS // (2 * config.length)):
            shard = sorted(
                (serial, start, content.split())
                for group in batch
                for serial, start, content in group
            )
            automaton = SuffixAutomaton.of(
                (serial, words) for serial, _, words in shard
            )
            for serial, offset, words in shard:
                for start, end in automaton.long_matches(words, serial, config.length):
                    yield serial, offset + start, offset + end

    def remove_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _remove_word_spans(doc_id, content.split(), spans)
            for _, doc_id, content, spans in rows
        )

    spans = passages.find_duplicate_spans(
        texts, pieces, config, find_duplicates, max_group
    )
    return map_rows(passages.with_spans(texts, spans), remove_duplicates, RESULT_SCHEMA)


def _remove_word_spans(
    doc_id: int | None, words: list[bytes], spans: list[Span] | None
) -> tuple:
    removed_spans = merge_spans(spans)
    cleaned_text = b" ".join(
        b" ".join(words[start:end])
        for start, end in complement_spans(removed_spans, len(words))
    )
    return doc_id, len(words), removed_spans, cleaned_text
