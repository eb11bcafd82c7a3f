"""Co-locate identical windows of a corpus so that each shard can be searched for duplicates independently.

A window is a fixed number of consecutive units (bytes or words). Its key is its minimizer, the
smallest hash among the shorter anchors inside it, so identical windows have the same key. Adjacent
windows usually share a key, and such a run is processed as one *piece*. The first shuffle carries
only the keys, digests and positions of pieces, which is enough to classify each piece as

* ``ALONE``: the only piece with its key, so none of its windows occurs elsewhere;
* ``COPY``: identical to an earlier piece (the ``ORIGINAL``), so all of its windows are duplicates;
* ``CONTESTED``: different pieces share its key, or it may overlap itself. Only these need a text comparison.

Two pieces are considered identical if both their 64-bit key and their 64-bit XXH3 digest match.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    greatest,
    lit,
    rank,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from fitloom.llm.arrays import run_start_mask, find_runs, sliding_minimum
from fitloom.llm.tasks import batch_by_weight, map_rows, stored, iter_row_tuples
from fitloom.operators.skew import lookup_join

ALONE, ORIGINAL, CONTESTED, COPY = range(4)
SPANS_TYPE = "array<struct<start: int, end: int>>"

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BATCH_WINDOWS = 2**16
COMBINE_BATCH_PIECES = 2**18

Span = tuple[int, int]


class Passage(NamedTuple):
    """A slice of a document, with its start offset in units and its text."""

    serial: int
    start: int
    content: bytes


# Takes groups of passages, each in corpus order, and returns (serial, start, end) for the duplicates in each group.
DuplicateFinder = Callable[[Iterator[list[Passage]]], Iterable[tuple[int, int, int]]]


@dataclass(frozen=True)
class WindowConfig:
    """Settings that define a duplicate window.

    ``anchor`` only affects performance: longer anchors produce more pieces but fewer accidental key collisions.
    """

    length: int
    anchor: int
    of_words: bool
    within_document: bool

    def __post_init__(self):
        if not 1 <= self.anchor <= self.length:
            raise ValueError(
                "An anchor must be at least 1 long, and no longer than a window."
            )

    @property
    def reach(self) -> int:
        """The number of anchors per window, which is also the maximum number of windows per piece."""
        return self.length - self.anchor + 1

    def split(self, content: bytes) -> bytes | list[bytes]:
        return content.split() if self.of_words else content

    def join(self, units: bytes | list[bytes]) -> bytes:
        return b" ".join(units) if self.of_words else units

    def as_numbers(self, units: bytes | list[bytes]) -> np.ndarray:
        if self.of_words:
            return np.fromiter(map(xxh3_64_intdigest, units), np.uint64, len(units))
        return np.frombuffer(units, np.uint8)


def documents_as_passages(texts: DataFrame) -> DataFrame:
    """Convert each document to a single passage starting at offset 0."""
    return texts.select(
        "serial", lit(0).alias("start"), col("text").cast("binary").alias("content")
    )


def find_shared_pieces(passages: DataFrame, config: WindowConfig) -> DataFrame:
    """Return ``key``, ``serial``, ``start``, ``end`` and ``state`` for every piece that is not ``ALONE``."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _split_into_pieces(iter_row_tuples(batches), config)
        for batch in batch_by_weight(
            tables, lambda table: table.shape[1], COMBINE_BATCH_PIECES
        ):
            yield _combine(np.hstack(batch), config)

    schema = "key long, digest long, serial long, start int, end int, salt int, rivalry byte, is_copy boolean"
    key_window = Window.partitionBy("key", "salt")
    key_state = greatest(
        F.max("rivalry").over(key_window),
        when(count("*").over(key_window) > 1, ORIGINAL),
        when(
            F.min("digest").over(key_window) != F.max("digest").over(key_window),
            CONTESTED,
        ),
    )
    shared = (
        passages.mapInArrow(extract_pieces, schema)
        .withColumn("rivalry", key_state)
        .filter(col("rivalry") != ALONE)
    )
    sort_keys = ["serial", "start"] if config.within_document else ["serial"]
    is_later_occurrence = (
        rank().over(Window.partitionBy("key", "salt", "digest").orderBy(*sort_keys)) > 1
    )
    state = when(col("is_copy") | is_later_occurrence, COPY).otherwise(col("rivalry"))
    return stored(shared.select("key", "serial", "start", "end", state.alias("state")))


def find_duplicate_spans(
    texts: DataFrame,
    pieces: DataFrame,
    config: WindowConfig,
    find_duplicates: DuplicateFinder,
    max_group_size: int,
) -> DataFrame:
    """Return ``serial``, ``start`` and ``end`` for spans that together cover exactly the duplicate windows.

    Contested pieces are grouped by key and passed to ``find_duplicates``. A hot key with more than
    ``max_group_size`` of them, such as a common phrase in many different contexts, is split instead:
    each of its windows becomes a separate piece, which is either an exact duplicate or not.
    """

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for serial, content, locations in rows:
            units = config.split(content)
            for key, start, end, is_hot in map(dict.values, locations):
                yield key, is_hot, serial, start, config.join(units[start:end])

    def search_groups(rows: Iterator[tuple]) -> Iterable[tuple]:
        return find_duplicates(
            [Passage(*row[1:]) for row in group]
            for _, group in groupby(rows, itemgetter(0))
        )

    candidates = pieces.filter(col("state") == CONTESTED)
    hot_keys = stored(
        candidates.groupBy("key").count().filter(col("count") > max_group_size)
    )
    span = struct("key", "start", "end", col("count").isNotNull().alias("crowded"))
    doc_spans = (
        lookup_join(candidates, hot_keys, "key", "left")
        .groupBy("serial")
        .agg(collect_list(span).alias("places"))
    )
    docs = (
        documents_as_passages(texts)
        .join(doc_spans, "serial")
        .select("serial", "content", "places")
    )
    passages = stored(
        map_rows(
            docs,
            extract_passages,
            "key long, crowded boolean, serial long, start int, content binary",
        )
    )

    groups = (
        passages.filter("NOT crowded")
        .select("key", *Passage._fields)
        .repartition("key")
    )
    matches = map_rows(
        groups.sortWithinPartitions("key", "serial", "start"),
        search_groups,
        "serial long, start int, end int",
    )
    hot_pieces = find_shared_pieces(
        passages.filter("crowded").select(*Passage._fields),
        replace(config, anchor=config.length),
    )
    return (
        pieces.union(hot_pieces)
        .filter(col("state") == COPY)
        .select(matches.columns)
        .union(matches)
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``serial``, ``doc_id``, ``content`` and ``spans`` (start/end pairs, or null if none)."""
    doc_spans = stored(
        spans.groupBy("serial").agg(collect_list(array("start", "end")).alias("spans"))
    )
    content = col("text").cast("binary").alias("content")
    return texts.join(doc_spans, "serial", "left").select(
        "serial", "doc_id", content, "spans"
    )


def merge_spans(spans: Iterable[Span] | None) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def complement_spans(spans: list[Span], length: int) -> list[Span]:
    """Return the parts of ``range(length)`` not covered by ``spans``, which must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _split_into_pieces(
    passages: Iterable[tuple], config: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per piece, holding key, digest, serial, start, end and a possible self-overlap flag."""
    overlap = config.length - 1
    max_units = HASH_BATCH_WINDOWS + overlap
    powers = np.full(max_units, HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        max_units, pow(HASH_BASE, -1, 2**64), np.uint64
    ).cumprod() * np.uint64(HASH_BASE)
    for serial, offset, content in passages:
        units = config.split(content)
        for batch_start in range(0, len(units) - overlap, HASH_BATCH_WINDOWS):
            values = config.as_numbers(units[batch_start : batch_start + max_units])
            sums = np.zeros(len(values) + 1, np.uint64)
            (values * powers[: len(values)]).cumsum(out=sums[1:])
            anchor_hashes = (
                sums[config.anchor :] - sums[: -config.anchor]
            ) * inverse_powers[: len(sums) - config.anchor]
            keys = sliding_minimum(anchor_hashes, config.reach)
            is_new_key = run_start_mask(keys)

            key_runs = pairwise([*is_new_key.nonzero()[0].tolist(), len(keys)])
            bounds = [
                *(bound for run in key_runs for bound in range(*run, config.reach)),
                len(keys),
            ]
            view = memoryview(values)
            digests = [
                xxh3_64_intdigest(view[start : end + overlap])
                for start, end in pairwise(bounds)
            ]

            bounds = np.array(bounds)
            table = np.zeros((6, len(digests)), np.int64)
            table[0], table[1] = keys[bounds[:-1]].view(np.int64), np.array(
                digests, np.uint64
            ).view(np.int64)
            table[2], table[3], table[4] = serial, bounds[:-1], bounds[1:] + overlap
            table[3:5] += offset + batch_start
            if config.within_document:
                # If the key is unchanged after its anchor leaves the window, the anchor recurs and the text may be periodic.
                repeat_positions = (
                    (anchor_hashes[: len(keys) - 1] == keys[:-1]) & ~is_new_key[1:]
                ).nonzero()[0]
                table[5, bounds.searchsorted(repeat_positions, "right") - 1] = True
            yield table


def _combine(table: np.ndarray, config: WindowConfig) -> pa.RecordBatch:
    """Classify pieces within a batch before the shuffle, like a map-side combine.

    For each key, only the earliest piece of one digest keeps salt 0, carrying this batch's state to
    be compared with other batches. The rest are salted to avoid hot keys in the shuffle.
    """
    key, digest, serial, start, end, periodic = table[:, np.lexsort(table[3::-1])]
    is_new_content = run_start_mask(key, digest)
    key_starts, key_sizes = find_runs(run_start_mask(key))
    content_starts, content_sizes = find_runs(is_new_content)

    is_duplicate = (
        ~is_new_content
        if config.within_document
        else serial != serial[content_starts].repeat(content_sizes)
    )
    is_contested = np.add.reduceat(is_new_content + periodic, key_starts) > 1
    key_state = np.select(
        [is_contested, key_sizes > 1], [CONTESTED, ORIGINAL], ALONE
    ).repeat(key_sizes)
    is_representative = (digest == digest[key_starts].repeat(key_sizes)) & (
        config.reach > 1
    )
    salt = np.select(
        [is_duplicate, is_representative], [(serial + start) | 1, 0], digest | 1
    )

    columns = {"key": key, "digest": digest, "serial": serial}
    columns |= {
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
        "salt": salt.astype(np.int32),
    }
    return pa.record_batch(
        columns | {"rivalry": key_state.astype(np.int8), "is_copy": is_duplicate}
    )
