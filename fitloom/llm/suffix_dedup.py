"""Exact substring deduplication using suffix arrays."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fitloom.llm import passages
from fitloom.llm.arrays import run_start_mask, concat_ranges, find_runs
from fitloom.llm.corpus import Corpus
from fitloom.llm.passages import (
    SPANS_TYPE,
    Passage,
    WindowConfig,
    complement_spans,
    merge_spans,
)
from fitloom.llm.suffix_array import build_suffix_arrays
from fitloom.llm.tasks import batch_by_weight, map_rows

BUFFER_BYTES = 2**23
SORT_BATCH_BYTES = 2**19


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    anchor_length: int | None = None,
    max_group: int = 64,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Matches may overlap, never cross document
    boundaries, and are computed on the original input. The text is sharded so that equal substrings
    are co-located (see ``passages``), and each shard's suffix array identifies first occurrences.
    ``anchor_length`` and ``max_group`` control the sharding and never affect the result.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte
    offsets, and the ``kept`` bytes. A span boundary may split a multi-byte character. Null text is
    treated as empty. See ``Corpus`` for the ordering of rows with duplicate or null ids. Other
    columns are ignored, and empty input produces no rows.
    """
    window_config = WindowConfig(
        min_length,
        anchor_length or max(1, min_length // 3),
        of_words=False,
        within_document=True,
    )

    def find_duplicates(groups: Iterator[list[Passage]]) -> Iterator[tuple]:
        # The longest text determines the number of sort steps, so batch texts of similar length together.
        for buffered in batch_by_weight(groups, _group_size_bytes, BUFFER_BYTES):
            for shard in batch_by_weight(
                sorted(buffered, key=_group_size_bytes, reverse=True),
                _group_size_bytes,
                SORT_BATCH_BYTES,
            ):
                yield from _find_duplicate_windows(shard, min_length)

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, doc_id, content, spans in rows:
            removed_spans = merge_spans(spans)
            kept_bytes = b"".join(
                content[start:end]
                for start, end in complement_spans(removed_spans, len(content))
            )
            yield doc_id, len(content), removed_spans, kept_bytes

    texts = Corpus.of(docs).texts()
    shared_passages = passages.find_shared_pieces(
        passages.documents_as_passages(texts), window_config
    )
    spans = passages.find_duplicate_spans(
        texts, shared_passages, window_config, find_duplicates, max_group
    )
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_rows(passages.with_spans(texts, spans), remove_spans, schema)


def _group_size_bytes(group: list[Passage]) -> int:
    return sum(len(passage.content) for passage in group)


def _find_duplicate_windows(
    groups: list[list[Passage]], window_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return the spans covered by duplicate windows, excluding each window's first occurrence.

    Equal windows are adjacent in their group's suffix array.
    """
    serials, starts, contents = zip(*(passage for group in groups for passage in group))
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.fromiter(map(len, contents), np.int64)
    offsets = sizes.cumsum() - sizes
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, sizes - window_length + 1)] = True

    suffix_array = build_suffix_arrays(
        data, np.fromiter(map(_group_size_bytes, groups), np.int64)
    )
    suffix_array = suffix_array[is_window_start[suffix_array]]
    windows = (
        sliding_window_view(data, window_length)[suffix_array]
        .view(f"V{window_length}")
        .ravel()
    )
    run_starts, counts = find_runs(run_start_mask(windows))
    duplicates = np.sort(
        suffix_array[
            suffix_array != np.minimum.reduceat(suffix_array, run_starts).repeat(counts)
        ]
    )

    passage_idx = offsets.searchsorted(duplicates, "right") - 1
    run_starts, counts = find_runs(
        run_start_mask(passage_idx, duplicates - np.arange(len(duplicates)))
    )
    passage_idx = passage_idx[run_starts]
    span_starts = (
        duplicates[run_starts] - offsets[passage_idx] + np.array(starts)[passage_idx]
    )
    return zip(
        np.array(serials)[passage_idx].tolist(),
        span_starts.tolist(),
        (span_starts + counts + window_length - 1).tolist(),
    )
