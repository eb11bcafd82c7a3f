"""Test byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import queries, sql
from fitloom.llm.automaton import SuffixAutomaton
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.llm.suffix_array import build_suffix_arrays
from fitloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.samples import (
    assert_matches_sql,
    make_documents_df,
    sort_in_corpus_order,
    sha256,
    count_values,
)

BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=20)


def remove_duplicate_spans(rows, tokenize, window_size, within_document):
    """Yield the ID, token count, removed spans and retained tokens of each document."""
    seen_windows = set()
    for doc_id, text in sort_in_corpus_order(rows):
        tokens, doc_windows = tokenize(text.encode()), set()
        duplicate_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen_windows or within_document and window in doc_windows:
                duplicate_mask[start : start + window_size] = [True] * window_size
            doc_windows.add(window)
        seen_windows |= doc_windows
        removed_runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = [
            token
            for token, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained


def expected_bytes(rows, window_size):
    return Counter(
        (*row, bytes(retained))
        for *row, retained in remove_duplicate_spans(rows, bytes, window_size, True)
    )


def expected_words(rows, window_size):
    results = remove_duplicate_spans(
        rows, lambda content: tuple(content.split()), window_size, False
    )
    return Counter((*row, b" ".join(retained).decode()) for *row, retained in results)


def generate_repetitive_texts(seed, separator):
    """Generate random texts from a three-letter alphabet so that short windows repeat in many different patterns."""
    rng = random.Random(seed)
    return [
        (doc_id, separator.join(rng.choices("abc", [5, 2, 1], k=rng.randrange(90))))
        for doc_id in range(300)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(BYTES_STRATEGY | st.binary(max_size=40), max_size=5))
def test_suffix_arrays_sort_suffixes_per_text(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts], int)
    assert build_suffix_arrays(data, lengths).tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORDS_STRATEGY, max_size=4), WORDS_STRATEGY, st.integers(0, 4))
def test_matching_statistics_use_only_earlier_passages(passages, words, cutoff):
    earlier_text = b"|".join(b"".join(passage) for passage in passages[:cutoff])
    expected = [
        max(
            length
            for length in range(end + 1)
            if b"".join(words[end - length : end]) in earlier_text
        )
        for end in range(1, len(words) + 1)
    ]
    assert (
        list(SuffixAutomaton.of(enumerate(passages)).matching_statistics(words, cutoff))
        == expected
    )


def test_removes_repeated_bytes(spark, corpus_rows):
    assert count_values(
        remove_repeated_bytes(make_documents_df(spark, corpus_rows))
    ) == expected_bytes(corpus_rows, 100)


@pytest.mark.parametrize(("anchor", "max_group"), [(1, 10**6), (7, 3), (12, 64)])
def test_byte_dedup_is_independent_of_sharding(spark, anchor, max_group):
    rows = generate_repetitive_texts(anchor, "")
    assert count_values(
        remove_repeated_bytes(make_documents_df(spark, rows), 12, anchor, max_group)
    ) == expected_bytes(rows, 12)


def test_removes_self_overlapping_repeats(spark):
    rows = [(1, "ab" * 51), (2, "c" * 100), (3, "d" * 101), (4, "efg" * 34)]
    removed_spans = count_values(
        remove_repeated_bytes(make_documents_df(spark, rows)), "doc_id", "removed"
    )
    assert removed_spans == Counter(
        [(1, ((2, 102),)), (2, ()), (3, ((1, 101),)), (4, ())]
    )


@pytest.mark.parametrize("max_broadcast_words", [10**6, -1])
def test_removes_repeated_words_with_broadcast_and_partitioned_shards(
    spark, corpus_rows, max_broadcast_words
):
    deduped_df = remove_repeated_words(
        make_documents_df(spark, corpus_rows), max_broadcast_words=max_broadcast_words
    )
    assert count_values(deduped_df) == expected_words(corpus_rows, 13)


@pytest.mark.parametrize(
    ("anchor", "max_broadcast_words", "max_group"),
    [(6, 10**6, 1), (2, 0, 10**6), (7, 0, 3)],
)
def test_word_dedup_is_independent_of_sharding(
    spark, monkeypatch, anchor, max_broadcast_words, max_group
):
    monkeypatch.setattr("fitloom.llm.substring_dedup.SHARD_WORDS", 10_000)
    rows = generate_repetitive_texts(anchor, " ")
    deduped_df = remove_repeated_words(
        make_documents_df(spark, rows), 11, anchor, max_broadcast_words, max_group
    )
    assert count_values(deduped_df) == expected_words(rows, 11)


def test_suffix_array_dedup_query_matches_reference(spark, medium_dir, realistic_rows):
    expected = Counter(
        (doc_id, size, size - len(retained), len(removed_spans), sha256(retained))
        for doc_id, size, removed_spans, retained in expected_bytes(realistic_rows, 100)
    )
    assert count_values(queries.suffix_array_dedup(spark, medium_dir)) == expected


def test_substring_dedup_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, medium_dir), medium_dir, sql.SUBSTRING_DEDUP
    )
