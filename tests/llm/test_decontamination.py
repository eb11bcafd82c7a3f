from collections import Counter

import pytest
import regex

from fitloom.llm import queries, sql
from fitloom.llm.decontamination import drop_contaminated, find_contamination
from fitloom.llm.tasks import stored
from fitloom.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_matches_sql,
    make_documents_df,
    apply_random_edits,
    generate_text,
    count_values,
)

# Synthetic benchmark items: null text, no words, shorter than a shingle, duplicates, null ID, and an excerpt of a long document.
BENCHMARK_ITEMS = [
    *[
        (1, None),
        (2, "?!"),
        (3, "One."),
        (4, PASSAGE),
        (4, PASSAGE),
        (5, PASSAGE.title().replace(" ", ", ")),
    ],
    *[
        (None, generate_text(6, 12)),
        (6, " ".join(generate_text(2, 70_000).split()[50_000:50_005])),
        (7, "la " * 9),
    ],
]


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS item", "2 AS doc_id"
    )


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def expected_matches(rows, items, threshold=0.8):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    return Counter(
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    )


def test_contamination_matches_reference(spark, corpus_rows):
    matches_df = find_contamination(
        make_documents_df(spark, corpus_rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert count_values(matches_df) == expected_matches(corpus_rows, BENCHMARK_ITEMS)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_finds_all_partial_matches_across_sketch_sizes(spark, threshold):
    items = [(size, generate_text(size, size)) for size in range(5, 140)]
    prefixes = [
        " ".join(text.split()[: round(threshold * (size - 4)) + extra_words])
        for size, text in items
        for extra_words in (3, 4)
    ]
    rows = list(
        enumerate(
            [
                *prefixes,
                *(
                    f"{generate_text(0, 50)} {apply_random_edits(text, size, 2)}"
                    for size, text in items
                ),
            ]
        )
    )
    expected = expected_matches(rows, items, threshold)
    assert len(expected) > 100
    assert (
        count_values(
            find_contamination(
                make_documents_df(spark, rows),
                make_benchmark_df(spark, items),
                threshold=threshold,
            )
        )
        == expected
    )


def test_shared_template_generates_no_candidate_pairs(spark, monkeypatch):
    template = generate_text("template", 24)
    pair_counts = []
    items = [
        (item_id, f"{template} {generate_text(item_id, 16)}") for item_id in range(200)
    ]
    rows = [
        (doc_id, f"{template} {generate_text(f'other {doc_id}', 30)}")
        for doc_id in range(100)
    ] + [(100, items[7][1])]

    def store_and_count_pairs(df):
        df = stored(df)
        if {"serial", "item"} <= set(df.columns):
            pair_counts.append(df.count())
        return df

    monkeypatch.setattr("fitloom.llm.decontamination.stored", store_and_count_pairs)
    assert count_values(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    ) == expected_matches(rows, items)
    assert pair_counts == [1]


def test_items_that_are_mostly_template_are_still_found(spark):
    items = [(size, f"{PASSAGE} {generate_text(size, size)}") for size in range(30)]
    expected = expected_matches([(1, PASSAGE)], items)
    assert 10 < len(expected) < 20
    assert (
        count_values(
            find_contamination(
                make_documents_df(spark, [(1, PASSAGE)]),
                make_benchmark_df(spark, items),
            )
        )
        == expected
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_only_contaminated_rows_are_dropped(spark, monkeypatch, items):
    monkeypatch.setattr("fitloom.llm.corpus.MAX_BROADCAST_SERIALS", 0)
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    expected = Counter(
        row
        for row in count_values(docs_df).elements()
        if not expected_matches([row[:2]], items)
    )
    assert (
        count_values(drop_contaminated(docs_df, make_benchmark_df(spark, items)))
        == expected
    )


def test_decontamination_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.benchmark_decontamination(spark, medium_dir),
        medium_dir,
        sql.BENCHMARK_CONTAMINATION,
    )
