import zlib
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, crc32, when

from fitloom.llm import queries
from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.quality import fit_quality_model, score_quality, shape
from fitloom.sources.tables import create_local_table
from tests.llm.samples import BASIC_ROWS, make_documents_df, count_values
from tests.support import collect_rows, read_table_rows

# Valid labels mixed with duplicate, conflicting, null and unknown ones.
EDGE_CASE_LABELS = [
    *[(1, 0), (2, 0), (8, 1), (11, 0), (12, 0), (15, 1)],
    *[(8, 1), (13, 0), (13, 1), (16, None), (None, 1), (4, 7)],
]


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return [
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    return queries.train_quality_classifier(*tables)


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS label", "'y' AS text"
    )


def test_shape_preserves_case_symbols_and_word_repetition():
    assert (
        shape("Héllo WORLD, go go go 2024!\n".encode()) == b"Aa AAAAA, a \x80 \x81 0!\n"
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = collect_rows(queries.quality_classifier(spark, medium_dir))
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    eval_rows = [
        (labels[row["doc_id"]], row)
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert mean(row["predicted"] for label, row in eval_rows if label == 1) >= 0.97
    assert mean(row["predicted"] for label, row in eval_rows if label == 0) <= 0.2
    assert mean((row["score"] - label) ** 2 for label, row in eval_rows) < 0.03


def test_model_is_independent_of_held_out_labels_and_partitioning(tables, model):
    docs_df, labels_df = tables
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    assert (
        queries.train_quality_classifier(
            docs_df.select("doc_id", "text").repartition(5), flipped_df.repartition(3)
        )
        == model
    )


def test_score_uses_full_document_text(spark, medium_dir, realistic_rows, model):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    bad_text, good_text = (
        "\n".join(
            text for doc_id, text in realistic_rows if labels.get(doc_id) == label
        )
        for label in (0, 1)
    )
    scores = dict(
        list(
            count_values(
                score_quality(
                    make_documents_df(
                        spark,
                        [(1, good_text[:5_000]), (2, good_text[:5_000] + bad_text)],
                    ),
                    model,
                )
            )
        )
    )
    assert scores[2] < 0.3 < scores[1]


def test_edge_case_rows_and_labels_produce_valid_consistent_scores(spark, corpus_rows):
    docs_df = make_documents_df(spark, corpus_rows)
    scores = count_values(
        score_quality(
            docs_df,
            fit_quality_model(
                docs_df,
                make_labels_df(spark, EDGE_CASE_LABELS),
                max_dictionary_input=999,
            ),
        )
    )
    assert Counter(doc_id for doc_id, _ in scores.elements()) == Counter(
        doc_id for doc_id, _ in corpus_rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (1, 2)}) <= 1


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(8, 1)], 0.75), ([(11, 0), (12, 0), (13, 0)], 0.125)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = make_documents_df(spark, BASIC_ROWS)
    scores = count_values(
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
        ),
        "score",
    )
    assert [value for (value,) in scores] == [pytest.approx(score)]
