import shutil
from collections import Counter

import corpus_pipeline
from fitloom.llm import queries
from fitloom.llm.tasks import stored
from tests.llm.samples import make_documents_df, count_values
from tests.llm.test_decontamination import (
    BENCHMARK_ITEMS,
    make_benchmark_df,
    expected_matches,
)
from tests.llm.test_duplicates import expected_components, expected_groups
from tests.llm.test_quality import make_labels_df
from tests.support import read_table_rows


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, medium_dir, realistic_rows
):
    def filter_by_ids(rows, ids):
        return [row for row in rows if row[0] in ids]

    # Create near-duplicates by appending one word to each long text.
    rows = realistic_rows + [
        (-1 - doc_id, f"{text} end")
        for doc_id, text in realistic_rows
        if len(text) > 8_000
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for table_name in ("labels", "benchmark"):
        shutil.copyfile(
            f"{medium_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )

    predictions = count_values(
        queries.quality_classifier(spark, str(tmp_path)), "doc_id", "predicted"
    )
    high_quality = filter_by_ids(
        rows, {doc_id for doc_id, predicted in predictions if predicted}
    )
    exact_deduped = filter_by_ids(
        high_quality, {keep_id for _, keep_id, *_ in expected_groups(high_quality, max)}
    )
    near_deduped = filter_by_ids(
        exact_deduped, {min_id for *_, min_id in expected_components(exact_deduped)}
    )
    items = [tuple(row.values()) for row in read_table_rows(medium_dir, "benchmark")]
    clean_ids = dict(near_deduped).keys() - {
        doc_id for doc_id, *_ in expected_matches(near_deduped, items)
    }

    assert (
        len(rows)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(clean_ids)
        > len(rows) / 2
    )
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert count_values(first_pieces_df, "doc_id") == Counter(
        (doc_id,) for doc_id in clean_ids
    )


def test_retained_edge_case_rows_are_unchanged_and_packed(spark, tmp_path, corpus_rows):
    make_labels_df(spark, [(8, 1), (None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_benchmark_df(spark, BENCHMARK_ITEMS).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs_df = make_documents_df(spark, corpus_rows)
    for _, stage in filters:
        filtered_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes and count_values(
            filtered_df
        ) <= count_values(docs_df)
        docs_df = filtered_df
    assert docs_df.isEmpty() == (not corpus_rows)
    assert count_values(
        pack(spark, docs_df, str(tmp_path)).filter("start = 0"), "doc_id"
    ) == count_values(docs_df, "doc_id")
