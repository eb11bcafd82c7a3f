"""Check the operators' physical plans, including intermediate ones, for properties that only matter at scale."""

import re

import pytest

from fitloom.execution import staged
from fitloom.llm import queries
from fitloom.llm.exact_dedup import exact_duplicate_groups


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain_and_stage(df):
        df.explain()
        return staged(df)

    def capture_plans(query, *arguments):
        query(session, *arguments).explain()
        return capsys.readouterr().out

    monkeypatch.setattr("fitloom.llm.tasks.staged", explain_and_stage)
    monkeypatch.setattr("fitloom.execution.SMALL_SCAN_BYTES_PER_CORE", 0)
    return capture_plans


@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.benchmark_decontamination, queries.secret_scan],
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(plans_of, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|CartesianProduct|NestedLoop",
        plans_of(query, small_dir),
    )


@pytest.mark.parametrize("query", [queries.personal_data_scan, queries.secret_scan])
def test_scan_prunes_columns_and_does_not_shuffle(plans_of, small_dir, query):
    plans = plans_of(query, small_dir)
    assert (
        "Exchange" not in plans
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plans
    )


@pytest.mark.parametrize("distinct_texts", [2, 5_000])
def test_texts_are_shuffled_once_regardless_of_skew(plans_of, distinct_texts):
    columns = "id AS doc_id", f"string(id % {distinct_texts}) AS text"
    plans = plans_of(
        lambda session: exact_duplicate_groups(
            session.range(5_000).selectExpr(*columns)
        )
    )
    assert re.findall(r"Exchange (\w+)\(splitter", plans) == ["rangepartitioning"]
