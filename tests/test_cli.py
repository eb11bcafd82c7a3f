"""End-to-end tests for the CLI with file and catalog table inputs."""

import csv

import pyarrow.parquet as pq
import pytest

from fitloom import cli
from fitloom.catalog import discover_queries
from fitloom.sources.schemas import CSV_LAYOUTS
from tests import brute_force
from tests.support import read_table_rows


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def write_csv(path, dataset, rows):
    layout = CSV_LAYOUTS[dataset]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerow(layout.header.split(","))
        csv.writer(file).writerows(
            [row[name] for name in layout.columns] for row in rows
        )
    return path


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_queries())


def test_churn_job_reads_a_csv_file(run, small_dir, tmp_path):
    csv_path = write_csv(
        tmp_path / "billing.csv",
        "subscribers",
        read_table_rows(small_dir, "subscribers"),
    )
    output = run(
        "churn", csv_path, "--input-format", "csv", "--result", tmp_path / "result"
    )
    assert "Test confusion counts and accuracy" in output
    assert pq.read_table(tmp_path / "result").num_rows == len(
        brute_force.read_trainable_customers(small_dir)
    )


def test_car_job_reads_a_catalog_table(run, spark, small_dir):
    spark.read.parquet(f"{small_dir}/cars.parquet").createOrReplaceTempView(
        "measured_cars"
    )
    output = run(
        "cars", "measured_cars", "--input-format", "table", "--k", 3, "--show", 2
    )
    centroid_lines = (
        output.partition("Cluster centres in scaled units\n")[2]
        .partition("\n\n")[0]
        .splitlines()[2:]
    )
    assert len(centroid_lines) == 3
    assert output.endswith("(only the first 2 rows are shown)\n")


def test_describe_infers_schema_and_counts_sentinels(run, tmp_path):
    (tmp_path / "any.csv").write_text(
        "model year,h.p.,sold on\n70,130,2025-01-01\n71,?,2025-01-02\n72,90,\n"
    )
    output = run(
        "describe",
        tmp_path / "any.csv",
        "--input-format",
        "csv",
        "--result",
        tmp_path / "result",
    )
    assert (
        "model year: integer" in output
        and "h.p.: string" in output
        and "Rows: 3" in output
    )
    profile = pq.read_table(
        tmp_path / "result", columns=["column_name", "n", "sentinels", "mean"]
    ).to_pylist()
    expected = {("model year", 3, 0, 71), ("h.p.", 3, 1, 110), ("sold on", 2, 0, None)}
    assert {tuple(row.values()) for row in profile} == expected


def test_load_csv_is_idempotent(run, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    write_csv(
        tmp_path / "in" / "cars 1+1.csv", "cars", read_table_rows(small_dir, "cars")[:7]
    )
    outputs = [
        run("load-csv", "cars", tmp_path / "in", "--output-dir", tmp_path / "out")
        for _ in range(2)
    ]
    assert outputs[0] == outputs[1] and outputs[0].count("cars 1+1.csv") == 7


def test_options_are_forwarded_to_the_query(run, small_dir, tmp_path):
    run(
        "run",
        "churn_formula_features",
        small_dir,
        "--formula",
        "churn ~ tenure",
        "--result",
        tmp_path / "result",
    )
    assert set(
        map(len, pq.read_table(tmp_path / "result")["features"].to_pylist())
    ) == {1}


def test_existing_result_directory_is_not_overwritten(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        run("run", "tweet_label_counts", small_dir, "--result", tmp_path)


def test_saved_classifier_scores_new_files(run, odd_dir, small_dir, tmp_path):
    run("run", "feed_batch_scoring", odd_dir, "--output-dir", tmp_path)
    run(
        "score-posts",
        tmp_path / "post_classifier",
        f"{small_dir}/tweets.parquet",
        "--result",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(
        read_table_rows(small_dir, "tweets")
    )


def test_tweet_job_reads_a_csv_file(run, odd_dir, tmp_path):
    csv_path = write_csv(
        tmp_path / "tweets.csv", "tweets", read_table_rows(odd_dir, "tweets")
    )
    assert "Better model" in run(
        "tweets", csv_path, "--input-format", "csv", "--result", tmp_path / "result"
    )
    labelled_ids = {
        tweet["tweet_id"] for tweet in brute_force.read_labelled_tweets(odd_dir)
    }
    assert (
        set(pq.read_table(tmp_path / "result")["tweet_id"].to_pylist()) == labelled_ids
    )
