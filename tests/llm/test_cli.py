"""Tests for the CLI. All addresses, credentials and chat turns are synthetic."""

import os

import pytest

from fitloom.llm.cli import COMMANDS, main
from fitloom.llm.queries import TOKENIZER_NAME
from fitloom.sources.tables import create_local_table
from tests.llm.samples import PASSAGE, generate_text

SENSITIVE_TEXT = "write to x@y.org, token=abcdefg"
ROWS = [
    (1, PASSAGE),
    (2, PASSAGE.upper()),
    (3, SENSITIVE_TEXT),
    (4, None),
    (5, f"{PASSAGE} {generate_text(1, 200)}"),
]


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, rows, schema="doc_id long, text string"):
        create_local_table(spark, rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *arguments):
        main([command, *arguments, "--result", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def ids(df):
    return sorted(row.doc_id for row in df.collect())


@pytest.mark.parametrize("arguments", [[], *([command] for command in COMMANDS)])
def test_help_prints_usage_for_every_command(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_options_and_auxiliary_tables_are_passed_to_operator(table, run):
    docs_path = table("docs", ROWS)
    assert ids(run("drop-exact-copies", docs_path, "--keep", "largest")) == [2, 3, 4, 5]
    assert ids(
        run(
            "drop-contaminated",
            docs_path,
            table("items", [(1, PASSAGE)], "item_id long, text string"),
        )
    ) == [3, 4]
    labels_path = table("labels", [(1, 1)], "doc_id long, quality int")
    assert (
        ids(run("drop-low-quality", docs_path, labels_path, "--threshold", "0.8")) == []
    )


def test_commands_can_be_chained(table, run, tmp_path):
    run("redact-secrets", table("docs", [(3, SENSITIVE_TEXT)]))
    redacted_df = run(
        "redact-personal-data",
        str(tmp_path / "redact-secrets"),
        "--text-column",
        "redacted",
    )
    assert redacted_df.first().redacted == "write to [EMAIL], [ASSIGN]"

    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    options = "--text-column", "redacted", "--sequence-length", "4"
    sequences_df = run(
        "pack", str(tmp_path / "redact-personal-data"), tokenizer_file, *options
    )
    assert {
        row.length for row in sequences_df.orderBy("sequence_id").collect()[:-1]
    } == {4}


def test_chats_are_formatted(table, run):
    turns_path = table(
        "turns",
        [(1, 0, "user", "hi")],
        "conv_id long, turn int, role string, text string",
    )
    assert (
        run("format-chats", turns_path).first().text
        == "<|im_start|>user\nhi<|im_end|>\n"
    )


def test_existing_output_directory_is_not_overwritten(spark, table):
    docs_path = table("docs", ROWS)
    with pytest.raises(SystemExit, match="exists already"):
        main(["drop-exact-copies", docs_path, "--result", docs_path])
    assert spark.read.parquet(docs_path).count() == len(ROWS)
