"""CLI that exposes each operator as a command that reads and writes Parquet, so that steps can be chained."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fitloom.llm.chat import format_conversations
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.exact_dedup import drop_exact_copies
from fitloom.llm.packing import assemble_sequences, pack_documents
from fitloom.llm.personal_data import find_personal_data
from fitloom.llm.quality import drop_low_quality, fit_quality_model
from fitloom.llm.queries import QUALITY_THRESHOLD
from fitloom.llm.secret_scan import find_secrets
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.llm.suffix_dedup import remove_repeated_bytes
from fitloom.session import build_session
from fitloom.sources.folders import path_exists


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a quality classifier on the labels and keep rows scoring at least ``threshold``, preserving all columns."""
    return drop_low_quality(docs, fit_quality_model(docs, labels), threshold)


def training_sequences(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack similar documents together and return one row of token ids per training sequence."""
    return assemble_sequences(
        pack_documents(docs, tokenizer_file, sequence_length, end_id), sequence_length
    )


COMMANDS = {
    "drop-low-quality": filter_by_quality,
    "drop-exact-copies": drop_exact_copies,
    "drop-near-copies": drop_near_duplicates,
    "drop-contaminated": drop_contaminated,
    "remove-repeated-bytes": remove_repeated_bytes,
    "remove-repeated-words": remove_repeated_words,
    "redact-personal-data": find_personal_data,
    "redact-secrets": find_secrets,
    "format-chats": format_conversations,
    "pack": training_sequences,
}

# Required columns for each input table.
TABLES = {
    "docs": "doc_id and text",
    "labels": "doc_id and quality",
    "benchmark": "item_id and text",
    "turns": "conv_id, turn, role and text",
}

# Operator parameters exposed on the CLI. Those without a default are positional; unlisted ones keep their defaults.
PARAMETERS = {
    **{
        name: {"help": f"Parquet file or folder with {columns}"}
        for name, columns in TABLES.items()
    },
    "tokenizer_file": {
        "help": "JSON file of the tokenizers library, on the submitting machine"
    },
    "keep": {
        "choices": ["smallest", "largest"],
        "help": "which id of equal texts stays",
    },
    "threshold": {
        "type": float,
        "help": "score or containment, from 0 to 1, that decides on a document",
    },
    "min_score": {"type": float, "help": "the lowest score of a span that is redacted"},
    "shingle_words": {"type": int, "help": "words in a shingle"},
    "max_distance": {
        "type": int,
        "help": "the most bits in which linked fingerprints differ",
    },
    "min_length": {"type": int, "help": "bytes in the shortest repeat"},
    "min_words": {"type": int, "help": "words in the shortest repeat"},
    "sequence_length": {"type": int, "help": "token ids in a sequence"},
    "end_id": {"type": int, "help": "the id that follows each document"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    operator, result_dir, text_column = (
        args.pop(name) for name in ("operator", "result", "text_column")
    )
    spark = build_session(args.pop("master"))
    if path_exists(spark, result_dir):
        sys.exit(f"{result_dir} exists already; choose a new folder for the result.")

    tables = {name: spark.read.parquet(args[name]) for name in TABLES if name in args}
    main_input = next(iter(inspect.signature(operator).parameters))
    tables[main_input] = tables[main_input].withColumn(
        "text", tables[main_input][text_column].cast("string")
    )
    operator(**args | tables).write.parquet(result_dir)
    print(f"Result written to {result_dir}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m fitloom.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        _add_operator_subparser(subparsers, name, operator)
    return parser


def _add_operator_subparser(
    subparsers, name: str, operator: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(operator).replace("``", "'")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(operator=operator)
    for parameter in inspect.signature(operator).parameters.values():
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **PARAMETERS[parameter.name])
        elif parameter.name in PARAMETERS:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **PARAMETERS[parameter.name]
            )
    subparser.add_argument(
        "--result",
        metavar="DIR",
        required=True,
        help="new folder for the result, as Parquet",
    )
    subparser.add_argument(
        "--text-column",
        default="text",
        help="column to take as the text, such as 'redacted'",
    )
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
