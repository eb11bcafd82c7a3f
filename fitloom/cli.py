"""Command-line interface. See ``python -m fitloom --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from fitloom import catalog
from fitloom.plans.cars.assignment import assign_car_files
from fitloom.plans.cars.job import run_car_job
from fitloom.plans.churn.job import run_churn_job
from fitloom.plans.churn.models import score_customer_states
from fitloom.plans.intake.deliveries import load_by_header, load_deliveries
from fitloom.plans.intake.overview import describe_input
from fitloom.plans.tweets.feed import score_posts
from fitloom.plans.tweets.job import run_tweet_job
from fitloom.report import RESULT_PREVIEW_ROWS, Report
from fitloom.session import build_session
from fitloom.sources.folders import resolve_job_folder, path_exists
from fitloom.sources.inputs import INPUT_FORMATS
from fitloom.sources.schemas import CSV_LAYOUTS
from fitloom.streaming.cars import profile_car_files

COMMANDS = {
    "describe": describe_input,
    "churn": run_churn_job,
    "cars": run_car_job,
    "tweets": run_tweet_job,
    "score-customers": score_customer_states,
    "score-posts": score_posts,
    "assign-cars": assign_car_files,
    "load-csv": load_deliveries,
    "load-csv-by-header": load_by_header,
    "watch-car-files": profile_car_files,
}

# argparse settings for each job parameter. Parameters without a default are positional; the rest are options.
PARAMETERS = {
    "data_dir": {"help": "folder with the input tables, each as <name>.parquet"},
    "location": {"help": "file, folder or catalog table to read"},
    "input_format": {"choices": INPUT_FORMATS, "help": "what lies at the location"},
    "dataset": {"choices": list(CSV_LAYOUTS), "help": "which layout the files have"},
    "csv_dir": {"help": "folder of header CSV files"},
    "model_dir": {"help": "folder of a stored model"},
    "output_dir": {
        "help": "folder for tables, models and checkpoints; give it again to resume"
    },
    "interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "formula": {"help": "response and predictors, such as 'churn ~ tenure + contract'"},
    "stop_words": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "words to ignore instead of Spark's English list",
    },
    "sentinel": {"help": "text that stands for a missing value"},
    "dimensions": {"type": int, "help": "length of the vectors"},
    "k": {"type": int, "help": "number of clusters"},
    "max_categories": {
        "type": int,
        "help": "the most categories that one input of a forest may have",
    },
    "max_passes": {"type": int, "help": "the most k-means passes over one batch"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "changes from this time on only judge; UTC unless it says",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    preview_limit = args.pop("show")
    spark = build_session(args.pop("master"))
    report = Report(sys.stdout)
    if result_dir and path_exists(spark, result_dir):
        sys.exit(f"{result_dir} exists already; choose a new folder for the result.")
    if "report" in inspect.signature(job).parameters:
        args["report"] = report
    if "output_dir" in args:
        args["output_dir"] = resolve_job_folder(spark, args["output_dir"])
        report.value("Tables and models are kept in", args["output_dir"])

    result_df = job(spark, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
        report.value("Result written to", result_dir)
    else:
        rows = result_df.take(preview_limit + 1)
        report.rows("Result", result_df.columns, rows[:preview_limit])
        if len(rows) > preview_limit:
            print(f"(only the first {preview_limit} rows are shown)")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Explore data, and fit and judge models, on Spark."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_job_subparser(command_parsers, name, job)

    run_parser = command_parsers.add_parser(
        "run", help="Run a query on a folder of input tables; 'run --help' lists them."
    )
    query_parsers = run_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.discover_queries().items():
        _add_job_subparser(query_parsers, name, query)
    return parser


def _add_job_subparser(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand with arguments from the job's signature and help text from its docstring."""
    description = inspect.getdoc(job).replace("``", "'")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name in ("spark", "report"):
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **PARAMETERS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **PARAMETERS[parameter.name]
            )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show", type=int, default=RESULT_PREVIEW_ROWS, help="rows to print otherwise"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
