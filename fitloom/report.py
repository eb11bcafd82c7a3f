"""Plain-text reporting of a job's intermediate results."""

import sys
from collections.abc import Sequence
from typing import Any, TextIO

from pyspark.sql import DataFrame

from fitloom.execution import run_concurrently
from fitloom.sources.folders import resolve_job_folder

PREVIEW_ROWS = 5
RESULT_PREVIEW_ROWS = 20


class Report:
    """Writes titled values and tables as text, by default to standard error.

    Each section is also kept in ``sections``, keyed by title. A table with more than ``max_rows`` rows is
    truncated for display and written in full to Parquet; its section is a DataFrame backed by those files.
    """

    def __init__(self, out: TextIO | None = None, max_rows: int = 500):
        self.sections: dict[str, Any] = {}
        self._out = out or sys.stderr
        self._max_rows = max_rows

    def value(self, title: str, value: Any) -> None:
        self.sections[title] = value
        print(f"{title}: {value}", file=self._out)

    def schema(self, title: str, df: DataFrame) -> None:
        self.sections[title] = df.schema
        print(f"\n{title}\n{df.schema.treeString()}", file=self._out)

    def preview(self, title: str, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
        self.rows(title, df.columns, df.take(num_rows))

    def table(self, title: str, df: DataFrame) -> None:
        self.tables({title: df})

    def tables(self, tables: dict[str, DataFrame]) -> None:
        """Compute several tables concurrently and write them in the given order."""
        spark = next(iter(tables.values())).sparkSession
        collected_rows = run_concurrently(
            spark, lambda df: df.take(self._max_rows + 1), tables.values()
        )
        for (title, df), rows in zip(tables.items(), collected_rows):
            self.rows(title, df.columns, rows[: self._max_rows])
            if len(rows) > self._max_rows:
                output_dir = resolve_job_folder(spark, None)
                df.write.parquet(output_dir)
                self.sections[title] = spark.read.parquet(output_dir)
                print(
                    f"(these are the first {self._max_rows} rows; all are in {output_dir})",
                    file=self._out,
                )

    def rows(
        self, title: str, columns: Sequence[str], rows: Sequence[Sequence]
    ) -> None:
        self.sections[title] = [dict(zip(columns, row)) for row in rows]
        cells = [
            list(columns),
            *([_format_value(value) for value in row] for row in rows),
        ]
        widths = [max(map(len, column)) for column in zip(*cells)]
        lines = [
            " | ".join(cell.ljust(width) for cell, width in zip(line, widths))
            for line in cells
        ]
        lines.insert(1, "-+-".join("-" * width for width in widths))
        print("", title, *lines, "", sep="\n", file=self._out)


def _format_value(value: Any) -> str:
    """Format a value on one line, quoting strings that are empty, whitespace-padded or not printable."""
    if value is None:
        return "null"
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, list):
        return "[" + ", ".join(map(_format_value, value)) + "]"
    if isinstance(value, str) and not (
        value and value.isprintable() and value == value.strip()
    ):
        return repr(value)
    return str(value)
