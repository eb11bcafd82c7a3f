"""Mapping of CSV fields to expected columns using each file's header.

The input has ``dataset``, ``file_name``, ``line_no`` (1 is the header) and ``raw_line``.
Name matching ignores ASCII case, spaces and underscores, and uses the first match.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    translate,
    when,
)

from fitloom.execution import staged
from fitloom.functions.delimited import (
    is_blank,
    split_fields,
    strip_bom,
    strip_carriage_return,
)
from fitloom.functions.literals import array_literal
from fitloom.operators.csv_checks import FILE_KEY
from fitloom.operators.skew import lookup_join
from fitloom.report import Report
from fitloom.sources.schemas import CsvLayout


def align_fields_by_header(
    lines_df: DataFrame, layouts: Mapping[str, CsvLayout], report: Report
) -> DataFrame:
    """Align each line of a known dataset to its expected columns, skipping headers and empty or space-only lines.

    ``fields`` holds the untrimmed value of each expected column, or null if it is empty or absent.
    ``missing_columns`` lists the expected columns not found in the header. A line is ``malformed``
    if its file has no header, it repeats the header, or its field count differs from the header's.
    Each file's missing and unknown columns and malformed line numbers are written to ``report``.
    """
    field_names = array_literal(
        (layout.field_names for layout in layouts.values()), "array<string>"
    )
    expected_names = map_from_arrays(lit(list(layouts)), field_names)[col("dataset")]
    line = col("line")
    is_header = col("line_no") == 1
    known_lines_df = lines_df.filter(col("dataset").isin(*layouts)).withColumns(
        {
            "file": concat_ws("/", *FILE_KEY),
            "line": strip_carriage_return(col("raw_line")),
        }
    )

    # Deduplicate first: a string in the large aggregation's buffer would force a sort-based aggregate.
    distinct_headers_df = known_lines_df.select(
        "file", *FILE_KEY, when(is_header, strip_bom(line)).alias("header")
    ).distinct()
    headers_df = distinct_headers_df.groupBy("file", *FILE_KEY).agg(
        F.max("header").alias("header")
    )
    actual_names = coalesce(split_fields(col("header")), array())
    positions = transform(
        expected_names,
        lambda name: array_position(
            transform(actual_names, _normalise_header), _normalise_header(name)
        ),
    )
    files_df = staged(
        headers_df.withColumns(
            {"places": positions.cast("array<int>"), "width": size(actual_names)}
        )
    )

    missing_columns = F.filter(
        expected_names, lambda _, index: col("places")[index] == 0
    ).alias("missing_columns")
    data_lines_df = known_lines_df.filter(~is_header & ~is_blank(line)).withColumn(
        "parts", split_fields(line)
    )
    records_df = lookup_join(data_lines_df, files_df.drop(*FILE_KEY), "file").select(
        *FILE_KEY,
        "line_no",
        transform(
            "places", lambda position: _null_if_empty(get("parts", position - 1))
        ).alias("fields"),
        missing_columns,
        ((size("parts") != col("width")) | line.eqNullSafe(col("header"))).alias(
            "malformed"
        ),
    )

    unknown_columns = F.filter(
        actual_names, lambda _, index: ~array_contains("places", index + 1)
    ).alias("unknown_columns")
    report.tables(
        {
            "Missing and unknown columns": files_df.select(
                *FILE_KEY, missing_columns, unknown_columns
            ).orderBy(*FILE_KEY),
            "Malformed lines": records_df.filter("malformed")
            .select(*FILE_KEY, "line_no")
            .orderBy(*FILE_KEY, "line_no"),
        }
    )
    return records_df


def _normalise_header(name: Column) -> Column:
    return translate(name, string.ascii_uppercase + " _", string.ascii_lowercase)


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)
