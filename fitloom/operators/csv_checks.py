"""Validation of raw CSV files loaded as a DataFrame of lines.

The input has ``dataset``, ``file_name``, ``line_no`` (1 is the header) and ``raw_line``. Lines are
validated independently and then aggregated, so even a very large file is distributed across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    signum,
    size,
    when,
)

from fitloom.functions.delimited import (
    is_blank,
    split_fields,
    strip_bom,
    strip_carriage_return,
)
from fitloom.functions.numbers import INTEGER_PATTERN, is_decimal_string
from fitloom.sources.schemas import CsvLayout

FILE_KEY = ("dataset", "file_name")
# Ordered from narrowest to widest; each type accepts every value that the preceding types accept.
TYPES = ("int", "bigint", "double", "string")
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def summarise_files(lines_df: DataFrame, layouts: Mapping[str, CsvLayout]) -> DataFrame:
    """Validate the header and count lines by kind for each file of a known dataset."""
    kind = col("kind")
    aggs = [
        bool_or(kind == "header").alias("header_ok"),
        count_if(kind == "blank").alias("blank_lines"),
        count_if(
            kind.isin("record", "short_line", "long_line", "repeated_header")
        ).alias("data_lines"),
        count_if(kind == "short_line").alias("short_lines"),
        count_if(kind == "long_line").alias("long_lines"),
        count_if(kind == "repeated_header").alias("repeated_headers"),
    ]
    return _with_line_kind(lines_df, layouts).groupBy(*FILE_KEY).agg(*aggs)


def find_malformed_lines(
    lines_df: DataFrame, layouts: Mapping[str, CsvLayout]
) -> DataFrame:
    """Return the raw lines that have too few or too many fields or repeat the header, each with a ``reason``."""
    malformed_df = _with_line_kind(lines_df, layouts).filter(
        col("kind").isin("short_line", "long_line", "repeated_header")
    )
    return malformed_df.select(
        *FILE_KEY, "line_no", "raw_line", col("kind").alias("reason")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count non-empty values and infer the narrowest compatible type for each header column of each file.

    Header and data fields are aggregated together by file and position, which avoids a skewed join.
    """
    is_header = col("line_no") == 1
    line = strip_carriage_return(col("raw_line"))
    cleaned_df = lines_df.withColumn(
        "line", when(is_header, strip_bom(line)).otherwise(line)
    )
    fields_df = cleaned_df.filter(~is_blank(col("line"))).select(
        *FILE_KEY,
        is_header.alias("is_header"),
        posexplode(split_fields(col("line"))).alias("place", "field")
    )

    field = col("field")
    is_header = col("is_header")
    type_index = when(~is_header & (field != ""), _infer_type_index(field))
    typed_df = fields_df.select(
        *FILE_KEY,
        "place",
        when(is_header, field).alias("name"),
        type_index.alias("width")
    )
    # Group by name first: a string in the aggregation buffer would force a sort-based aggregate.
    partial_df = typed_df.groupBy(*FILE_KEY, "place", "name").agg(
        count("width").alias("filled"), F.max("width").alias("width")
    )
    columns_df = partial_df.groupBy(
        *FILE_KEY, (col("place") + 1).alias("position")
    ).agg(
        F.max("name").alias("column_name"),
        F.sum("filled").alias("filled"),
        coalesce(get(lit(list(TYPES)), F.max("width")), lit("string")).alias(
            "inferred_type"
        ),
    )
    return columns_df.filter(isnotnull("column_name"))


def _with_line_kind(lines_df: DataFrame, layouts: Mapping[str, CsvLayout]) -> DataFrame:
    def lookup_by_dataset(values: list) -> Column:
        return map_from_arrays(lit(list(layouts)), lit(values))[col("dataset")]

    expected_header = lookup_by_dataset([layout.header for layout in layouts.values()])
    expected_field_count = lookup_by_dataset(
        [len(layout.columns) for layout in layouts.values()]
    )
    line = strip_carriage_return(col("raw_line"))
    count_diff_sign = signum(size(split_fields(line)) - expected_field_count).cast(
        "int"
    )
    kind = (
        when(
            col("line_no") == 1,
            when(strip_bom(line) == expected_header, "header").otherwise("bad_header"),
        )
        .when(is_blank(line), "blank")
        .when(line == expected_header, "repeated_header")
        .otherwise(lit(["short_line", "record", "long_line"])[count_diff_sign + 1])
    )
    return lines_df.filter(col("dataset").isin(*layouts)).withColumn("kind", kind)


def _infer_type_index(field: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can represent a non-empty field."""
    bigint_value = field.try_cast("bigint")
    integer_index = (
        when(bigint_value.isNull(), 2)
        .when(bigint_value.between(-(2**31), 2**31 - 1), 0)
        .otherwise(1)
    )
    numeric_index = when(field.rlike(INTEGER_PATTERN), integer_index).otherwise(2)
    return (
        when(is_decimal_string(field), numeric_index)
        .when(field.isin(*NON_FINITE_LITERALS), 2)
        .otherwise(3)
    )
