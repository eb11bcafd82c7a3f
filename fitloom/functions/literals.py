"""Helpers for embedding fitted parameters in query plans as literals.

``F.lit(list)`` and ``Column.isin`` make one JVM call per element, which takes seconds for a
vocabulary. These helpers send the whole list in one call.
"""

import json
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

# Also escape dollar signs, since Spark substitutes ${name} variables even inside string literals.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array of the given SQL element type."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quote_identifier(column_name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + column_name.replace("`", "``") + "`"


def sql_string_literals(values: Iterable[str]) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    return ", ".join(f"'{value.translate(_SQL_ESCAPES)}'" for value in values)


def in_covering_ranges(
    column_name: str, values: Iterable[int], max_ranges: int
) -> Column:
    """Build a predicate matching at most ``max_ranges`` ranges that cover the values as tightly as possible.

    Parquet can skip pages using these ranges, whereas it uses only the min and max of a long IN list.
    The ranges are nested as a binary search tree, so each row takes O(log n) comparisons.
    """
    sorted_values = sorted(set(values))
    column = quote_identifier(column_name)
    split_indices = sorted(
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i - 1] - sorted_values[i],
    )[: max_ranges - 1]

    def build_tree(ranges: Sequence[tuple[int, int]]) -> str:
        mid = len(ranges) // 2
        low = sorted_values[ranges[mid][0]]
        high = sorted_values[ranges[mid][1] - 1]
        if mid == 0:
            return f"{column} >= {low}L AND {column} <= {high}L"
        return f"{column} < {low}L AND ({build_tree(ranges[:mid])}) OR {column} >= {low}L AND ({build_tree(ranges[mid:])})"

    return expr(
        build_tree(list(pairwise([0, *sorted(split_indices), len(sorted_values)])))
        if sorted_values
        else "false"
    )
