"""Numeric type coercion and missing value imputation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import NumericType, StringType

from fitloom.functions.literals import quote_identifier
from fitloom.functions.numbers import finite_or_null, parse_decimal
from fitloom.functions.statistics import mean
from fitloom.sources.tables import create_local_table


def is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a column to finite doubles.

    Non-numeric strings (including sentinels), NaN, infinities and unsupported types become null.
    """
    value = col(quote_identifier(name))
    if isinstance(df.schema[name].dataType, NumericType):
        return finite_or_null(value)
    return (
        parse_decimal(value) if is_string_column(df, name) else lit(None).cast("double")
    )


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to finite doubles. This operation is idempotent."""
    return df.withColumns({name: as_number(df, name) for name in columns})


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the means of numeric columns in a single pass. Columns with no non-null values map to None."""
    return df.agg(*(mean(col(name)).alias(name) for name in columns)).first().asDict()


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in the specified columns, skipping any whose fill value is None."""
    replacements = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.fillna(replacements) if replacements else df


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's nulls with the mean of its non-null values."""
    return fill_missing(df, column_means(df, columns))


def with_placeholder_rows(
    df: DataFrame, key_column: str, values: Iterable
) -> DataFrame:
    """Append an otherwise null row for each key value, so that grouping by the key includes empty groups.

    Aggregates ignore the nulls. An outer join would give the same result, but Spark infers a filter
    from it that evaluates the key column a second time for every row.
    """
    schema = f"{key_column} {df.schema[key_column].dataType.simpleString()}"
    placeholders_df = create_local_table(
        df.sparkSession, [(value,) for value in values], schema
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)
