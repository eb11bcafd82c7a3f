"""Categorical encoding: indexes by descending frequency, and one-hot vectors.

Categories are case- and whitespace-sensitive, the empty string is a category, and ties are broken by code point order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    isnotnull,
    lit,
)

from fitloom.execution import staged
from fitloom.functions.literals import array_literal
from fitloom.operators.ordered import running_totals
from fitloom.operators.skew import lookup_join

MAX_LISTED_CATEGORIES = 256


def category_counts(
    df: DataFrame, columns: Sequence[str], with_null: bool = False
) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``category``, for all columns in a single pass."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "category")
    filtered_df = (
        unpivoted_df if with_null else unpivoted_df.filter(isnotnull("category"))
    )
    return filtered_df.groupBy("column_name", "category").agg(count("*").alias("n"))


def category_indexes(
    df: DataFrame, columns: Sequence[str], with_null: bool = False
) -> DataFrame:
    """Return the category counts with their ``category_index``. Scales to any cardinality."""
    counts_df = category_counts(df, columns, with_null)
    order = [desc("n"), asc_nulls_last("category")]
    ranked_df = running_totals(
        counts_df, ["column_name"], order, {"categories": lit(1)}
    )
    index = (col("running_categories") - 1).cast("int")
    return ranked_df.select(
        "column_name", "category", "n", index.alias("category_index")
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted encoder holding each column's cardinality and category indexes.

    At low cardinality, categories are stored in ``listed`` in index order and looked up in an array literal.
    Otherwise they are staged in ``table`` on shared storage and joined. Both strategies give the same indexes.
    """

    sizes: dict[str, int]
    listed: dict[str, list[str | None]]
    table: DataFrame | None = None

    @classmethod
    def listing(cls, categories: dict[str, list[str | None]]) -> "CategoryEncoder":
        return cls(
            {name: len(values) for name, values in categories.items()}, categories
        )

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], with_null: bool = False
    ) -> "CategoryEncoder":
        """Learn the category indexes. If ``with_null`` is set, treat null as its own category."""
        counts = (
            category_counts(df, columns, with_null).take(MAX_LISTED_CATEGORIES + 1)
            if columns
            else []
        )
        if len(counts) <= MAX_LISTED_CATEGORIES:
            counts.sort(key=lambda row: (-row.n, row.category is None, row.category))
            return cls.listing(
                {
                    name: [row.category for row in counts if row.column_name == name]
                    for name in columns
                }
            )
        index_df = staged(category_indexes(df, columns, with_null))
        return cls(
            dict.fromkeys(columns, 0)
            | dict(index_df.groupBy("column_name").count().collect()),
            {},
            index_df,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the index columns required by ``index`` and ``one_hot``."""
        if self.table is None:
            return df.withColumns(
                {
                    self._index_name(name): self._place_in_list(name)
                    for name in self.sizes
                }
            )
        for name in self.sizes:
            lookup_df = self.table.filter(col("column_name") == name).select(
                _null_safe_join_key("category"), "category_index"
            )
            keyed_df = df.withColumn("_category", _null_safe_join_key(name))
            df = lookup_join(
                keyed_df,
                lookup_df.toDF("_category", self._index_name(name)),
                "_category",
                "left",
            )
        return df.drop("_category")

    def index(self, name: str) -> Column:
        """Return the zero-based category index, or null for unseen values."""
        return col(self._index_name(name))

    def one_hot(self, name: str) -> Column:
        """One-hot encode a column, with the last category as all zeros. Return null if the index is null."""
        width = max(self.sizes[name] - 1, 0)
        index = self.index(name)
        zero = lit(0.0)
        indicators = concat(
            array_repeat(zero, index),
            array(lit(1.0)),
            array_repeat(zero, width - index),
        )
        return F.slice(indicators, 1, width)

    def _index_name(self, name: str) -> str:
        return f"_index_{list(self.sizes).index(name)}"

    def _place_in_list(self, name: str) -> Column:
        categories = self.listed[name]
        match_position = array_position(
            array_literal(categories, "string"), col(name).cast("string")
        )
        position = coalesce(
            match_position, lit(categories.index(None) + 1 if None in categories else 0)
        )
        return get(array_literal([None, *range(len(categories))], "int"), position)


def _null_safe_join_key(name: str) -> Column:
    """Build a non-null join key that distinguishes a null category from every string."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit(""))
