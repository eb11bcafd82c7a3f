"""Model formulas such as ``churn ~ tenure + contract``: which column to predict from which.

Spark ML's ``RFormula`` fails on a text column that holds empty text or only one value, and both
occur in delivered data. This builds the same features from plain expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat
from pyspark.sql.types import ArrayType, FractionalType

from fitloom.operators.cleaning import is_string_column, cast_to_doubles
from fitloom.operators.encoding import CategoryEncoder


@dataclass(frozen=True)
class Formula:
    response: str
    predictors: tuple[str, ...]

    @classmethod
    def resolve(cls, formula: str, columns: Sequence[str]) -> "Formula":
        """Parse a formula: ``+`` adds a column, ``-`` removes one, and ``.`` expands to all but the response."""
        response, _, rhs = (part.strip() for part in formula.partition("~"))
        terms = [
            (sign, name.strip())
            for sign, name in re.findall(r"([+-])([^+-]*)", f"+{rhs}")
        ]
        unknown_cols = ({response} | {name for _, name in terms if name != "."}) - set(
            columns
        )
        if unknown_cols:
            raise ValueError(
                f"The formula {formula!r} names {sorted(unknown_cols)}, but the columns are {list(columns)}."
            )

        predictors: list[str] = []
        for sign, name in terms:
            term_cols = (
                [column for column in columns if column != response]
                if name == "."
                else [name]
            )
            predictors = (
                predictors + term_cols
                if sign == "+"
                else [column for column in predictors if column not in term_cols]
            )
        if not predictors:
            raise ValueError(f"The formula {formula!r} leaves nothing to predict from.")
        return cls(response, tuple(dict.fromkeys(predictors)))


def formula_features(
    df: DataFrame, formula: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, ``label`` and ``features``, dropping rows with a missing value in any formula column.

    Numeric, array and vector columns pass through unscaled. String predictors are one-hot encoded
    and a string response is indexed, both by descending frequency.
    """
    resolved = Formula.resolve(
        formula, [name for name in df.columns if name not in keep]
    )
    formula_cols = list(dict.fromkeys([resolved.response, *resolved.predictors]))
    fractional_cols = [
        name
        for name in formula_cols
        if isinstance(df.schema[name].dataType, FractionalType)
    ]
    complete_df = cast_to_doubles(df, fractional_cols).dropna(subset=formula_cols)
    encoder = CategoryEncoder.fit(
        complete_df, [name for name in formula_cols if is_string_column(df, name)]
    )

    def encode_predictor(name: str) -> Column:
        data_type = df.schema[name].dataType
        if name in encoder.sizes:
            return encoder.one_hot(name)
        if isinstance(data_type, VectorUDT):
            return vector_to_array(col(name))
        return (col(name) if isinstance(data_type, ArrayType) else array(name)).cast(
            "array<double>"
        )

    label = (
        encoder.index(resolved.response)
        if resolved.response in encoder.sizes
        else col(resolved.response)
    )
    features = concat(*map(encode_predictor, resolved.predictors))
    return encoder.transform(complete_df).select(
        *keep, label.alias("label"), features.alias("features")
    )
