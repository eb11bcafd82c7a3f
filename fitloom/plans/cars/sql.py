"""DuckDB reference SQL for the car queries with exactly specified results. Expects views named after the tables."""

from itertools import combinations

from fitloom.functions.sql import (
    correlation,
    parse_decimal,
    finite_or_null,
    summary_aggregates,
)

_FEATURES = (
    "mpg cylinders displacement horsepower weight acceleration model_year".split()
)
_STRING_COLUMNS = ("horsepower", "car_name")


def _numeric_expr(name: str) -> str:
    return parse_decimal(name) if name in _STRING_COLUMNS else finite_or_null(name)


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in _FEATURES)


def _column_profile_query(name: str) -> str:
    text_expr = name if name in _STRING_COLUMNS else "NULL::VARCHAR"
    return f"""
        SELECT '{name}' AS column_name, count({name}) AS n, count(number) AS numbers,
               count(*) FILTER ({text_expr} = '?') AS question_marks, {summary_aggregates("number")},
               min({text_expr}) AS min_text, max({text_expr}) AS max_text
        FROM (SELECT *, {_numeric_expr(name)} AS number FROM cars)"""


_NUMERIC_PROJECTION = ", ".join(
    f"{_numeric_expr(name)} AS {name}" for name in _FEATURES
)
_NUMBERS_CTE = f"numbers AS (SELECT car_id, {_NUMERIC_PROJECTION} FROM cars)"
_IMPUTED_HORSEPOWER_EXPR = "coalesce(horsepower, (SELECT avg(horsepower) FROM numbers))"
_SCALED_VECTOR_EXPR = (
    "["
    + _format_per_feature(
        "coalesce({0} / nullif((SELECT stddev_samp({0}) FROM kept), 0), 0)"
    )
    + "]"
)
_SCALED_CTES = f"""{_NUMBERS_CTE},
kept AS (SELECT * FROM (SELECT * REPLACE ({_IMPUTED_HORSEPOWER_EXPR} AS horsepower) FROM numbers) WHERE COLUMNS(*) IS NOT NULL),
scaled AS (SELECT *, {_SCALED_VECTOR_EXPR} AS features FROM kept)"""
_ASSIGNED_CTES = f"""{_SCALED_CTES},
centres AS (SELECT prototype_id, {_SCALED_VECTOR_EXPR} AS centre FROM car_prototypes),
assigned AS (
    SELECT *, list_sum(list_transform(list_zip(features, centre), lambda x: (x[1] - x[2]) ** 2)) AS squared_distance
    FROM (SELECT *, unnest((SELECT list(centres) FROM centres), max_depth := 2) FROM scaled)
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY squared_distance, prototype_id) = 1)"""

COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_query, [*_FEATURES, "origin", "car_name"])
)

CORRELATION_MATRIX = f"WITH {_NUMBERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, {correlation(a, b)} AS correlation
        FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(_FEATURES, 2)
)

IMPUTED_HORSEPOWER = f"""
WITH {_NUMBERS_CTE}
SELECT car_id, {_IMPUTED_HORSEPOWER_EXPR} AS horsepower, numbers.horsepower IS NULL AS was_missing FROM numbers
"""

SCALED_FEATURES = f"WITH {_SCALED_CTES} SELECT car_id, features FROM scaled"

NEAREST_PROTOTYPE = (
    f"WITH {_ASSIGNED_CTES} SELECT car_id, prototype_id, squared_distance FROM assigned"
)

SEGMENT_PROFILE = f"""
WITH {_ASSIGNED_CTES}
SELECT prototype_id, count(car_id) AS members, coalesce(sum(squared_distance), 0) AS cost,
       (SELECT coalesce(sum(squared_distance), 0) FROM assigned) AS total_cost, {_format_per_feature("avg({0}) AS mean_{0}")}
FROM centres LEFT JOIN assigned USING (prototype_id) GROUP BY prototype_id
"""

SEGMENT_OUTLIERS = f"""
WITH {_ASSIGNED_CTES}
SELECT prototype_id,
       (row_number() OVER (PARTITION BY prototype_id ORDER BY squared_distance DESC, car_id))::INT AS outlier_rank,
       car_id, squared_distance, {_FEATURES}[list_position(gaps, list_max(gaps))] AS main_feature
FROM (SELECT *, list_transform(list_zip(features, centre), lambda x: abs(x[1] - x[2])) AS gaps FROM assigned)
QUALIFY outlier_rank <= 10
"""
