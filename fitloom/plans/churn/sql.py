"""DuckDB reference SQL for the churn queries with exact results. Expects views named after the source tables."""

from fitloom.functions.sql import (
    correlation,
    parse_decimal,
    finite_or_null,
    summary_aggregates,
    unpivot,
)

_ADD_ON_COLUMNS = "online_security online_backup device_protection tech_support streaming_tv streaming_movies".split()
_STRING_COLUMNS = [
    *"gender partner dependents phone_service multiple_lines internet_service".split(),
    *_ADD_ON_COLUMNS,
    *"contract paperless_billing payment_method churn".split(),
]
_CROSSTAB_COLUMNS = "gender senior_citizen dependents internet_service online_security tech_support contract paperless_billing"
_RECODED_ADD_ONS = ", ".join(
    f"if({name} = 'No internet service', 'No', {name}) AS {name}"
    for name in _ADD_ON_COLUMNS
)

_NUMERIC_CHARGES_CTE = f"""numbers AS (
    SELECT * REPLACE ({finite_or_null("monthly_charges")} AS monthly_charges, {parse_decimal("total_charges")} AS total_charges)
    FROM subscribers)"""
_CLEANED_CTE = f"{_NUMERIC_CHARGES_CTE}, cleaned AS (SELECT * REPLACE ({_RECODED_ADD_ONS}) FROM numbers WHERE total_charges IS NOT NULL)"

CURRENT_STATES_CTE = """current_states AS (
    SELECT * FROM (SELECT * FROM subscribers UNION ALL BY NAME SELECT * FROM subscriber_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC, record_id DESC) = 1)"""


def _category_index_sql(table: str, column: str) -> str:
    return f"""(
        SELECT {column}, place, list_transform(range(levels - 1), lambda slot: (slot = place)::DOUBLE) AS one_hot
        FROM (
            SELECT {column}, (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS place,
                   count(*) OVER () AS levels
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}))"""


def _scale_sql(column: str, table: str) -> str:
    stddev = f"(SELECT stddev_samp(total_charges) FROM {table})"
    return f"CASE WHEN {stddev} > 0 THEN {column} / {stddev} ELSE {column} * 0 END"


CLEAN_TABLE = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"

NUMERIC_PROFILE = f"WITH {_CLEANED_CTE} " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{name}' AS column_name, count({name}) AS n, {summary_aggregates(name + '::DOUBLE')} FROM {table}"
    for stage, table in (("raw", "numbers"), ("clean", "cleaned"))
    for name in ("tenure", "monthly_charges", "total_charges")
)

TEXT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(value) AS n, min(value) AS min_value, max(value) AS max_value,
               count(number) AS numbers, avg(number) AS mean, stddev_samp(number) AS stddev
        FROM (SELECT {name}::VARCHAR AS value, {parse_decimal("value")} AS number FROM subscribers)"""
    for name in ("customer_id", "senior_citizen", "total_charges", *_STRING_COLUMNS)
)

CLASS_COUNTS = f"""
WITH {_CLEANED_CTE}
SELECT churn, count(*) AS churn_count, count(*) / (SELECT count(*) FROM cleaned) AS share FROM cleaned GROUP BY churn
"""

_CROSSTAB_EXPRS = {
    name: f"coalesce({name}::VARCHAR, 'null')" for name in _CROSSTAB_COLUMNS.split()
}
_UNPIVOTED_ATTRIBUTES = unpivot(
    "cleaned", _CROSSTAB_EXPRS, keep="coalesce(churn, 'null') AS class"
)

CROSSTABS = f"""
WITH {_CLEANED_CTE}, pairs AS ({_UNPIVOTED_ATTRIBUTES})
SELECT column_name AS attribute, value AS attribute_value, churn, count(*) FILTER (class = churn) AS n
FROM (SELECT *, unnest((SELECT list(DISTINCT class) FROM pairs)) AS churn FROM pairs)
GROUP BY ALL
"""

CONTRACT_CROSSTAB = f"""
WITH {_CLEANED_CTE}
SELECT coalesce(churn, 'null') AS churn_contract,
       count(*) FILTER (contract = 'Monthly') AS monthly,
       count(*) FILTER (contract = '12 months') AS months_12,
       count(*) FILTER (contract = '24 months') AS months_24,
       count(*) - monthly - months_12 - months_24 AS other_contract
FROM cleaned GROUP BY 1
"""

CHARGES_BY_CLASS = f"WITH {_CLEANED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{churn}' AS churn, '{name}' AS column_name, count({name}) AS n, {summary_aggregates(name)}
        FROM cleaned WHERE cleaned.churn = '{churn}'"""
    for churn in ("Yes", "No")
    for name in ("monthly_charges", "total_charges")
)

CHARGES_CORRELATION = f"""
WITH {_CLEANED_CTE}
SELECT count(*) AS n, {correlation("monthly_charges", "total_charges")} AS correlation
FROM cleaned WHERE monthly_charges IS NOT NULL
"""

CATEGORY_INDEXES = f"""
WITH {_CLEANED_CTE}, categories AS ({unpivot("cleaned", dict(zip(_STRING_COLUMNS, _STRING_COLUMNS)))})
SELECT column_name, value AS category, count(*) AS n,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT AS category_index
FROM categories WHERE value IS NOT NULL GROUP BY column_name, value
"""

FEATURE_TABLE = f"""
WITH {_CLEANED_CTE}, usable AS (SELECT * FROM cleaned WHERE churn IN ('Yes', 'No') AND monthly_charges IS NOT NULL)
SELECT record_id, contracts.place AS contract_index, contracts.one_hot AS contract_one_hot, total_scaled,
       [monthly_charges, total_scaled] AS features, classes.place AS label
FROM (SELECT *, {_scale_sql("total_charges", "usable")} AS total_scaled FROM usable)
LEFT JOIN {_category_index_sql("usable", "contract")} AS contracts USING (contract)
JOIN {_category_index_sql("usable", "churn")} AS classes USING (churn)
"""

FORMULA_FEATURES = f"""
WITH usable AS (
    SELECT * FROM subscribers
    WHERE churn IN ('Yes', 'No') AND tenure IS NOT NULL AND isfinite(monthly_charges)
      AND contract IS NOT NULL AND internet_service IS NOT NULL AND payment_method IS NOT NULL)
SELECT record_id, classes.place AS label,
       [tenure::DOUBLE, monthly_charges] || contracts.one_hot || services.one_hot || methods.one_hot AS features
FROM usable
JOIN {_category_index_sql("usable", "churn")} AS classes USING (churn)
JOIN {_category_index_sql("usable", "contract")} AS contracts USING (contract)
JOIN {_category_index_sql("usable", "internet_service")} AS services USING (internet_service)
JOIN {_category_index_sql("usable", "payment_method")} AS methods USING (payment_method)
"""

ENCODED_UPDATES = f"""
WITH {_CLEANED_CTE}
SELECT update_id, place AS contract_index, contract IS NOT NULL AND place IS NULL AS unseen_contract,
       {_scale_sql("amount", "cleaned")} AS total_scaled
FROM (SELECT DISTINCT update_id, contract, {parse_decimal("total_charges")} AS amount FROM subscriber_updates)
LEFT JOIN {_category_index_sql("cleaned", "contract")} USING (contract)
"""

MERGED_CUSTOMERS = f"""
WITH {CURRENT_STATES_CTE}
SELECT customer_id, update_id,
       customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL) AS is_new,
       tenure, contract, {finite_or_null("monthly_charges")} AS monthly_charges,
       {parse_decimal("total_charges")} AS total_charges, churn
FROM current_states
"""

_CATEGORICAL_EXPRS = {
    name: f"{name}::VARCHAR"
    for name in ("senior_citizen", *_STRING_COLUMNS)
    if name != "churn"
}

ATTRIBUTE_ASSOCIATION = f"""
WITH {_CLEANED_CTE}, known AS (SELECT * FROM cleaned WHERE churn IN ('Yes', 'No')),
cells AS (
    SELECT column_name AS attribute, count(*) AS size, count(*) FILTER (churn = 'Yes') AS observed,
           size * (SELECT avg((churn = 'Yes')::INT) FROM known) AS expected
    FROM ({unpivot("known", _CATEGORICAL_EXPRS, keep="churn")}) GROUP BY column_name, value)
SELECT attribute, count(*) AS categories, sum(size)::BIGINT AS n,
       sum((observed - expected) ** 2 * (1 / nullif(expected, 0) + 1 / nullif(size - expected, 0))) AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM cells GROUP BY attribute
"""

_NUMERIC_EXPRS = {
    name: finite_or_null(name) for name in ("tenure", "monthly_charges")
} | {"total_charges": parse_decimal("total_charges")}

UPDATE_DRIFT = f"""
WITH sides AS (
    SELECT *, false AS later FROM subscribers
    UNION ALL BY NAME SELECT DISTINCT *, true AS later FROM subscriber_updates),
shares AS (
    SELECT column_name, count(*) FILTER (later) / (SELECT nullif(count(*), 0) FROM sides WHERE later)
                        - count(*) FILTER (NOT later) / (SELECT nullif(count(*), 0) FROM sides WHERE NOT later) AS gap
    FROM ({unpivot("sides", _CATEGORICAL_EXPRS, keep="later")}) GROUP BY column_name, value),
cumulative AS (
    SELECT column_name, sum(later::INT) OVER rising / nullif(sum(later::INT) OVER whole, 0)
                        - sum(1 - later::INT) OVER rising / nullif(sum(1 - later::INT) OVER whole, 0) AS gap
    FROM ({unpivot("sides", _NUMERIC_EXPRS, keep="later")}) WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), rising AS (PARTITION BY column_name ORDER BY value))
SELECT column_name, 'total_variation' AS measure, sum(abs(gap)) / 2 AS distance FROM shares GROUP BY column_name
UNION ALL
SELECT column_name, 'kolmogorov_smirnov', max(abs(gap)) FROM cumulative GROUP BY column_name
"""
