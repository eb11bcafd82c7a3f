"""DuckDB reference SQL for the intake queries, run against views named after the tables."""

from fitloom.functions.sql import (
    split_fields,
    parse_integer,
    is_decimal_string,
    strip_bom,
    strip_carriage_return,
)
from fitloom.sources.schemas import CSV_LAYOUTS, TABLE_SCHEMAS

_LINES_CTE = (
    f"lines AS (SELECT *, {strip_carriage_return('raw_line')} AS line FROM csv_lines)"
)
_EXPECTED_HEADERS = ", ".join(
    f"('{dataset}', '{layout.header}')" for dataset, layout in CSV_LAYOUTS.items()
)
_LINE_STATS_CTE = f"""{_LINES_CTE},
measured AS (
    SELECT *, len({split_fields("line")}) - len(string_split(header, ',')) AS surplus,
           line_no <> 1 AND trim(line, ' ') <> '' AS is_data
    FROM lines JOIN (VALUES {_EXPECTED_HEADERS}) AS expected (dataset, header) USING (dataset))"""

DATASET_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table}"""
    for table in ("subscribers", "cars", "tweets")
    for position, (name, data_type) in enumerate(TABLE_SCHEMAS[table].items(), start=1)
)

FILE_VALIDATION = f"""
WITH {_LINE_STATS_CTE}
SELECT dataset, file_name, bool_or(line_no = 1 AND {strip_bom("line")} = header) AS header_ok,
       count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND surplus < 0) AS short_lines,
       count(*) FILTER (is_data AND surplus > 0) AS long_lines,
       count(*) FILTER (is_data AND line = header) AS repeated_headers
FROM measured GROUP BY dataset, file_name
"""

INFERRED_COLUMNS = f"""
WITH {_LINES_CTE},
split AS (
    SELECT dataset, file_name, line_no, {split_fields("text")} AS parts
    FROM (SELECT *, if(line_no = 1, {strip_bom("line")}, line) AS text FROM lines)
    WHERE trim(text, ' ') <> ''),
cells AS (SELECT *, unnest(parts) AS field, generate_subscripts(parts, 1)::INT AS position FROM split),
types AS (
    SELECT dataset, file_name, position, count(*) AS filled,
           CASE WHEN count({parse_integer("field", "INT")}) = count(*) THEN 'int'
                WHEN count({parse_integer("field", "BIGINT")}) = count(*) THEN 'bigint'
                WHEN bool_and({is_decimal_string("field")} OR regexp_full_match(field, 'NaN|[+-]?Infinity')) THEN 'double'
           END AS number_type
    FROM cells WHERE line_no <> 1 AND field <> '' GROUP BY ALL)
SELECT dataset, file_name, position, field AS column_name, coalesce(filled, 0) AS filled,
       coalesce(number_type, 'string') AS inferred_type
FROM cells LEFT JOIN types USING (dataset, file_name, position) WHERE line_no = 1
"""
