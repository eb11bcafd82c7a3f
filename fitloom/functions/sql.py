"""DuckDB SQL equivalents of the column functions, used to build each query's reference SQL."""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def is_decimal_string(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def parse_decimal(text: str) -> str:
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {is_decimal_string(text)} AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_integer(text: str, integer_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {integer_type}) END"


def summary_aggregates(expr: str) -> str:
    return (
        f"avg({expr}) AS mean, stddev_samp({expr}) AS stddev, "
        f"min({expr}) AS min_value, max({expr}) AS max_value"
    )


def correlation(left: str, right: str) -> str:
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


def clean_text(text: str) -> str:
    """Build SQL that lowercases text and removes punctuation.

    DuckDB lowercases per character, so the Unicode rules for dotted I and final sigma are applied explicitly.
    """
    special_cases = rf"regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return rf"regexp_replace(lower({special_cases}), '\pP', '', 'g')"


def tokens(text: str) -> str:
    return f"coalesce(regexp_extract_all({clean_text(text)}, '[a-z0-9]+'), [])"


def strip_carriage_return(line: str) -> str:
    return rf"regexp_replace({line}, '\r$', '')"


def strip_bom(line: str) -> str:
    return rf"regexp_replace({line}, '^\x{{FEFF}}', '')"


def split_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: CASE
            WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE field END)"""


def unpivot(table: str, expressions: dict[str, str], keep: str = "") -> str:
    """Build a query that unpivots the named expressions into ``column_name`` and ``value`` columns."""
    select_prefix = f"{keep}, " if keep else ""
    return " UNION ALL ".join(
        f"SELECT {select_prefix}'{name}' AS column_name, {expr} AS value FROM {table}"
        for name, expr in expressions.items()
    )
