"""Column expressions for parsing CSV lines with any number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches a field and its leading comma. The optional quoted part may contain commas and doubled quotes.
_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = r'\A"([^"]*+(?:""[^"]*+)*+)"?'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """Remove a leading byte-order mark."""
    return regexp_replace(line, "\\A\ufeff", "")


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed fields, with empty strings for empty fields.

    Fields may be double-quoted, with embedded quotes doubled. An unclosed quote extends to the end
    of the line, and backslashes are literal. Unlike ``from_csv``, this preserves the field count,
    so callers can detect missing or extra fields.
    """

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote_field)).otherwise(
        split(line, ",")
    )
