"""Column expressions for text normalization, tokenization and term weighting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    split,
)

from fitloom.functions.literals import quote_identifier, sql_string_literals

# Remove Unicode punctuation first, then split on any character that is not an ASCII letter or digit.
PUNCTUATION_PATTERN = r"\pP"
SEPARATOR_PATTERN = r"\W"


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale, which maps I to dotless i in Turkish."""
    return lower(collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def clean_text(text: Column) -> Column:
    """Lowercase the text and remove punctuation, preserving symbols, emoji and whitespace."""
    return regexp_replace(lower_case(text), PUNCTUATION_PATTERN, "")


def split_words(text: Column) -> Column:
    """Clean and split the text into ASCII alphanumeric tokens, in order. Adjacent separators yield empty strings."""
    return split(clean_text(coalesce(text, lit(""))), SEPARATOR_PATTERN)


def keep_words(array_col: str, words: Iterable[str]) -> Column:
    """Filter an array column to the elements in ``words``, preserving order and duplicates."""
    return expr(
        f"filter({quote_identifier(array_col)}, word -> {_build_in_predicate(words)})"
    )


def remove_words(array_col: str, words: Iterable[str]) -> Column:
    """Filter an array column to the elements not in ``words``, preserving order and duplicates."""
    return expr(
        f"filter({quote_identifier(array_col)}, word -> NOT {_build_in_predicate(words)})"
    )


def _build_in_predicate(words: Iterable[str]) -> str:
    """Build an IN predicate, which Spark optimizes to a hash set lookup; ``array_contains`` is a linear scan."""
    literals = sql_string_literals(words)
    return f"word IN ({literals})" if literals else "false"


def hash_bucket(term: Column, num_buckets: int) -> Column:
    """Return the term's zero-based hash bucket."""
    return pmod(F.hash(term), lit(num_buckets))


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Return the smoothed IDF, ``ln((num_docs + 1) / (doc_freq + 1))``."""
    return log((num_docs + 1) / (doc_freq + 1))
