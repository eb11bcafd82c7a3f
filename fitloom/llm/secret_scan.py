"""Detect credentials by regex and entropy. Uses only built-in Spark functions and requires no shuffle."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from fitloom.functions.literals import array_literal
from fitloom.llm.corpus import prepare_documents

PREFIX_SUM_BLOCK_SIZE = 256
WINDOW_BATCH_SIZE = 2**16
# Fixed-point scale for entropy sums. Integer arithmetic avoids accumulating rounding error as the window slides.
FIXED_POINT = 2**40
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """A regex for a known secret format.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` characters if any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Random 24-character windows average 3.5 bits of entropy per character in hexadecimal and 4.2 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy false positives: numbers, words and identifiers, UUIDs, placeholders,
# sequential characters, integrity digests, and base64-encoded PNG, JPEG and GIF images.
ALLOW_LIST = (
    r"^[0-9_/-]+$",
    r"^[A-Z_/-]+$",
    r"^(?:[_/-]*+[A-Z]?[a-z]{2,}+)++[0-9_/-]*$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)0123456789|abcdefghij",
    r"^sha(?:1|256|384|512)-",
    r"^(?:iVBORw0KGgo|/9j/4|R0lGOD)",
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id``, the detected secret ``spans`` and the ``redacted`` text for each row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points and, for character class
    matches, the peak window ``entropy``. Spans are sorted by start, then by rule and class order;
    different kinds may overlap. ``allow_list`` suppresses entropy findings that contain a match for
    one of its patterns, but never suppresses rule matches. Redaction replaces each span with
    ``[KIND]``, merging overlapping spans under the first span's placeholder.

    Null text is treated as empty. Duplicate rows and rows with a null id are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    text = col("text")
    findings = [_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    findings += [
        _entropy_spans(text, charset, allow_list, rank)
        for rank, charset in enumerate(classes, len(rules))
    ]
    spans = transform(sort_array(concat(*findings)), lambda span: span["finding"])
    scanned = prepare_documents(docs).withColumn("spans", spans)
    return scanned.select(
        "doc_id",
        "spans",
        _redact_spans(make_valid_utf8(text), col("spans")).alias("redacted"),
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over ``alphabet``.

    For character counts c in a window of size w, entropy is log w - sum(c log c) / w. Each step
    changes two counts, so the sum is updated from a lookup table of increments. Long strings are
    split into characters in overlapping batches to bound memory use.
    """
    terms = [
        round(FIXED_POINT * count * math.log2(count or 1))
        for count in range(window + 2)
    ]
    increments = array_literal(
        (after - before for before, after in zip(terms, terms[1:])), "bigint"
    )

    def find_min_window_sum(symbols: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            entering = symbols[index]
            leaving = get(symbols, index - window)
            decrement = zeroifnull(get(increments, get(counts, leaving) - 1))
            total = (
                state["total"]
                - decrement
                + increments[
                    counts[entering] - leaving.eqNullSafe(entering).cast("int")
                ]
            )

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - leaving.eqNullSafe(symbol).cast("int")
                )

            min_total = least(state["lowest"], when(index >= window - 1, total))
            return _window_state(transform(counts, update_count), total, min_total)

        initial_state = _window_state(
            array_repeat(lit(0), len(alphabet)), lit(0), lit(None)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["lowest"]

    def scan_batch(start: Column) -> Column:
        characters = split(
            substr(candidate, start, lit(WINDOW_BATCH_SIZE + window - 1)), ""
        )
        return _let(
            transform(characters, lambda char: position(char, lit(alphabet)) - 1),
            find_min_window_sum,
        )

    batch_starts = sequence(lit(1), length(candidate), lit(WINDOW_BATCH_SIZE))
    return math.log2(window) - array_min(transform(batch_starts, scan_batch)) / (
        FIXED_POINT * window
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"),
        total.cast("long").alias("total"),
        min_total.cast("long").alias("lowest"),
    )


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(_find_regex_matches(text, rule.pattern), is_long_enough)
    return transform(
        matches, lambda match: _make_span(match, rule.kind, rank, lit(None))
    )


def _entropy_spans(
    text: Column, charset: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    candidates = _find_regex_matches(
        text, f"[{re.escape(charset.alphabet)}]{{{charset.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )

    def score_match(match: Column) -> Column:
        return _make_span(
            match,
            charset.kind,
            rank,
            peak_entropy(match["value"], charset.alphabet, charset.window),
        )

    return F.filter(
        transform(candidates, score_match),
        lambda span: span["finding"]["entropy"] >= charset.min_bits,
    )


def _make_span(match: Column, kind: str, rank: int, entropy: Column) -> Column:
    """Build a struct of the sort keys (``start``, ``rank``) followed by the finding."""
    start = (match["end"] - length(match["value"])).alias("start")
    fields = (
        lit(kind).alias("kind"),
        start,
        match["end"].alias("end"),
        entropy.cast("double").alias("entropy"),
    )
    return struct(start, lit(rank).alias("rank"), struct(*fields).alias("finding"))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with ``[KIND]``. The text is sliced as UTF-32, which allows random access by offset."""

    def find_gaps(ends: Column) -> Column:
        # With starts and ends sorted separately, a span starts a new merged interval if all earlier spans have ended.
        def get_preceding_gap(span: Column, index: Column) -> Column:
            gap_start = zeroifnull(get(ends, index - 1))
            return struct(
                gap_start.alias("from"),
                span["start"].alias("to"),
                span["kind"].alias("kind"),
            )

        return F.filter(
            transform(spans, get_preceding_gap), lambda gap: gap["from"] <= gap["to"]
        )

    def redact(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            piece = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            return decode(concat(lit(UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

        def append_placeholder(gap: Column) -> Column:
            return concat(
                decode_slice(gap["from"], gap["to"]),
                lit("["),
                upper(gap["kind"]),
                lit("]"),
            )

        pieces = transform(
            _let(sort_array(spans["end"]), find_gaps), append_placeholder
        )
        return concat(
            array_join(pieces, ""), decode_slice(array_max(spans["end"]), length(text))
        )

    return when(size(spans) == 0, text).otherwise(_let(encode(text, "UTF-32"), redact))


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of each match.

    Spark does not return match offsets, so they are computed by summing match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) == 0, array()).otherwise(_let(lengths, _prefix_sums))
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums per block, then offset each block by the total of the preceding blocks.

    Appending to an array copies it, so using blocks keeps the copies small.
    """

    def accumulate(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda sums, n: array_append(sums, element_at(sums, -1) + n),
        )

    def add_offsets(blocks: Column) -> Column:
        offsets = F.slice(
            accumulate(transform(blocks, lambda sums: element_at(sums, -1))),
            1,
            size(blocks),
        )
        return zip_with(
            blocks,
            offsets,
            lambda sums, offset: transform(sums, lambda total: total + offset),
        )

    def scan_block(start: Column) -> Column:
        return F.slice(
            accumulate(F.slice(numbers, start, PREFIX_SUM_BLOCK_SIZE)),
            2,
            PREFIX_SUM_BLOCK_SIZE,
        )

    return flatten(
        _let(
            transform(
                sequence(lit(1), size(numbers), lit(PREFIX_SUM_BLOCK_SIZE)), scan_block
            ),
            add_offsets,
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]
