"""Detect and redact PII: regexes find candidate spans, validators check them, and context words adjust their scores."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from fitloom.llm.corpus import prepare_documents
from fitloom.llm.tasks import map_rows

CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.35
# Context words that suggest a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order sample serial sku test tracking version".split()
)
PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

Finding = tuple[str, int, int, float]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def is_iban(value: str) -> bool:
    """Validate an IBAN's length and ISO 7064 mod 97 checksum.

    After moving the first four characters to the end and mapping letters to 10-35, the remainder must be 1.
    """
    iban = value.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) >= 3


def is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def is_social_security_number(value: str) -> bool:
    area, group, number = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and number > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Matches of ``pattern`` are leftmost and non-overlapping. Matches rejected by the ``confirm``
    validator are dropped and not retried. The rest get the base ``score``, which is boosted if any
    of the space-separated context words in ``cues`` appears nearby. ``sign`` is a cheap prefilter
    regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[str], bool] = bool
    sign: str = "[0-9]"


# In the first three patterns, lookbehinds and possessive quantifiers only serve to avoid quadratic time on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact correo courriel email mail mailto",
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "address client host ip login server",
        is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "amex card carte credit debit mastercard tarjeta visa",
        is_card,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, PHONE_CONTEXT_WORDS, is_phone
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.9,
        "account bank compte cuenta iban konto transfer",
        is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        "address client host ip ipv6 login server",
        is_ipv6,
        sign=":[0-9A-Fa-f]{0,4}:",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "security social ssn",
        is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w|[ .-][0-9])",
        0.2,
        PHONE_CONTEXT_WORDS,
        is_phone,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
) -> DataFrame:
    """Return each row's ``doc_id``, its PII ``spans`` scoring at least ``min_score``, and its ``redacted`` text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score`` from
    0 to 1. Spans are sorted by start, then by recognizer order; different kinds may overlap. With
    the default ``min_score``, validated emails, IPv4 addresses, cards, international phone numbers
    and IBANs are reported in any context, while local phone numbers require a context word.

    Null text is treated as empty. Duplicate rows and rows with a null id are all returned. Other
    columns are ignored, and empty input gives an empty result. Runtime is linear in text length.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = PiiScanner(recognizers, min_score)
        for doc_id, text in rows:
            findings = scanner.scan(text)
            yield doc_id, findings, redact(text, findings)

    spans_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return map_rows(
        prepare_documents(docs),
        scan_partition,
        f"doc_id long, spans {spans_type}, redacted string",
    )


class PiiScanner:
    """Scans text for PII, with recognizer patterns compiled once per task."""

    def __init__(self, recognizers: Sequence[Recognizer], min_score: float):
        self._recognizers = [
            (recognizer, regex.compile(recognizer.pattern))
            for recognizer in recognizers
        ]
        self._signs = [
            regex.compile(prefilter)
            for prefilter in {recognizer.sign for recognizer in recognizers}
        ]
        self._min_score = min_score

    def scan(self, text: str) -> list[Finding]:
        matched_prefilters = {
            prefilter.pattern for prefilter in self._signs if prefilter.search(text)
        }
        findings = [
            (
                recognizer.kind,
                *match.span(),
                _score_match(recognizer, text, *match.span()),
            )
            for recognizer, pattern in self._recognizers
            if recognizer.sign in matched_prefilters
            for match in pattern.finditer(text)
            if recognizer.confirm(match[0])
        ]
        return sorted(
            (finding for finding in findings if finding[3] >= self._min_score),
            key=lambda finding: finding[1],
        )


def redact(text: str, findings: Sequence[Finding]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for kind, start, end, _ in findings:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    context_words = set(re.findall(r"\w+", context.lower()))
    context_signal = context_words.isdisjoint(
        NEGATIVE_CONTEXT_WORDS
    ) - context_words.isdisjoint(recognizer.cues.split())
    return round(
        min(1.0, max(0.0, recognizer.score + CONTEXT_WEIGHT * context_signal)), 6
    )
