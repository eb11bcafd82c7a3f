"""Tests for PII and secret scanning. All addresses, numbers and credentials here are synthetic."""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fitloom.llm import queries
from fitloom.llm.personal_data import (
    RECOGNIZERS,
    PiiScanner,
    find_personal_data,
    redact,
)
from fitloom.llm.secret_scan import CHARACTER_CLASSES, find_secrets, peak_entropy
from tests.llm.samples import make_documents_df, sha256, count_values
from tests.support import collect_rows

FRAGMENTS = [
    *"a b.c _ @ . .. - + +1 ( ) 0 7 25 256 0000255 1.2.3 4111 1111 555-0100 é 😀 ſecret ٣".split(),
    *"""token Secret PASSWD api_key apikey = : " ' AKIA ABCDEFGH 0123abcd4567 deadbeef x@y.org""".split(),
    *[" ", " ", " ", "\n", "4111 1111 1111 1111"],
]
RANDOM_KEY = "Zk3vQ8xLp2Rt9WmB5yNc7HdJ4sGf6UaE"


def generate_fuzz_rows(seed):
    rng = random.Random(seed)
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=40_000 if doc_id == 0 else 60)))
        for doc_id in range(600)
    ]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
SCANS = [(queries.personal_data_scan, PII_RULES), (queries.secret_scan, SECRET_RULES)]


def expected_summary(doc_id, text, rules):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}"
        for start, kind, end in sorted(spans, key=lambda span: span[0])
    )
    return (
        doc_id,
        *(sum(span[1] == kind for span in spans) for kind in rules),
        sha256(serialised_spans),
        serialised_spans,
    )


def assert_base_spans(result_df, rows, rules):
    actual = Counter(
        (
            *summary,
            ",".join(
                span for span in spans.split(",") if span.partition(":")[0] in rules
            ),
        )
        for *summary, spans in count_values(result_df).elements()
    )
    assert actual == Counter(expected_summary(*row, rules) for row in rows)


def write_documents(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(("query", "kinds"), SCANS)
def test_scan_handles_edge_case_rows(spark, tmp_path, corpus_rows, query, kinds):
    assert_base_spans(
        query(spark, write_documents(spark, tmp_path, corpus_rows)), corpus_rows, kinds
    )


@pytest.mark.parametrize(("query", "kinds"), SCANS)
def test_scan_handles_adjacent_and_invalid_matches(spark, tmp_path, query, kinds):
    rows = [
        *generate_fuzz_rows(1),
        (-1, f"😀 {'0f' * 12} AKIA{'Q' * 16} token=token:abcdefg a@b.c_d@e.f" * 700),
    ]
    assert all(expected_summary(*rows[0], kinds)[1:])
    assert_base_spans(query(spark, write_documents(spark, tmp_path, rows)), rows, kinds)


@pytest.mark.parametrize(("query", "kinds"), SCANS)
def test_scan_handles_realistic_documents(
    spark, medium_dir, realistic_rows, query, kinds
):
    result_df = query(spark, medium_dir)
    assert_base_spans(result_df, realistic_rows, kinds)
    assert result_df.filter(
        (col("base_sha256") == sha256("")) & (col("spans") != "")
    ).isEmpty()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        ),
        ("IBAN DE89370400440532013000", [("iban", "DE89370400440532013000", 1.0)]),
        ("pay GB82 WEST 1234 5698 7654 33", []),
        ("4111111111111111", [("card", "4111111111111111", 0.8)]),
        ("my Visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("4111111111111111 is the tracking code", [("card", "4111111111111111", 0.45)]),
        ("my Visa 4111111111111112", []),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.4)]),
        ("host 2001:db8::7 at 10:30:15", [("ipv6", "2001:db8::7", 0.95)]),
        ("SSN 123-45-6789, not 666-45-6789", [("ssn", "123-45-6789", 0.75)]),
        ("order 123-45-6789", []),
        ("call (202) 555-0100", [("local_phone", "(202) 555-0100", 0.55)]),
        ("rows (202) 555-0100", []),
        ("call +1 (202) 555-0100", [("phone", "+1 (202) 555-0100", 1.0)]),
    ],
)
def test_findings_are_validated_by_checksum_and_scored_by_context(text, expected):
    findings = PiiScanner(RECOGNIZERS, 0.4).scan(text)
    assert [
        (kind, text[start:end], score) for kind, start, end, score in findings
    ] == expected


def test_long_repetitive_input_scans_in_linear_time():
    text = " ".join(
        fragment * 200_000
        for fragment in ("a", "1", "1.", "1 ", "a.", ":", "+1", "@", "A1")
    )
    start_time = time.process_time()
    PiiScanner(RECOGNIZERS, 0.4).scan(text)
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("find", [find_personal_data, find_secrets])
def test_scan_handles_invalid_utf8(spark, find):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), ' x@y.org token=abcdefg') AS text"
    )
    assert len(find(docs_df).first().spans) == 1


def test_redaction_covers_overlapping_spans(spark):
    findings_df = find_personal_data(
        make_documents_df(spark, [(1, "é x@10.0.0.1, or +49 30 1234567.")])
    )
    assert findings_df.first().redacted == "é [EMAIL], or [PHONE]."


def test_secret_redaction_preserves_surrounding_text(spark, corpus_rows):
    nested_secrets = (
        f"\ufeff😀 token={'ab' * 12}.{RANDOM_KEY}.end\ufeff é {'c' * 24}AKIA{'Q' * 16}"
    )
    rows = (
        [*corpus_rows, *generate_fuzz_rows(3)[:50], (-1, nested_secrets)]
        if corpus_rows
        else []
    )
    text_by_id = {doc_id: text for doc_id, (_, text) in enumerate(rows)}
    findings = count_values(
        find_secrets(make_documents_df(spark, list(text_by_id.items())))
    )
    assert len(findings) == len(rows)
    for doc_id, spans, redacted in findings:
        assert redacted == redact(text_by_id[doc_id] or "", spans)
        if text_by_id[doc_id] == nested_secrets:
            assert redacted == "\ufeff😀 [ASSIGN]\ufeff é [HEX][ACCESS]"


@pytest.mark.parametrize("kind", CHARACTER_CLASSES)
def test_sliding_window_entropy_matches_brute_force(spark, kind):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(kind.alphabet[-1 - n :], k=kind.window + n * n % 300))
        for n in range(70)
    ]
    peak_col = peak_entropy(col("text"), kind.alphabet, kind.window).alias("peak")
    for row in collect_rows(
        make_documents_df(spark, list(enumerate(texts))).select("text", peak_col)
    ):
        windows = (
            row["text"][start : start + kind.window]
            for start in range(len(row["text"]) - kind.window + 1)
        )
        assert row["peak"] == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_entropy_detects_unknown_key_formats_and_allow_list_suppresses_false_positives(
    spark,
):
    cases = {
        f"😀 use {RANDOM_KEY}.": [("entropy_base64", 6, 38)],
        "A" * 500 + RANDOM_KEY + "A" * 500: [("entropy_base64", 0, 1032)],
        "A" * 65_520 + RANDOM_KEY + "A" * 70_000: [("entropy_base64", 0, 135_552)],
        "9F3A7C1E5B2D8046F1A9C3E7": [("entropy_hex", 0, 24)],
        "ab" * 20: [("hex", 0, 40)],
        "0123456789abcdef01234567": [("hex", 0, 24)],
        f"{RANDOM_KEY}EXAMPLE sha256-{RANDOM_KEY}": [],
        "QuickBrownFoxJumpsOverLazyDog 3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a": [],
    }
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    spans_by_id = {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans, _ in count_values(find_secrets(docs_df))
    }
    assert spans_by_id == dict(enumerate(cases.values()))
    assert all(
        spans for _, spans, _ in count_values(find_secrets(docs_df, allow_list=()))
    )
