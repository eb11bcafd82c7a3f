"""Small test corpora and shared helpers. All text is synthetic."""

import hashlib
import random
from collections import Counter

import duckdb

from fitloom.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "serial",
    "row",
    "content",
    "score",
    "hash",
    "spans",
    "start",
    "kept",
    "fingerprint",
    "a.b `c`",
)


def generate_text(seed, word_count, vocab_size=5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def apply_random_edits(text, seed, edit_count) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


PASSAGE = generate_text("passage", 60)
BASIC_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, "É two"),
        (7, "é two"),
    ],
    *[
        (8, PASSAGE),
        (-9, f"{generate_text(1, 30)} {PASSAGE}"),
        (2**62, PASSAGE.upper()),
        (10, PASSAGE.replace(" ", "\n  ")),
    ],
    *[
        (11, "a" * 700),
        (12, "la " * 300),
        (13, "la " * 40 + "li"),
        (14, "😀 ß x\x00 " * 50),
    ],
    *[
        (15, generate_text(2, 70_000)),
        (
            16,
            f"{generate_text(3, 40)} {generate_text(2, 70_000)[380_000:]} {generate_text(3, 40)}",
        ),
    ],
    *(
        (
            100 + seed,
            f"{generate_text(seed + 50, 20)} {apply_random_edits(PASSAGE, seed, seed % 3)} {seed}",
        )
        for seed in range(40)
    ),
]
EDGE_CASE_ROWS = [
    *BASIC_ROWS,
    *[
        (8, PASSAGE),
        (8, PASSAGE),
        (8, generate_text(4, 50)),
        (17, generate_text(5, 50)),
        (17, generate_text(5, 50)),
    ],
    *[
        (None, None),
        (None, PASSAGE),
        (None, generate_text(6, 50)),
        (None, generate_text(6, 50)),
    ],
]
CORPORA = {"plain": BASIC_ROWS, "awkward": EDGE_CASE_ROWS, "empty": []}


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    df = create_local_table(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *(df.doc_id.alias(name) for name in CONFLICTING_COLUMNS))


def sort_in_corpus_order(rows) -> list[tuple]:
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is None, row[0] or 0, sha256(row[1]))
    )


def sha256(text) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def count_values(df, *columns) -> Counter:
    """Count rows by their values in the given columns (all by default), converting spans to tuples."""

    def to_hashable(value):
        return (
            tuple(tuple(span.values()) for span in value)
            if isinstance(value, list)
            else value
        )

    return Counter(
        tuple(to_hashable(row[name]) for name in columns or row)
        for row in collect_rows(df)
    )


def assert_matches_sql(df, data_dir, sql) -> None:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        expected = [dict(zip(column_names, row)) for row in result.fetchall()]
    assert expected
    assert_same_rows(collect_rows(df), expected)
