"""Small test tables containing edge-case values.

All customers, posts and deliberately malformed lines here are synthetic.
"""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

from fitloom.sources.schemas import CAR_FEATURES, CSV_LAYOUTS, CUSTOMER_SCHEMA

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
NUMERIC_STRINGS = [
    "12",
    " 7.5 ",
    "-3",
    "+4.",
    ".5",
    "1e2",
    "6.35E+02",
    "0",
    "-0.0",
    "007",
]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "?",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "1e999",
    "5d",
    "0x10",
    "\t5",
    "5\n",
    "٣",
    ".",
]
CATEGORIES = [
    "Yes",
    "No",
    "No",
    "No internet service",
    "no internet service",
    "Yes ",
    "",
    "null",
    None,
    "Ａ",
    "😀",
]
CONTRACTS = [
    "Monthly",
    "Monthly",
    "12 months",
    "24 months",
    "MONTHLY",
    "",
    "null",
    None,
]
WORDS = [
    "zib",
    "Zib!",
    "#zib",
    "wom",
    "don't",
    "the",
    "well-worn",
    "a_b",
    "$5",
    "naïve",
    "ΣΑΣ2",
    "😀",
    "x\ty",
    "«qu»",
]

_random = random.Random(7)
_pick = _random.choice


def _random_timestamp(hours: int) -> datetime:
    return START + timedelta(hours=_random.randrange(hours))


def _random_customer() -> dict:
    return {name: _pick(CATEGORIES) for name in CUSTOMER_SCHEMA} | {
        "customer_id": _pick(
            [None, "", "hot", "hot", "hot", "Hot", f"c{_random.randrange(40)}"]
        ),
        "senior_citizen": _pick([0, 1, -7, None]),
        "tenure": _pick([0, 5, 31, 72, -1, None]),
        "contract": _pick(CONTRACTS),
        "monthly_charges": _pick(
            [19.5, 70.25, 99.0, 0.0, -4.0, 55.5, nan, inf, -inf, None]
        ),
        "total_charges": _pick(3 * NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS),
        "churn": _pick(["Yes", "Yes", "Yes", "No", "No", "yes", "null", None]),
    }


def _random_car() -> dict:
    return {
        "mpg": _pick([12.0, 18.5, 25.0, 31.5, 44.0, 39.0, nan, -inf, None]),
        "cylinders": _pick([3, 4, 6, 8, 8, 4, None]),
        "displacement": _random.uniform(60, 450),
        "horsepower": _pick(NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS),
        "weight": _random.randrange(1500, 5000),
        "acceleration": 0.1,
        "model_year": _random.randrange(70, 83),
        "origin": _pick([1, 2, -(2**31), None]),
        "car_name": _pick(['zed, "the" van', "?", "412", "", "é", None]),
    }


def _random_text() -> str | None:
    words = " ".join(_random.choices(WORDS, k=_random.randrange(1, 9)))
    return _pick(
        [
            words,
            words,
            words,
            words,
            f"{words} only{_random.randrange(999)}",
            None,
            "",
            "?!…",
            "the The",
        ]
    )


def _with_duplicates(rows: list[dict]) -> list[dict]:
    duplicated_rows = (
        rows + _random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return _random.sample(duplicated_rows, len(duplicated_rows))


def _make_log_entries(
    run_name: str, model_name: str, count: int, **overrides
) -> list[dict]:
    return [
        {
            "run_name": run_name,
            "model_name": model_name,
            "scored_at": _random_timestamp(72) - timedelta(microseconds=_pick([0, 1])),
            "received_at": _random_timestamp(200),
            "score": _pick(
                [
                    0.5,
                    0.5,
                    0.0,
                    -0.0,
                    -3e300,
                    1e300,
                    _random.random(),
                    _random.random(),
                    nan,
                    inf,
                    None,
                ]
            ),
            "prediction": _pick([0, 0, 1, 1, 2, None]),
            "label": _pick([0, 0, 0, 1, 1, -1, None]),
        }
        | overrides
        for _ in range(count)
    ]


def _with_sequential_ids(key: str, rows: list[dict], first: int = 1) -> list[dict]:
    return [row | {key: row_id} for row_id, row in enumerate(rows, start=first)]


def _file(dataset: str, file_name: str, lines: list[str], first: int = 1) -> list[dict]:
    return _with_sequential_ids(
        "line_no",
        [
            {"dataset": dataset, "file_name": file_name, "raw_line": line}
            for line in lines
        ],
        first,
    )


_SUBSCRIBER_LINE_PREFIX = "K-1,Male,0,No,No,7,Yes,No,Fibre,No,No,No,No,No,No,Monthly,No"
_HEADERS = {dataset: layout.header for dataset, layout in CSV_LAYOUTS.items()}
_LINES = [
    *_file(
        "tweets",
        "posts 100%+é.csv",
        [
            "﻿" + _HEADERS["tweets"] + "\r",
            '9007199254740993,1,"a, ""quoted"" word"\r',
            '2,0,"never closed, so on',
            "3,1,back\\slash\\",
            "3,1,back\\slash\\",
            '4,,""',
            "5,0,inner\rreturn\r",
            "#6,0,hash",
            " 7,1.0, spaces ",
            "9223372036854775808,2147483648,overflow",
            "8,1",
            "9,0,one,too many",
            ",,",
            "",
            "  \r",
            _HEADERS["tweets"],
        ],
    ),
    *_file("tweets", "_only/header.csv", [_HEADERS["tweets"].upper()]),
    *_file("tweets", "headless.csv", ["1,0,x", "2"], first=2),
    *_file("tweets", "blank first.csv", ["", "1,0,x"]),
    *_file(
        "cars",
        "cars.csv",
        [
            _HEADERS["cars"] + "\r",
            "18,8,307.5,130,3504,12,70,1,zed\r",
            ' 1e1 ,+4,NaN,?,3000000000,"15.5",071,,"a, b"\r',
            "Infinity,4,1e999,95 hp,-2,.5,82,2,\r",
            "21.7,4\r",
        ],
    ),
    *_file(
        "subscribers",
        "billing.csv",
        [
            _HEADERS["subscribers"],
            _SUBSCRIBER_LINE_PREFIX + ',"Voucher, in store",70.5, ,Yes',
            _SUBSCRIBER_LINE_PREFIX + ',Card,x,12,"No, cut',
        ],
    ),
    *_file(
        "other",
        "other.csv",
        ['a,,"c,d"', "1,2,3", "-2147483649,99999999999999999999,,4"],
    ),
]

PROTOTYPES = [
    {
        "prototype_id": prototype_id,
        "prototype_name": name,
        **dict(zip(CAR_FEATURES, feature_values)),
    }
    for prototype_id, name, feature_values in [
        (9, "twin of small", (38.0, 4.0, 90.0, 5.0, 1900.0, 18.0, 80.0)),
        (2, "small", (38.0, 4.0, 90.0, 5.0, 1900.0, 18.0, 80.0)),
        (5, "large", (14.0, 8.0, 400.0, 200.0, 4500.0, 11.0, 72.0)),
        (7, "far from all", (900.0, 90.0, 9000.0, 9000.0, 90000.0, 1.0, 7.0)),
    ]
]

_UPDATES = [
    _random_customer()
    | {"changed_at": _random_timestamp(4), "received_at": _random_timestamp(400)}
    for _ in range(60)
]
_NEW_CUSTOMER_UPDATES = [
    row | {"customer_id": f"new{index % 7}", "contract": "Weekly"}
    for index, row in enumerate(_UPDATES[:20])
]
_POSTS = [
    {
        "author_id": _pick([None, 1, 1, 1, 2, 3, 4]),
        "posted_at": _random_timestamp(30),
        "received_at": _random_timestamp(99),
    }
    | {"tweet": _random_text()}
    for _ in range(70)
]
_NULL_TEXT_POST = {
    "author_id": 5,
    "posted_at": START.replace(year=1969, minute=30),
    "received_at": START,
    "tweet": None,
}
_PREDICTION_LOG = [
    *_make_log_entries("mixed", "tfidf", 90),
    *_make_log_entries("mixed", "counts", 40),
    *_make_log_entries("tied", "tfidf", 20, prediction=0, score=0.25),
    *_make_log_entries("tied", "counts", 30, prediction=1),
    *_make_log_entries("no positives", "tfidf", 10, label=0),
    *_make_log_entries("no positives", "counts", 10),
    *_make_log_entries("no negatives", "forest", 10, label=1),
    *_make_log_entries("one model", "tfidf", 10),
    *_make_log_entries("never judged", "forest", 5, label=None),
]
_VECTORS = [
    [_random.gauss(index % 4 * 3, 1) for _ in range(63)] + [0.1] for index in range(40)
]
_INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    [nan] + [1.0] * 63,
    [None] + [1.0] * 63,
    [inf] + [1.0] * 63,
]

EDGE_CASE_TABLES = {
    "subscribers": _with_sequential_ids(
        "record_id", [_random_customer() for _ in range(200)]
    ),
    "subscriber_updates": _with_duplicates(
        _with_sequential_ids("update_id", _UPDATES + _NEW_CUSTOMER_UPDATES)
    ),
    "cars": _with_sequential_ids("car_id", [_random_car() for _ in range(80)]),
    "car_prototypes": PROTOTYPES,
    "tweets": _with_sequential_ids(
        "tweet_id",
        [
            {"label": _pick([0, 0, 1, 1, -1, None]), "tweet": _random_text()}
            for _ in range(80)
        ]
        + [
            {"label": 1, "tweet": "wom, " * 20_000 + "last"},
            {"label": 0, "tweet": "last"},
        ],
        first=2**53 + 1,
    ),
    "tweet_feed": _with_duplicates(
        _with_sequential_ids("tweet_id", [*_POSTS, _NULL_TEXT_POST])
    ),
    "prediction_log": _with_duplicates(_with_sequential_ids("log_id", _PREDICTION_LOG)),
    "csv_lines": _with_sequential_ids("line_id", _random.sample(_LINES, len(_LINES))),
    "stop_words": [{"word": word} for word in ("the", "don't", "a", "back\\slash")],
    "embeddings": _with_sequential_ids(
        "vec_id",
        [
            {"embedding": vector}
            for vector in _VECTORS + _VECTORS[:5] + _INVALID_VECTORS
        ],
    ),
}
