"""Operator edge cases: skewed keys, oversized lookup tables, very large counts and malformed text."""

import csv
import io
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, sin, spark_partition_id, when

from fitloom.execution import MAX_TRAINING_TASKS, PartitionRowLimits, collect_bounded
from fitloom.functions.delimited import split_fields
from fitloom.functions.numbers import fraction_sort_key, parse_decimal
from fitloom.functions.text import keep_words
from fitloom.operators.crosstabs import crosstabs
from fitloom.operators.encoding import CategoryEncoder
from fitloom.operators.formula import Formula
from fitloom.operators.moments import column_moments
from fitloom.operators.ordered import running_totals
from fitloom.operators.skew import KeyProfile, lookup_join
from fitloom.operators.terms import with_terms
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE disabled, so small shuffles keep many partitions as large ones do."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def max_partition_share(rows) -> float:
    return max(Counter(row.task for row in rows).values()) / len(rows)


def test_running_totals_distribute_one_group_across_partitions(uncoalesced):
    df = uncoalesced.range(6_000).withColumn(
        "group", when(col("id") % 100 == 0, "rare")
    )
    totals_df = running_totals(df, ["group"], [desc("id")], {"amount": col("id")})
    rows = totals_df.withColumn("task", spark_partition_id()).collect()
    for group in ("rare", None):
        sorted_rows = sorted((row for row in rows if row.group == group), reverse=True)
        assert [row.running_amount for row in sorted_rows] == list(
            accumulate(row.id for row in sorted_rows)
        )
        assert {row.total_amount for row in sorted_rows} == {
            sorted_rows[-1].running_amount
        }
    assert max_partition_share(rows) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_hot_key_above_broadcast_threshold(uncoalesced, how):
    join_key = when(col("id") % 3 == 0, "7").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    df = uncoalesced.range(9_000).withColumn("key", join_key)
    lookup_df = uncoalesced.range(4_000).select(
        col("id").cast("string").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookup_join(df, lookup_df, "key", how, max_broadcast_bytes=1_000)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )
    assert (
        max_partition_share(
            joined_df.withColumn("task", spark_partition_id()).collect()
        )
        < 0.1
    )


def test_hot_keys_include_null(spark):
    df = spark.range(3_000).select(
        when(col("id") < 2_000, least("id", lit(1_000))).alias("key")
    )
    profile = KeyProfile.of(df, "key")
    assert profile.values == 1_002
    assert {row.key for row in df.filter(profile.is_hot).collect()} == {1_000, None}
    assert df.filter(~profile.is_hot).count() == 1_000


def test_keep_words_treats_words_as_literals(spark):
    words = ["it's", "back\\", "\\n", "${spark.app.name}", "') OR true OR ('"]
    texts_df = spark.createDataFrame(
        [([*words, "fitloom", "\n"],)], "texts array<string>"
    )
    assert texts_df.select(keep_words("texts", words)).first()[0] == words


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_training_task_count_scales_with_rows_up_to_limit():
    task_counts = [
        PartitionRowLimits(least=10, most=100).tasks_for(row_count)
        for row_count in (0, 35, 800, 801, 10**12)
    ]
    assert task_counts == [1, 3, 8, 16, MAX_TRAINING_TASKS]


@pytest.mark.parametrize("with_null", [False, True])
def test_inline_and_join_based_category_encodings_match(spark, monkeypatch, with_null):
    train_df = spark.createDataFrame(
        [(value, "x") for value in ("b", "b", "", None, "a", "=")],
        "one string, two string",
    )
    test_df = train_df.union(spark.createDataFrame([("new", None)], train_df.schema))

    def fit_and_encode():
        encoder = CategoryEncoder.fit(train_df, train_df.columns, with_null)
        encoded_df = encoder.transform(test_df).select(
            "one", *map(encoder.index, train_df.columns), encoder.one_hot("one")
        )
        return encoder.table is None, collect_rows(
            encoded_df.toDF("value", "index", "other_index", "one_hot")
        )

    was_inlined, inline_rows = fit_and_encode()
    monkeypatch.setattr("fitloom.operators.encoding.MAX_LISTED_CATEGORIES", 1)
    is_inlined, joined_rows = fit_and_encode()
    assert was_inlined and not is_inlined
    assert_same_rows(joined_rows, inline_rows)


def test_encoding_and_crosstabs_support_high_cardinality(spark):
    df = spark.range(100_500).selectExpr("CAST(id AS string) AS many", "id % 2 AS two")
    encoder = CategoryEncoder.fit(df, ["many"])
    assert (
        encoder.transform(df).select(encoder.index("many")).distinct().count()
        == 100_500
    )
    assert tuple(
        crosstabs(df, "many", ["two"]).agg(F.count("*"), F.sum("n")).first()
    ) == (201_000, 100_500)


def test_tokenisation_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        tokens_df = with_terms(
            spark.createDataFrame(["BIG WIN é"], "string"), "value", []
        ).select("tokens")
        assert tokens_df.first().tokens == ["big", "win"] and tokens_df.dtypes == [
            ("tokens", "array<string>")
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_merged_partial_moments_match_full_dataset(spark):
    df = spark.range(500).select(
        "id", when(col("id") % 7 > 0, 1e9 + sin("id")).alias("x")
    )
    partials = [
        column_moments(df.filter(condition), ["x"])[1][0]
        for condition in ("id < 90", "id >= 90", "false")
    ]
    (expected,), merged = (
        column_moments(df, ["x"])[1],
        partials[0] + partials[1] + partials[2],
    )
    assert (merged.count, merged.mean, merged.deviation) == pytest.approx(
        (expected.count, expected.mean, expected.deviation)
    )


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large = 10**18
    pairs = [
        (large - 1, large, large - 2, large - 1),
        (1, 3, large // 3 + 1, large + 2),
    ]
    pairs += [(0, 5, 1, large), (7, 7, 1, 1)]
    left = fraction_sort_key(col("a"), col("b"))
    right = fraction_sort_key(col("c"), col("d"))
    actual = (
        spark.createDataFrame(pairs, "a long, b long, c long, d long")
        .select(left > right, left == right)
        .collect()
    )
    assert actual == [
        (Fraction(a, b) > Fraction(c, d), Fraction(a, b) == Fraction(c, d))
        for a, b, c, d in pairs
    ]


def random_texts(alphabet, max_length, count):
    rng = random.Random(11)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))
        for _ in range(count)
    ]


def test_only_decimal_numbers_are_parsed(spark):
    texts = random_texts("0179+-.eE dfx\t", 6, 5_000)
    parsed = (
        spark.createDataFrame(texts, "string")
        .select(parse_decimal(col("value")))
        .collect()
    )
    assert [number for (number,) in parsed] == list(map(brute_force.number, texts))


def test_split_fields_round_trips_csv_records(spark):
    texts = random_texts('a,""\\ é😀', 5, 3_000)
    lines = []
    records = [texts[start : start + 1 + start % 5] for start in range(len(texts))] + [
        ["x" * 100_000 + '"' * 50_000]
    ]
    for record in records:
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(record)
        lines.append(buffer.getvalue())
    parsed = (
        spark.createDataFrame(lines, "string")
        .select(split_fields(col("value")))
        .collect()
    )
    assert [fields for (fields,) in parsed] == records


def test_formula_adds_and_removes_columns():
    columns = ["y", "a", "model year", "c"]
    assert Formula.resolve("y ~ c + model year + c", columns) == Formula(
        "y", ("c", "model year")
    )
    assert Formula.resolve("y~.-a", columns) == Formula("y", ("model year", "c"))


@pytest.mark.parametrize(
    "text", ["y", "y ~", "y ~ a +", "z ~ a", "y ~ a:c", "y ~ a - a"]
)
def test_invalid_formula_raises(text):
    with pytest.raises(ValueError, match="formula"):
        Formula.resolve(text, ["y", "a", "c"])
