"""Scalar cleaning rules on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.functions import dates, numbers, text
from bazaar.operators.canonical import canonicalize
from bazaar.plans.cleaning import age_group, order_amounts


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def apply(spark, values, fn, dtype="string"):
    df = one_column(spark, values, dtype).select("i", fn(F.col("v")).alias("out"))
    return [r.out for r in df.orderBy("i").collect()]


def test_normalize_whitespace(spark):
    values = ["  a\t b\n", "a b", "   ", None, "NA", "x​y", "　Z  z\u001f", " NA"]
    assert apply(spark, values, text.normalize_whitespace) == ["a b", "a b", "", None, None, "x​y", "Z z", "NA"]


def test_normalize_is_idempotent(spark):
    values = ["  a   b ", "\t\tq", "ok", " multiple   inner   runs "]
    once = apply(spark, values, text.normalize_whitespace)
    twice = apply(spark, once, text.normalize_whitespace)
    assert once == twice
    assert all(not v.startswith(" ") and not v.endswith(" ") and "  " not in v for v in once)


def test_match_key_uses_simple_lower_case(spark):
    assert apply(spark, [" NEW  Delhi", "İstanbul", "ΟΔΟΣ", "COD"], text.match_key) == ["new delhi", "istanbul", "οδοσ", "cod"]


def test_extract_number(spark):
    values = ["Rs. 1,299.50", "INR 1,299", "15%", "4.5/5", "4.5 stars", "10-20", "-2", ".5", "1.2e3", "(500)", "two", None, "nan"]
    expected = [1299.5, 1299.0, 15.0, 4.5, 4.5, 10.0, -2.0, 5.0, 1.2, 500.0, None, None, None]
    assert apply(spark, values, numbers.extract_number) == expected


def test_coerce_number_is_strict(spark):
    values = ["15", " 15 ", "15%", "1,299.50", ".5", "+3", "-2.5e2", "inf", "nan", "", "1e", "5.", " 7 "]
    expected = [15.0, 15.0, None, None, 0.5, 3.0, -250.0, None, None, None, None, None, 7.0]
    assert apply(spark, values, numbers.coerce_number) == expected


def test_within_keeps_bounds_and_nulls_outside(spark):
    assert apply(spark, [18.0, 70.0, 17.6, 70.4, None], lambda c: numbers.within(c, 18, 70), "double") == [18.0, 70.0, None, None, None]


def test_round_even_on_doubles(spark):
    assert apply(spark, [2.5, 3.5, 30.5], lambda c: numbers.round_even(c, 0), "double") == [2.0, 4.0, 30.0]
    assert apply(spark, [0.125, 1.015, 0.545], lambda c: numbers.round_even(c, 2), "double") == [0.12, 1.01, 0.55]


def test_parse_mixed_dates(spark):
    values = [
        "04/03/2024",
        "2024-03-04",
        "Mar 4, 2024",
        "March 4, 2024",
        "4 Mar 2024",
        "4 March 2024",
        "4-Mar-2024",
        "04.03.2024",
        "2024/3/4",
        "03/25/2024",
        "03-25-2024",
        "31/02/2024",
        "2023-13-01",
        "12-01-23",
        "4-March-2024",
        "MAR 4, 2024",
        "03.25.2024",
        " 2024-03-04\t",
        "2024-03-04 10:11:12",
        "2024-3-4 7:05:09",
        "2024-03-04 24:00:00",
        "not available",
        "NA",
        None,
    ]
    d = dt.datetime(2024, 3, 4)
    expected = [d] * 9 + [dt.datetime(2024, 3, 25)] * 2 + [None] * 6 + [d, dt.datetime(2024, 3, 4, 10, 11, 12), dt.datetime(2024, 3, 4, 7, 5, 9)] + [None] * 4
    assert apply(spark, values, dates.parse_mixed_date) == expected


def test_month_key(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 4, 9, 13, 0),), (None,)], "t timestamp_ntz")
    assert [r.m for r in df.select(dates.month_key("t").alias("m")).collect()] == ["2023-04", None]


def test_age_bands(spark):
    assert apply(spark, [18, 24, 25, 34, 35, 54, 55, 70, 71, 17, None], lambda c: age_group("v"), "bigint") == [
        "18-24", "18-24", "25-34", "25-34", "35-44", "45-54", "55-70", "55-70", None, None, None
    ]


def test_order_amounts_worked_example(spark):
    df = spark.createDataFrame([(3, 499.99, 15.0), (None, 100.0, 5.0)], "quantity bigint, unit_price double, discount_pct double")
    rows = order_amounts(df).collect()
    assert (rows[0].gross_amount, rows[0].discount_amount, rows[0].net_amount) == (1499.97, 225.0, 1274.97)
    assert rows[1].gross_amount is None and rows[1].net_amount is None


@pytest.fixture
def aliases(spark):
    # A made-up vocabulary for the test, with one copied row.
    rows = [
        ("city", "delhi", "Delhi"),
        ("city", "new delhi", "Delhi"),
        ("city", "new delhi", "Delhi"),
        ("payment_method", "cod", "Cash on Delivery"),
        ("payment_method", "cash on delivery", "Cash on Delivery"),
        ("returned", "yes", "1"),
        ("returned", "returned", "1"),
        ("returned", "kept", "0"),
    ]
    return spark.createDataFrame(rows, "vocabulary string, alias string, canonical string")


def test_canonicalize_unknown_values_become_null(spark, aliases):
    df = spark.createDataFrame(
        [(1, " NEW  Delhi", "COD", "Returned"), (2, "Bombay", "card", "1.0"), (3, None, "   ", "kept"), (4, "NA", "cash on delivery", None)],
        "_seq int, city string, payment_method string, returned string",
    )
    out = canonicalize(df, aliases, ["city", "payment_method", "returned"]).orderBy("_seq").collect()
    assert [(r.city, r.payment_method, r.returned) for r in out] == [
        ("Delhi", "Cash on Delivery", "1"),
        (None, None, None),
        (None, None, "0"),
        (None, "Cash on Delivery", None),
    ]
