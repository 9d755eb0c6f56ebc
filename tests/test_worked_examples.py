"""Reports over a few made-up orders whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar import retail as R
from bazaar.operators.metrics import grouped_metrics
from bazaar.plans import analysis, customers, quality

ORDERS = [
    # order, customer, tier, date, category, net value, returned
    ("A1", "ann", "Gold", "2024-01-31 23:00:00", "Toys", 100.0, 0),
    ("A2", "ann", "Gold", "2024-02-01 01:00:00", "Books", 50.5, 1),
    ("A3", "ann", "Silver", "2024-02-01 09:00:00", "Toys", 49.5, 0),
    ("B1", "bob", "Gold", "2024-01-10 00:00:00", "Books", 20.0, 0),
    ("B2", "bob", "Gold", "2024-04-09 00:00:00", "Books", 30.0, 0),
    ("C1", "cat", "Silver", "2024-02-05 00:00:00", None, 10.0, 1),
]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (o, c, tier, dt.datetime.fromisoformat(d), category, net, returned, d[:7], "Pune", "UPI", "Online", 4.0)
        for o, c, tier, d, category, net, returned in ORDERS
    ]
    schema = (
        "order_id string, customer_id string, customer_tier string, order_date timestamp_ntz, product_category string, net_amount double, "
        "returned bigint, order_month string, city string, payment_method string, channel string, rating double"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def aliases(spark):
    rows = [("gender", "f", "Female"), ("gender", "m", "Male"), ("city", "pune", "Pune"), ("state", "mh", "Maharashtra"), ("customer_tier", "gold", "Gold")]
    return spark.createDataFrame(rows, "vocabulary string, alias string, canonical string")


def raw_lines(spark, *lines: dict):
    """Raw order lines with the given values, all other columns null."""
    schema = "_seq bigint, batch_id bigint, ingested_at timestamp, " + ", ".join(f"{c} string" for c in R.RAW_COLUMNS)
    names = ["_seq", "batch_id", "ingested_at", *R.RAW_COLUMNS]
    return spark.createDataFrame([tuple({"_seq": i, **line}.get(n) for n in names) for i, line in enumerate(lines)], schema)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_month_over_month_skips_months_without_orders(orders):
    assert rows(customers.month_over_month(orders)) == {
        ("2024-01", 120.0, None, None),
        ("2024-02", 110.0, 120.0, -8.33),
        ("2024-04", 30.0, None, None),  # no orders in March
    }


def test_customer_summary(orders):
    day = dt.datetime
    assert rows(customers.summarize_customers(orders)) == {
        ("ann", 3, 200.0, 66.67, day(2024, 1, 31, 23), day(2024, 2, 1, 9), 2, 1, 33.33),
        ("bob", 2, 50.0, 25.0, day(2024, 1, 10), day(2024, 4, 9), 1, 0, 0.0),
        ("cat", 1, 10.0, 10.0, day(2024, 2, 5), day(2024, 2, 5), 0, 1, 100.0),
    }


def test_cohort_retention(orders):
    assert rows(customers.cohort_retention(orders)) == {
        ("2024-01", 0, 2, 2, 100.0),
        ("2024-01", 1, 2, 1, 50.0),
        ("2024-01", 3, 2, 1, 50.0),
        ("2024-02", 0, 1, 1, 100.0),
    }


def test_purchase_intervals_count_calendar_days(orders):
    intervals = customers.purchase_intervals(orders)
    assert rows(intervals) == {
        ("ann", "Gold", "A1", "A2", 1),  # two hours apart, over midnight
        ("ann", "Silver", "A2", "A3", 0),
        ("bob", "Gold", "B1", "B2", 90),
    }
    assert rows(customers.summarize_intervals(intervals)) == {
        ("customer", "ann", 2, 0, 0.25, 0.5, 0.75, 1, 0.5),
        ("customer", "bob", 1, 90, 90.0, 90.0, 90.0, 90, 90.0),
        ("tier", "Gold", 2, 1, 23.25, 45.5, 67.75, 90, 45.5),
        ("tier", "Silver", 1, 0, 0.0, 0.0, 0.0, 0, 0.0),
    }


def test_customer_scores(orders):
    """With three customers, one worse gives 1 + floor(5/3) = 2 and two worse 1 + floor(10/3) = 4."""
    assert rows(customers.rfm_scores(orders)) == {
        ("ann", 68, 3, 200.0, 1, 4, 4),
        ("bob", 0, 2, 50.0, 4, 2, 2),
        ("cat", 64, 1, 10.0, 2, 1, 1),
    }
    assert customers.rfm_scores(orders.limit(0)).count() == 0


def test_winners_break_ties_by_smallest_label(orders):
    assert dict(rows(analysis.winners(grouped_metrics(orders)))) == {
        "top_category_by_revenue": "Toys",
        "top_city_by_revenue": "Pune",
        "best_sales_month": "2024-01",
        "most_used_payment_method": "UPI",
        "highest_average_order_value_tier": "Gold",
        "highest_rated_category": "Books",  # as good as Toys
        "highest_return_rate_channel": "Online",
    }


def test_rejected_values_by_reason(spark, aliases):
    lines = raw_lines(
        spark,
        {"gender": "F", "city": "Atlantis", "age": "150 years", "quantity": "two", "order_date": "31/02/2023", "customer_name": "NA"},
        {"gender": " f ", "city": "", "age": "70", "quantity": "3 pcs", "order_date": "2023-02-28", "customer_name": "-"},
    )
    found = rows(quality.rejection_reasons(lines, aliases).where("column_name in ('gender', 'city', 'age', 'quantity', 'order_date', 'customer_name')"))
    assert found == {
        ("city", "unmapped", 1),
        ("city", "missing", 1),
        ("age", "out_of_range", 1),
        ("quantity", "unparsed", 1),
        ("order_date", "unparsed", 1),
        ("customer_name", "missing", 1),
    }


def test_unmapped_values_are_counted_by_match_key(spark, aliases):
    lines = raw_lines(spark, {"city": "Atlantis"}, {"city": " ATLANTIS"}, {"city": "pune"}, {"city": "n/a"})
    assert rows(quality.unmapped(lines, aliases)) == {("city", "atlantis", 2, " ATLANTIS")}


def test_customers_with_conflicting_attributes(spark, aliases):
    lines = raw_lines(
        spark,
        {"customer_id": "ann", "gender": "f", "city": "Pune"},
        {"customer_id": "ann", "gender": "M", "city": "elsewhere"},
        {"customer_id": "bob", "gender": "m"},
        {"customer_id": "bob", "gender": "unknown"},
        {"customer_id": "NA", "gender": "m"},
        {"customer_id": "NA", "gender": "f"},
    )
    assert rows(quality.attribute_conflicts(lines, aliases)) == {("ann", 2, 2, 1, 0, 0)}


def test_lateness_counts_only_beyond_the_limit(spark):
    arrived = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
    lines = [{"batch_id": 1, "ingested_at": arrived, "order_date": d} for d in ("2024-03-01", "2024-02-29 23:59:00", "2024-01-01", "soon")]
    assert rows(quality.arrival_lags(raw_lines(spark, *lines))) == {(1, 4, 1, 2, 1, 67)}


def test_late_revenue_follows_the_line_that_was_kept(spark, orders):
    utc = dt.timezone.utc
    arrivals = {"A1": (2024, 2, 7, 23), "B1": (2024, 1, 18), "A2": (2024, 2, 1), "A3": (2024, 3, 20), "C1": (2024, 2, 13), "B2": (2024, 4, 9)}
    kept = raw_lines(spark, *[{"order_id": o, "ingested_at": dt.datetime(*t, tzinfo=utc)} for o, t in arrivals.items()])
    assert rows(quality.late_revenue(orders, kept)) == {
        ("2024-01", 2, 120.0, 20.0, 0.0),  # A1 took exactly seven days
        ("2024-02", 3, 110.0, 59.5, 49.5),
        ("2024-04", 1, 30.0, 0.0, 0.0),
    }
