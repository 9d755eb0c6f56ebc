"""Corrections of a few made-up lines, worked out by hand."""

from __future__ import annotations

from bazaar.plans.corrections import corrected_cells
from test_worked_examples import raw_lines, rows


def test_corrections_compare_what_values_mean(spark):
    vocabulary = [("gender", "f", "Female"), ("gender", "m", "Male"), ("city", "pune", "Pune")]
    aliases = spark.createDataFrame(vocabulary, "vocabulary string, alias string, canonical string")
    first = {"order_id": "O1", "customer_id": "c1", "quantity": "3", "gender": "f", "order_date": "05/01/2024", "product_name": "Mug", "city": "NA"}
    lines = raw_lines(
        spark,
        first,
        first,  # an exact re-send
        first | {"quantity": "3 pcs", "gender": " F ", "order_date": "2024-01-05", "product_name": "Mug  "},  # the same in other words
        first | {"quantity": "4", "gender": "m", "city": "pune"},
        first | {"quantity": "5 pcs", "gender": "unknown", "customer_id": "NA"},  # only the quantity means something
        first | {"gender": "f"},
        {"order_id": "o1", "quantity": "9"},  # another order id
        {"order_id": "NA", "quantity": "1"},
        {"order_id": "NA", "quantity": "2"},
    )
    assert rows(corrected_cells(lines, aliases)) == {
        ("O1", "quantity", "3", "5 pcs", 4),
        ("O1", "gender", "f", "m", 3),
        ("O1", "city", None, "pune", 3),
    }
