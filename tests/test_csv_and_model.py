"""CSV line parsing on built files, and the return-risk model's quality bar."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.plans.return_risk import return_risk_model
from bazaar.sources.csv_lines import load_report, parse_order_lines, quarantined_lines
from folders import data_dir

STANDARD = ",".join(R.RAW_COLUMNS)


def _row(**values):
    return ",".join(values.get(c, "") for c in R.RAW_COLUMNS)


def test_csv_lines_by_header(spark):
    # Made-up files for the test: one standard with a byte-order mark, one reordered.
    reordered = list(reversed(R.RAW_COLUMNS))
    a = [
        "\ufeff" + STANDARD,
        _row(order_id="ORD1", customer_name='"Doe, Jane"', product_name='"Lamp ""XL"""', city=" pune", age="NA"),
        "",
        "too,few,fields",
        _row(order_id="ORD2") + ",extra",
        _row(order_id="ORD1", customer_name='"Doe, Jane"', product_name='"Lamp ""XL"""', city=" pune", age="NA"),
    ]
    b = [",".join(reordered), ",".join({"order_id": "ORD3", "rating": "4/5"}.get(c, "") for c in reordered)]
    lines = [("a.csv", i + 1, t) for i, t in enumerate(a)] + [("b.csv", i + 1, t) for i, t in enumerate(b)]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    parsed = {(r.source_file, r.line_no): r for r in parse_order_lines(df).collect()}
    assert set(parsed) == {("a.csv", 2), ("a.csv", 6), ("b.csv", 2)}
    first = parsed[("a.csv", 2)]
    assert (first.order_id, first.customer_name, first.product_name, first.city, first.age, first.gender) == (
        "ORD1", "Doe, Jane", 'Lamp "XL"', " pune", None, None)
    assert (parsed[("b.csv", 2)].order_id, parsed[("b.csv", 2)].rating) == ("ORD3", "4/5")
    assert sorted(r.line_no for r in quarantined_lines(df).collect()) == [4, 5]
    report = {r.source_file: r for r in load_report(df).collect()}
    assert (report["a.csv"].total_lines, report["a.csv"].empty_lines, report["a.csv"].parsed_rows,
            report["a.csv"].quarantined_lines, report["a.csv"].standard_order) == (6, 1, 2, 2, True)
    assert report["b.csv"].standard_order is False


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_return_model_ranks_held_out_orders(spark):
    folder = data_dir("sf0.1")
    scored = return_risk_model(spark, folder)
    truth = spark.read.parquet(f"{folder}/tidy_orders.parquet").select("order_id", "returned")
    rows = scored.join(truth, "order_id").collect()
    labels = [r.returned for r in rows]
    assert sum(labels) >= 200 and len(labels) - sum(labels) >= 200
    assert all(0.0 <= r.p_return <= 1.0 for r in rows)
    assert _auc([r.p_return for r in rows], labels) >= 0.57
    again = {r.order_id: r.p_return for r in return_risk_model(spark, folder).collect()}
    assert all(again[r.order_id] == r.p_return for r in rows)
    assert scored.where(F.col("p_return").isNull()).count() == 0
