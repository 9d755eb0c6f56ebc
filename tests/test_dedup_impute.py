"""Keep-first deduplication and the imputation cascade on hand-built lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.operators.dedup import dedup_by_key, dedup_exact, duplicate_counts
from bazaar.operators.impute import fill_by_group, fill_by_table
from bazaar.operators.stats import column_mode
from bazaar.plans.cleaning import impute_cascade, standardize
from bazaar.plans.quality import rejected_value_counts


def raw_frame(spark, rows):
    """Raw lines with every raw column null except those given per row."""
    cols = ["_seq", *R.RAW_COLUMNS]
    data = []
    for seq, values in rows:
        data.append(tuple([seq] + [values.get(c) for c in R.RAW_COLUMNS]))
    schema = "_seq bigint, " + ", ".join(f"{c} string" for c in R.RAW_COLUMNS)
    return spark.createDataFrame(data, schema).select(*cols)


def test_keep_first_dedup(spark):
    rows = [
        (1, {"order_id": "O1", "customer_name": "Ash"}),
        (2, {"order_id": "O1", "customer_name": "Ash"}),
        (3, {"order_id": "O1", "customer_name": "ash "}),
        (4, {"order_id": None, "customer_name": "Bo"}),
        (5, {"order_id": "NA", "customer_name": "Cy"}),
        (6, {"order_id": "O2", "customer_name": "Di"}),
        (7, {"order_id": " O2", "customer_name": "Di"}),
    ]
    df = raw_frame(spark, rows)
    assert sorted(r._seq for r in dedup_exact(df, R.RAW_COLUMNS).collect()) == [1, 3, 4, 5, 6, 7]
    assert sorted(r._seq for r in dedup_by_key(df, "order_id").collect()) == [1, 4, 6, 7]
    counts = duplicate_counts(df, R.RAW_COLUMNS, "order_id").first()
    assert (counts.total_rows, counts.exact_duplicates, counts.key_duplicates, counts.kept_rows) == (7, 1, 2, 4)


def test_kept_lines_are_not_sent_to_every_task(spark):
    """There is one per order, however small Spark takes the list to be."""
    df = raw_frame(spark, [(1, {"order_id": "O1"}), (2, {"order_id": "O1"})])
    for kept in (dedup_by_key(df, "order_id"), dedup_exact(df, R.RAW_COLUMNS)):
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_large_tables_are_deduplicated_where_they_lie(spark):
    """The range of sequence numbers decides; here every table counts as large."""
    seqs = [-40_000, -1, 0, 1, 7, 8, 9, 32_768, 32_769, 70_000, 70_001]
    ids = ["O1", "O2", "O1", None, "O3", "NA", "O3", "O4", "O2", "O5", "O4"]
    df = raw_frame(spark, [(s, {"order_id": i}) for s, i in zip(seqs, ids, strict=True)]).select("order_id", "_seq", "city")
    dealt = dedup_by_key(df, "order_id")
    spark.conf.set("spark.bazaar.dealtRows", "0")
    try:
        marked = dedup_by_key(df, "order_id")
    finally:
        spark.conf.unset("spark.bazaar.dealtRows")
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert marked.columns == dealt.columns
    assert sorted(r._seq for r in marked.collect()) == sorted(r._seq for r in dealt.collect()) == [-40_000, -1, 1, 7, 32_768, 70_000]


def test_only_asked_columns_are_looked_up(spark):
    lines = raw_frame(spark, [(1, {"order_id": "O1", "city": "pune", "quantity": "3 pcs", "rating": "9"})])
    aliases = spark.createDataFrame([("city", "pune", "Pune")], "vocabulary string, alias string, canonical string")
    numbers = standardize(lines, aliases, ["quantity", "rating"])
    assert "Join" not in numbers._jdf.queryExecution().optimizedPlan().toString()
    assert numbers.collect() == standardize(lines, aliases).select("_seq", "quantity", "rating").collect() == [(1, 3.0, None)]


def test_exact_duplicates_treat_tokens_as_one_value(spark):
    rows = [(1, {"order_id": "O1", "city": None}), (2, {"order_id": "O1", "city": "NA"}), (3, {"order_id": "O1", "city": "na"})]
    assert sorted(r._seq for r in dedup_exact(raw_frame(spark, rows), R.RAW_COLUMNS).collect()) == [1, 3]


def test_whole_rows_are_grouped_by_a_digest(spark):
    """Their texts neither move nor fill the memory of a task, and rows that only look alike when joined stay apart."""
    values = [("ab", "c"), ("a", "bc"), ("ab", "c"), ("-", None), (None, "-"), ("1:a", None), ("a", None), (None, "-")]
    df = raw_frame(spark, [(i, {"city": c, "state": s}) for i, (c, s) in enumerate(values)])
    kept = dedup_exact(df, R.RAW_COLUMNS)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == plan.count("Aggregate [_digest#") == 1
    assert sorted(r._seq for r in kept.collect()) == [0, 1, 3, 4, 5, 6]
    counts = duplicate_counts(df, R.RAW_COLUMNS, "order_id").first()
    assert (counts.total_rows, counts.exact_duplicates, counts.kept_rows) == (8, 2, 1)


def test_mode_ties_take_smallest_and_all_null_gives_null(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "v string")
    assert column_mode(df, [], "v").first()["mode"] == "a"
    empty = spark.createDataFrame([(None,)], "v string")
    assert column_mode(empty, [], "v").first()["mode"] is None


def test_group_fill_skips_null_keys_and_keeps_values(spark):
    df = spark.createDataFrame([(1, None, "z"), (2, None, None), (3, "k", None), (4, "k", "y")], "_seq int, key string, v string")
    out = {r._seq: r.v for r in fill_by_group(df, "key", modes=["v"]).collect()}
    assert out == {1: "z", 2: None, 3: "y", 4: "y"}


def test_table_median_is_exact(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "_seq int, v double")
    out = {r._seq: r.v for r in fill_by_table(df, medians=["v"]).collect()}
    assert out[4] == 2.5


def test_cascade_worked_example(spark):
    """Ties take the smallest, 30.5 rounds to even later, fills see earlier fills."""
    day = dt.datetime(2024, 1, 1)
    schema = (
        "_seq bigint, order_id string, customer_id string, customer_name string, product_name string, gender string, "
        "city string, state string, customer_tier string, product_category string, payment_method string, channel string, "
        "returned bigint, signup_date timestamp_ntz, order_date timestamp_ntz, age double, quantity double, unit_price double, "
        "discount_pct double, rating double"
    )

    def line(seq, cust, city, state, channel, disc, age):
        return (seq, f"O{seq}", cust, "n", "p", "Male", city, state, "Gold", "Books", "UPI", channel, 0, day, day, age, 1.0, 100.0, disc, 4.0)

    rows = [
        line(1, "C1", "Pune", None, "App", 10.0, 30.0),
        line(2, "C1", "Mumbai", None, "Website", 20.0, 31.0),
        line(3, "C1", None, None, None, None, None),
        line(4, "C2", None, "Maharashtra", None, None, None),
        line(5, "C3", None, None, "App", 30.0, 60.0),
        line(6, "C4", None, "Gujarat", "Store", 0.0, 40.0),
        line(7, None, "Delhi", None, "App", 40.0, 70.0),
    ]
    std = spark.createDataFrame(rows, schema)
    # A made-up city-to-state table for the test.
    cities = spark.createDataFrame(
        [("Pune", "Maharashtra"), ("Mumbai", "Maharashtra"), ("Delhi", "Delhi"), ("Ahmedabad", "Gujarat")], "city string, state string"
    )
    out = {r._seq: r for r in impute_cascade(std, cities, checkpoint=False).collect()}
    assert [out[i].state for i in range(1, 8)] == ["Maharashtra", "Maharashtra", "Maharashtra", "Maharashtra", "Maharashtra", "Gujarat", "Delhi"]
    assert [out[i].city for i in range(1, 7)] == ["Pune", "Mumbai", "Mumbai", "Mumbai", "Mumbai", "Mumbai"]
    assert (out[3].channel, out[3].discount_pct, out[3].age) == ("App", 30.0, 30.5)
    # Unrounded table median of 30, 30.5, 31, 40, 60, 70; rounding later gives 36.
    assert (out[4].channel, out[4].discount_pct, out[4].age) == ("App", 25.0, 35.5)
    assert out[7].customer_id is None


def test_fills_never_change_values(spark):
    df = spark.range(200).select(
        F.col("id").alias("_seq"), (F.col("id") % 7).cast("string").alias("key"),
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id").cast("double")).alias("v"),
    )
    filled = fill_by_group(df, "key", medians=["v"]).alias("f")
    joined = filled.join(df.alias("o"), "_seq")
    assert joined.where(F.col("o.v").isNotNull() & (F.col("o.v") != F.col("f.v"))).count() == 0
    assert joined.where(F.col("f.v").isNull()).count() == 0


def test_rejection_counts_deduplicate_once(spark, tmp_path):
    """Each kind of cell reads the written first lines, not the raw table again."""
    lines = raw_frame(spark, [(1, {"order_id": "O1", "city": "?", "rating": "9"}), (2, {"order_id": "O1", "city": "Pune"})])
    lines.write.parquet(f"{tmp_path}/order_rows.parquet")
    aliases = spark.createDataFrame([("city", "pune", "Pune")], "vocabulary string, alias string, canonical string")
    aliases.write.parquet(f"{tmp_path}/value_aliases.parquet")
    counts = rejected_value_counts(spark, str(tmp_path))
    assert not [f for f in counts.inputFiles() if "order_rows.parquet" in f]
    found = {(r.column_name, r.reason): r.rows for r in counts.where("reason <> 'missing'").collect()}
    assert found == {("city", "unmapped"): 1, ("rating", "out_of_range"): 1}
