"""Streaming jobs: stop and restart give the same final tables as a batch run."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.streaming import incremental_merge, keep_first
from folders import data_dir
from oracle import compare, duck

PARTS = 4


@pytest.fixture(scope="module")
def source():
    """Raw lines of the small tables split into files in load order, plus where to put the rest."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "order_rows.parquet")).sort_by("_seq")
    seqs = table.column("_seq").to_pylist()
    cut = [seqs[len(seqs) * i // PARTS] for i in range(PARTS)] + [seqs[-1] + 1]
    staged = tempfile.mkdtemp(prefix="stream-parts-")
    files = []
    for i in range(PARTS):
        mask = pc.and_(pc.greater_equal(table.column("_seq"), cut[i]), pc.less(table.column("_seq"), cut[i + 1]))
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


def _arrive(files, folder, start, stop):
    """Place files into the stream folder with increasing modification times."""
    for i in range(start, stop):
        target = os.path.join(folder, os.path.basename(files[i]))
        with open(files[i], "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_keep_first_survives_restart(spark, source):
    work = tempfile.mkdtemp(prefix="keep-first-")
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    out, quarantine, ckpt = (os.path.join(work, n) for n in ("out", "quarantine", "ckpt"))
    _arrive(source, folder, 0, 2)
    keep_first.run_keep_first(spark, folder, out, quarantine, ckpt, files_per_batch=1)
    _arrive(source, folder, 2, PARTS)
    keep_first.run_keep_first(spark, folder, out, quarantine, ckpt, files_per_batch=1)
    keep_first.run_keep_first(spark, folder, out, quarantine, ckpt, files_per_batch=1)
    result = spark.read.parquet(out)
    assert result.count() == result.select("order_id").distinct().count()
    con = duck(data_dir("sf0.001"))
    assert compare(result.select(*spark.read.parquet(source[0]).columns), con, keep_first.STREAM_RAW_ORDERS_KEEP_FIRST_SQL) == []
    missing = con.execute("SELECT count(*) FROM order_rows WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', '#N/A', "
                          "'#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', "
                          "'1.#QNAN', '-1.#QNAN')").fetchall()[0][0]
    assert spark.read.parquet(quarantine).count() == missing


def test_incremental_merge_keeps_existing_orders(spark, source):
    work = tempfile.mkdtemp(prefix="merge-")
    folder = os.path.join(work, "in")
    os.makedirs(folder)
    table, ckpt = os.path.join(work, "clean"), os.path.join(work, "ckpt")
    _arrive(source, folder, 0, 2)
    incremental_merge.run_incremental_merge(spark, folder, data_dir("sf0.001"), table, ckpt, files_per_batch=1)
    first = {r.order_id: r.net_amount for r in incremental_merge.read_clean_table(spark, table).collect()}
    _arrive(source, folder, 2, PARTS)
    incremental_merge.run_incremental_merge(spark, folder, data_dir("sf0.001"), table, ckpt, files_per_batch=1)
    merged = incremental_merge.read_clean_table(spark, table)
    rows = {r.order_id: r.net_amount for r in merged.collect()}
    assert merged.count() == len(rows)
    assert all(rows[k] == v for k, v in first.items())
    assert len(rows) > len(first)
    assert merged.where(F.col("customer_id").isNull() | F.col("order_date").isNull()).count() == 0
