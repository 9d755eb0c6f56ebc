"""The clean order table in monthly partitions, replaced as a whole on every run.

Each run writes a folder of its own and then adds one record to a log of finished
runs; readers take the folder that the last record names. So a run that stops
half-way changes nothing, jobs that still read the earlier table aren't disturbed,
and no order or month of an earlier run can show up in a later one. Folders of
earlier runs stay until the caller removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bazaar.plans.clean_orders import clean_orders
from bazaar.session import scratch_path

MONTH = "order_month"


def _finished_runs(spark: SparkSession, path: str) -> DataFrame | None:
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/finished_runs")
    if not log.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(log):
        return None
    return spark.read.schema("run bigint, folder string").parquet(f"{path}/finished_runs")


def write_by_month(orders: DataFrame, path: str) -> None:
    """Make ``orders`` the table at ``path``, one partition per order month.

    Rows are ranged by month and order id, so a month with many orders is
    written by many tasks and a small one is a single file.
    """
    spark = orders.sparkSession
    before = _finished_runs(spark, path)
    run = 1 + ((before.agg(F.max("run")).first()[0] or 0) if before is not None else 0)
    folder = f"run-{run:06d}-{uuid.uuid4().hex[:8]}"
    orders.repartitionByRange(MONTH, "order_id").write.partitionBy(MONTH).parquet(f"{path}/{folder}")
    spark.createDataFrame([(run, folder)], "run bigint, folder string").coalesce(1).write.mode("append").parquet(f"{path}/finished_runs")


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last finished run wrote; a filter on order_month reads only those partitions."""
    runs = _finished_runs(spark, path)
    last = runs.orderBy(F.desc("run"), F.desc("folder")).first() if runs is not None else None
    if last is None:
        raise FileNotFoundError(f"no finished run in {path}")
    found = spark.read.parquet(f"{path}/{last.folder}")
    # months are text; left to itself, Spark would read them as dates
    fields = [f for f in found.schema.fields if f.name != MONTH]
    return spark.read.schema(StructType([*fields, StructField(MONTH, StringType())])).parquet(f"{path}/{last.folder}")


def clean_orders_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clean the raw orders, write them by month to ``path`` and read the table back.

    Without a ``path`` the table lies in a new folder under the checkpoint folder.
    """
    path = path or scratch_path(spark, "orders-by-month")
    write_by_month(clean_orders(spark, data_dir), path)
    return read_by_month(spark, path)
