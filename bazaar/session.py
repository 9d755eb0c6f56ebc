"""Session-level helpers: where intermediate tables go, and how they are cut.

Long jobs write intermediate results as Parquet under the session's
checkpoint folder (``spark.checkpoint.dir``) and read them back. That cuts
the logical plan, so a lost executor re-reads a finished table instead of
re-running the whole lineage, and later stages get column pruning and
file statistics on the written table.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark remove a query's shuffle files when it ends; a written table never needs them again.
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_counter = itertools.count()
_run_id = uuid.uuid4().hex[:12]
#: Folder of every intermediate table that this process has written and not released.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a single-machine (``local``) session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="bazaar-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Each call writes to a new folder named after ``label``, so concurrent
    jobs in one application never overwrite each other.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/bazaar-{_run_id}/{label}-{next(_counter):04d}"
    before = spark.conf.get(_DROP_SHUFFLE_FILES, "false")
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove intermediate tables that nothing reads any more.

    Takes DataFrames just as ``materialize`` returned them and removes only the
    folders it wrote for them; any other DataFrame is left alone. Whatever was
    computed from the tables must have been written or collected before.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder (for streaming state)."""
    return f"{checkpoint_root(spark)}/bazaar-{_run_id}/{label}-{next(_counter):04d}"
