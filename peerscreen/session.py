"""Session-level helpers: shared work folders and table loading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, from spark.checkpoint.dir.

    A local session that names none gets a temporary folder; on a cluster the
    setting is required, as every executor must reach the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh work folder and read it back.

    Later steps then read stored rows: the lineage is cut, a lost executor
    recomputes nothing upstream, and plans that reuse the table stay small.
    It is read a few times at most, so it is compressed for size.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark deletes the shuffle files of each query when it ends.

    Otherwise they stay until the driver happens to collect its garbage.  It suits a
    chain of stored tables, where no later step needs an earlier one's shuffle files.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_module_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Workers then need no installed copy of this package to run its
    Arrow UDFs and ``mapInPandas`` functions.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
