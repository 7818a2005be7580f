"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.tables import new_run_dir, table_path

# Largest table, by measured bytes of its values, that is sent whole to every executor.
BROADCAST_BYTES = 64 << 20


# Applications whose executors have been given this package.
_SHARED: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to executors, which may have been started without it."""
    context = spark.sparkContext
    if context.applicationId not in _SHARED:
        package = Path(__file__).parents[1]
        context.addPyFile(shutil.make_archive(
            f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _SHARED.add(context.applicationId)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One text table with the columns its files hold."""
    share_package(spark)
    return spark.read.parquet(table_path(root, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The written table cuts the lineage: a lost executor costs only the tasks
    that read it, never the steps that made it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its values measure at most ``limit`` bytes.

    ``row_bytes`` is a column with the approximate size of a row.  A larger
    table comes back as it is, and Spark joins by shuffling both sides.
    """
    total = df.agg(F.sum(row_bytes).alias("b")).first().b or 0
    return F.broadcast(df) if total <= limit else df
