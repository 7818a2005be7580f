"""Run folders: staged outputs, restartable stages and atomic publication.

A run writes every table under its own folder in the shared checkpoint
location.  Each finished stage leaves a marker, so a restarted run skips
the stages that completed; readers only trust a run once its ``_published``
marker exists, which is written after every table of the run is in place.
Writes to several tables are not atomic in Parquet, and this marker is what
makes the set of tables appear at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources import tables


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file that appears whole; a path that is taken is refused."""
    fs, p = _fs(spark, path)
    part = p.suffix(f".{uuid.uuid4().hex}.part")
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


class Run:
    """One run folder with stage markers."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        self.root = root or tables.new_run_dir(spark, name)

    def table_path(self, name: str) -> str:
        return tables.table_path(self.root, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table of this run (replacing a partial one) and read it back.

        Tables are written once and read by several steps, so they are packed tightly.
        """
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.table_path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(name))

    def _marker(self, stage: str) -> str:
        return f"{self.root}/_stages/{stage}"

    def done(self, stage: str) -> bool:
        return path_exists(self.spark, self._marker(stage))

    def mark(self, stage: str) -> None:
        if not self.done(stage):
            write_text(self.spark, self._marker(stage), stage)

    def publish(self) -> None:
        if not self.published():
            write_text(self.spark, f"{self.root}/_published", self.root)

    def published(self) -> bool:
        return path_exists(self.spark, f"{self.root}/_published")
