"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Every output of micro-batch ``N`` is written to ``<sink>/<table>/batch_id=N``
with overwrite, so a batch that is replayed after a restart replaces its
own files instead of adding to them.  What a batch carries on (open windows,
the next free ids) it reads from the batch before it alone.  Which requests
were seen is kept by Spark in a keyed state store on disk, so that a batch
costs the same however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans.runs import path_exists


class BatchSink:
    """Per-batch output folders under one sink folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

    def read(self, table: str, before: int | None = None,
             upto: int | None = None) -> DataFrame | None:
        """All batches of a table (optionally only ids < before or <= upto), or None."""
        if not path_exists(self.spark, self.path(table)):
            return None
        df = self.spark.read.parquet(self.path(table))
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        if upto is not None:
            df = df.filter(F.col("batch_id") <= upto)
        return df

    def carried(self, table: str, batch_id: int) -> DataFrame | None:
        """What the batch before ``batch_id`` left in ``table``, or None for the first batch."""
        path = f"{self.path(table)}/batch_id={batch_id - 1}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def final(self, table: str, schema=None) -> DataFrame:
        """Every batch of a table without the batch column (empty if none ran)."""
        df = self.read(table)
        if df is None:
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        return df.drop("batch_id")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_requests(stream: DataFrame) -> DataFrame:
    """Each request of a stream once, however much later a copy arrives."""
    return stream.dropDuplicates(["request_id"])


def start_batches(stream: DataFrame, write, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``write(batch, batch_id)`` on a stream, with its keyed state on disk.

    With ``available_now`` the query ends once it has read what is there.
    """
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ON_DISK)
    try:
        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
        return writer.trigger(**trigger).start()
    finally:
        conf.set(_STATE_STORE, before)
