"""Reading and writing the sales tables.

Tables are Parquet directories or files named ``<root>/<table>.parquet``.
They are always read with their declared schema, so a column that an older
file lacks reads as NULL and a column of a conflicting type fails the scan of
that table.  Master tables (stores, employees, payments, promotions,
products) are small and of fixed size; ``SalesData.master`` checks the size of
the files and a capped count before it marks a table for broadcast, and
otherwise leaves the join strategy to Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources import schemas

# Largest master table we are willing to broadcast to every executor, in rows and in bytes of its files.
MASTER_BROADCAST_ROWS = 2_000_000
MASTER_BROADCAST_BYTES = 32 << 20


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    declared = schema or schemas.SALES_TABLES.get(name) or schemas.WAREHOUSE_TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def bounded_broadcast(df: DataFrame, max_rows: int = MASTER_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check itself is
    bounded; larger inputs are returned unchanged and Spark picks a shuffle
    join (or broadcasts at run time under adaptive execution).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Size checks by (path, bytes, files, modification time): a rewritten table is checked again.
_SIZE_CHECKS: dict[tuple, bool] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return (path, summary.getLength(), summary.getFileCount(),
            fs.getFileStatus(p).getModificationTime())


class SalesData:
    """Entry point to one folder of sales tables.

    ``table(name)`` reads any table; ``master(name)`` reads a master table
    and marks it for broadcast once a capped count proves it small.  The
    verdict is remembered for the same unchanged files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._small: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def master(self, name: str) -> DataFrame:
        df = self.table(name)
        if name not in self._small:
            key = _fingerprint(self.spark, table_path(self.root, name))
            if key not in _SIZE_CHECKS:
                _SIZE_CHECKS[key] = (key[1] <= MASTER_BROADCAST_BYTES
                                     and df.limit(MASTER_BROADCAST_ROWS + 1).count() <= MASTER_BROADCAST_ROWS)
            self._small[name] = _SIZE_CHECKS[key]
        return F.broadcast(df) if self._small[name] else df

    def is_small(self, name: str) -> bool:
        self.master(name)
        return self._small[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.MASTER_TABLES:
            return self.master(name)
        if name in schemas.SALES_TABLES:
            return self.table(name)
        raise AttributeError(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; every executor must be able to reach
    it, so there is no machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder and return it."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, name: str, mode: str = "error") -> str:
    """Write ``df`` as table ``name`` under ``root`` and return its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by name; missing columns read NULL."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to ``schema`` by column position, as an INSERT does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns given, {len(schema.fields)} declared"
        )
    return df.select(
        [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )
