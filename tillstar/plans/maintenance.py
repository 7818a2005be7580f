"""Table maintenance: schema-checked reads, copies and audit backfills."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.corrections import backfill_audit_column
from tillstar.plans.runs import Run
from tillstar.sources import schemas, tables


def schema_conflicts(spark: SparkSession, root: str, names=None) -> dict[str, list[str]]:
    """Columns whose stored type differs from the declared one, per table.

    Only Parquet footers are read.  Missing columns are not conflicts: they
    read as NULL.
    """
    names = names or list(schemas.OPERATIONAL_TABLES)
    out = {}
    for name in names:
        declared = {f.name: f.dataType for f in schemas.SALES_TABLES[name].fields}
        stored = spark.read.parquet(tables.table_path(root, name)).schema
        bad = [
            f"{f.name}: {f.dataType.simpleString()} (declared {declared[f.name].simpleString()})"
            for f in stored.fields
            if f.name in declared and f.dataType != declared[f.name]
        ]
        out[name] = bad
    return out


def read_operational_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and NULL keys of the seven tables, read with their declared schemas.

    A table whose stored column types conflict with the declaration fails
    with a ``TypeError`` naming the columns, before any data is read.
    """
    conflicts = {k: v for k, v in schema_conflicts(spark, root).items() if v}
    if conflicts:
        raise TypeError(f"stored types differ from declared schemas: {conflicts}")
    parts = []
    for name, schema in schemas.OPERATIONAL_TABLES.items():
        df = tables.read_table(spark, root, name)
        key = schemas.key_column(schema)
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count(F.when(F.col(key).isNull(), 1)).cast("bigint").alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_keys")
        )
    return reduce(DataFrame.unionByName, parts)


READ_OPERATIONAL_TABLES_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, cast(count(*) as bigint) as rows, "
    f"cast(count(*) filter (where {schemas.key_column(s)} is null) as bigint) as null_keys "
    f"from {name}"
    for name, s in schemas.OPERATIONAL_TABLES.items()
)


def copy_operational_tables(spark: SparkSession, source_root: str,
                            target: Run | None = None) -> DataFrame:
    """Append each source table to an empty target of the same name, by position.

    Parents are loaded before children; rows are copied as they are,
    repeated rows included.  Returns the rows written per table, counted on
    the written copies.
    """
    target = target or Run(spark, name="copy")
    counts = []
    for name, schema in schemas.OPERATIONAL_TABLES.items():
        source = spark.read.parquet(tables.table_path(source_root, name))
        written = target.write(tables.by_position(source, schema), name)
        counts.append((name, written))
    target.publish()
    return reduce(
        DataFrame.unionByName,
        [w.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
         .select(F.lit(n).alias("table_name"), "rows") for n, w in counts],
    )


COPY_OPERATIONAL_TABLES_SQL = "\nunion all\n".join(
    f"select '{name}' as table_name, cast(count(*) as bigint) as rows from {name}"
    for name in schemas.OPERATIONAL_TABLES
)


def backfill_audit_columns(spark: SparkSession, source_root: str, target: Run | None = None,
                           as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Stamp every row of the seven tables with ``as_of``, writing new copies.

    Older files without ``last_updated`` gain the column.
    """
    target = target or Run(spark, name="audit")
    out = {}
    for name, schema in schemas.OPERATIONAL_TABLES.items():
        df = tables.read_table(spark, source_root, name)
        out[name] = target.write(backfill_audit_column(df, as_of).select(schema.fieldNames()),
                                 name)
    target.publish()
    return out


def declared(schema: T.StructType) -> list[str]:
    return schema.fieldNames()
