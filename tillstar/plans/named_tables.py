"""The sales tables, the warehouse and the payment report under fixed names in Spark's catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.runs import Run
from tillstar.sources.tables import shared_dir

PAYMENT_VIEW = "stores_total_payments"
# The saved report; {database} is where the tables are.
STORES_TOTAL_PAYMENTS_SQL = """
select s.store_name,
       count_if(contains(p.payment_method, 'Card')) as card,
       count_if(contains(p.payment_method, 'Cash')) as cash,
       count_if(contains(p.payment_method, 'Sken')) as scan
from {database}.receipt r
join {database}.payment p on r.payment_id = p.payment_id
join {database}.store s on r.store_id = s.store_id
group by s.store_name
order by card desc nulls first, cash desc nulls first, scan desc nulls first
"""


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str = "tillstar",
                   run: Run | None = None, written: Iterable[str] = ()) -> DataFrame:
    """Register ``tables`` and the payment view in ``database``; rows per name.

    Rows are written to a new run folder first, and each name then points at
    its folder: publishing again replaces what a name answers with, and a run
    that fails while writing changes no name.  The tables keep their column
    names, order and types, and take inserts like any other.  Tables named in
    ``written`` are in the run folder already and are not copied.
    """
    run = run or Run(spark, name="published")
    for name in [n for n in tables if n not in written]:
        run.write(tables[name], name)
    spark.sql(f"create database if not exists {database} location '{shared_dir(spark)}/{database}.db'")
    for name, df in tables.items():
        spark.sql(f"drop table if exists {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=run.table_path(name), source="parquet", schema=df.schema)
    view = f"{database}.{PAYMENT_VIEW}"
    spark.sql(f"create or replace view {view} as {STORES_TOTAL_PAYMENTS_SQL.format(database=database)}")
    counts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("name"), F.lit("view" if name == PAYMENT_VIEW else "table").alias("kind"), "rows")
        for name in (*tables, PAYMENT_VIEW)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
