"""Full reload of the star schema from the operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import warehouse
from tillstar.operators.common import distinct_lines
from tillstar.plans.runs import Run

_DIMS = ("dim_date", "dim_store", "dim_cashier", "dim_product", "dim_promotion", "dim_payment")

# Foreign keys of the facts: (fact, column, dimension, key).
FACT_REFERENCES = (
    ("fact_receipt_item", "date_id", "dim_date", "date_id"),
    ("fact_receipt_item", "dim_store_id", "dim_store", "dim_store_id"),
    ("fact_receipt_item", "dim_cashier_id", "dim_cashier", "dim_cashier_id"),
    ("fact_receipt_item", "dim_product_id", "dim_product", "dim_product_id"),
    ("fact_receipt_item", "dim_promotion_id", "dim_promotion", "dim_promotion_id"),
    ("fact_receipt_item", "dim_payment_id", "dim_payment", "dim_payment_id"),
    ("fact_receipt", "date_id", "dim_date", "date_id"),
    ("fact_receipt", "dim_store_id", "dim_store", "dim_store_id"),
    ("fact_receipt", "dim_cashier_id", "dim_cashier", "dim_cashier_id"),
    ("fact_receipt", "dim_payment_id", "dim_payment", "dim_payment_id"),
)


def _check(written: dict[str, DataFrame]) -> list[str]:
    """Problems found in the written tables: repeated keys and dangling references."""
    problems = []
    for name, df in written.items():
        key = df.columns[0]
        dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
        if dup:
            problems.append(f"{name}.{key} is not unique")
    for fact, column, dim, key in FACT_REFERENCES:
        dangling = (
            written[fact].filter(F.col(column).isNotNull()).select(column).distinct()
            .join(written[dim].select(F.col(key).alias(column)), column, "left_anti")
            .limit(1).count()
        )
        if dangling:
            problems.append(f"{fact}.{column} has values missing from {dim}")
    return problems


def refresh_warehouse(store: DataFrame, employee: DataFrame, payment: DataFrame,
                      promotion: DataFrame, product: DataFrame, receipt: DataFrame,
                      receipt_item: DataFrame, run: Run, small_masters: bool = False, publish: bool = True,
                      start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Rebuild all eight warehouse tables into ``run`` and report rows per table.

    Dimensions are written first; the facts are then built against the
    written dimensions.  Keys and references are checked before the run is
    published, and a failed check raises without publishing.  ``publish=False``
    leaves that to a caller with more to write.
    """
    if start is None or end is None:
        start, end = warehouse.sale_period(receipt, receipt_item)
    dims = warehouse.Dimensions(store, employee, product, promotion, payment, start, end,
                                small=small_masters)
    written = {}
    if not run.done("dimensions"):
        for name, df in dims.tables().items():
            written[name] = run.write(df, name)
        run.mark("dimensions")
    for name in _DIMS:
        written[name] = run.read(name)
    loaded = warehouse.Dimensions.from_tables(
        {name: run.read(name) for name in _DIMS}, promotion, start, end, small_masters)
    if not run.done("facts"):
        def staged(df: DataFrame, name: str) -> DataFrame:
            return run.write(df, f"staging_{name}")

        run.write(warehouse.build_fact_receipt_item(receipt_item, receipt, loaded,
                                                    stage=staged), "fact_receipt_item")
        run.write(warehouse.build_fact_receipt(receipt_item, receipt, loaded, stage=staged),
                  "fact_receipt")
        run.mark("facts")
    written["fact_receipt_item"] = run.read("fact_receipt_item")
    written["fact_receipt"] = run.read("fact_receipt")
    problems = _check(written)
    if problems:
        raise ValueError("warehouse checks failed: " + "; ".join(problems))
    offered = {
        "dim_date": dims.dim_date,
        "dim_store": store,
        "dim_cashier": employee,
        "dim_product": product,
        "dim_promotion": promotion,
        "dim_payment": payment,
        "fact_receipt_item": distinct_lines(receipt_item),
        "fact_receipt": receipt,
    }
    # Sixteen row counts, gathered as scalars.
    counts = [(name, offered[name].count(), written[name].count()) for name in offered]
    report_df = run.spark.createDataFrame(
        counts, "table_name string, source_rows bigint, loaded_rows bigint"
    )
    report = run.write(report_df, "load_report")
    if publish:
        run.publish()
    return report
