"""Ready-to-run queries: each takes a SparkSession and a folder of sales tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``root`` (master tables are broadcast after a size
check), runs one operator with its default parameters and returns the
result DataFrame.  Queries whose job writes tables write them into a fresh
run folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import edits as receipt_edits
from tillstar.operators import (
    analytics,
    assortment,
    baskets,
    corrections,
    promotions,
    quality,
    repairs,
    replay,
    reports,
    revisions,
    warehouse,
)
from tillstar.plans import (
    current,
    incremental,
    jobs,
    maintenance,
    months,
    named_tables,
    nightly,
    strict_load,
    upkeep,
)
from tillstar.plans.runs import Run
from tillstar.plans.warehouse_refresh import refresh_warehouse as _refresh
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData, table_path
from tillstar.streaming import edits as stream_edits
from tillstar.streaming import ingest as stream_ingest
from tillstar.streaming import windows as stream_windows


def _data(spark: SparkSession, root: str) -> SalesData:
    return SalesData(spark, root)


def _dims(d: SalesData) -> warehouse.Dimensions:
    small = all(d.is_small(t) for t in schemas.MASTER_TABLES)
    return warehouse.Dimensions(d.store, d.employee, d.product, d.promotion, d.payment,
                                small=small)


# Reports ------------------------------------------------------------------

def store_payment_mix(spark, root):
    d = _data(spark, root)
    return reports.store_payment_mix(d.receipt, d.payment, d.store)


def quantity_by_promotion_store(spark, root):
    d = _data(spark, root)
    return reports.quantity_by_promotion_store(d.receipt_item, d.receipt, d.store, d.promotion)


def product_quantity_in_store(spark, root):
    d = _data(spark, root)
    return reports.product_quantity_in_store(d.receipt_item, d.receipt, d.store, d.promotion,
                                             d.product)


def synced_line_count(spark, root):
    d = _data(spark, root)
    return reports.synced_line_count(d.receipt_item, d.receipt)


def cashier_discount_share(spark, root):
    d = _data(spark, root)
    return reports.cashier_discount_share(d.receipt_item, d.receipt)


def store_monthly_growth(spark, root):
    d = _data(spark, root)
    return reports.store_monthly_growth(d.receipt_item, d.receipt)


def daily_store_sales(spark, root):
    d = _data(spark, root)
    return reports.daily_store_sales(d.receipt, d.receipt_item)


def cashier_monthly_stats(spark, root):
    return reports.cashier_monthly_stats(_data(spark, root).receipt)


def payment_mix_by_month(spark, root):
    d = _data(spark, root)
    return reports.payment_mix_by_month(d.receipt, d.payment)


def basket_size_distribution(spark, root):
    d = _data(spark, root)
    return reports.basket_size_distribution(d.receipt, d.receipt_item)


def hourly_store_traffic(spark, root):
    return reports.hourly_store_traffic(_data(spark, root).receipt)


def weekend_trading_report(spark, root):
    d = _data(spark, root)
    return reports.weekend_trading_report(d.receipt, d.store)


def top_products_by_store(spark, root):
    d = _data(spark, root)
    return reports.top_products_by_store(d.receipt_item, d.receipt)


def running_sales_by_store(spark, root):
    d = _data(spark, root)
    return reports.running_sales_by_store(d.receipt_item, d.receipt)


def store_day_rank(spark, root):
    d = _data(spark, root)
    return reports.store_day_rank(d.receipt_item, d.receipt)


def slow_moving_products(spark, root):
    d = _data(spark, root)
    return reports.slow_moving_products(d.product, d.receipt_item, d.receipt)


def sales_rollup_city_store_month(spark, root):
    d = _data(spark, root)
    return reports.sales_rollup_city_store_month(d.receipt, d.receipt_item, d.store)


def promotion_effectiveness(spark, root):
    d = _data(spark, root)
    return reports.promotion_effectiveness(d.promotion, d.product, d.receipt_item, d.receipt)


def discount_share_by_category(spark, root):
    d = _data(spark, root)
    return reports.discount_share_by_category(d.receipt_item, d.product)


# Baskets -------------------------------------------------------------------

def unnest_baskets(spark, root):
    return baskets.unnest_baskets(_data(spark, root).basket)


def dedupe_baskets(spark, root):
    return baskets.dedupe_baskets(_data(spark, root).basket)


def price_lines(spark, root):
    d = _data(spark, root)
    return baskets.price_lines(d.basket, d.product)


def apply_promotions(spark, root):
    d = _data(spark, root)
    return baskets.apply_promotions(d.basket, d.product, d.promotion)


def total_receipts(spark, root):
    d = _data(spark, root)
    return baskets.total_receipts(d.basket, d.product, d.promotion)


def trading_day_check(spark, root):
    d = _data(spark, root)
    return baskets.trading_day_check(d.basket, d.store)


def reject_baskets(spark, root):
    d = _data(spark, root)
    return baskets.reject_baskets(d.basket, d.store, d.employee, d.payment, d.product)


def ingest_receipts(spark, root):
    out = jobs.run_ingest(_data(spark, root))
    out.run.publish()
    return out.accepted


def late_basket_report(spark, root):
    return baskets.late_basket_report(_data(spark, root).basket)


def till_delay_by_store(spark, root):
    return baskets.till_delay_by_store(_data(spark, root).basket)


def rebuild_baskets(spark, root):
    d = _data(spark, root)
    return replay.rebuild_baskets(d.receipt, d.receipt_item)


def receipt_journal(spark, root):
    d = _data(spark, root)
    return replay.receipt_journal(d.receipt, d.receipt_item, d.product)


def receipt_journal_messages(spark, root):
    d = _data(spark, root)
    return replay.till_messages(d.receipt, d.receipt_item, d.product)


def abc_product_classes(spark, root):
    d = _data(spark, root)
    return assortment.abc_product_classes(d.product, d.receipt_item, d.receipt)


def product_price_history(spark, root):
    d = _data(spark, root)
    return assortment.product_price_history(d.receipt_item, d.receipt)


def standardise_master_names(spark, root):
    d = _data(spark, root)
    run = Run(spark, name="names")
    changes = []
    for name, columns in assortment.NAME_COLUMNS.items():
        table, changed = assortment.standard_names(d.table(name), name, columns)
        run.write(table, name)
        changes.append(changed)
    report = run.write(reduce(DataFrame.union, changes), "name_change")
    run.publish()
    return report


# Quality -------------------------------------------------------------------

def cashier_store_check(spark, root):
    d = _data(spark, root)
    return quality.cashier_store_check(d.receipt, d.employee)


def primary_key_check(spark, root):
    d = _data(spark, root)
    return quality.primary_key_check({n: d.table(n) for n in quality.KEYED_TABLES})


def foreign_key_check(spark, root):
    d = _data(spark, root)
    return quality.foreign_key_check({n: d.table(n) for n in schemas.OPERATIONAL_TABLES})


def column_limit_check(spark, root):
    d = _data(spark, root)
    return quality.column_limit_check({n: d.table(n) for n in schemas.TEXT_WIDTHS})


def promotion_period_check(spark, root):
    return quality.promotion_period_check(_data(spark, root).promotion)


def quarantine_bad_lines(spark, root):
    _, bad = jobs.run_quarantine(_data(spark, root))
    return bad.select("receipt_item_id", "reason")


def dedupe_receipt_items(spark, root):
    return replay.dedupe_receipt_items(_data(spark, root).receipt_item)


def price_drift_lines(spark, root):
    d = _data(spark, root)
    return quality.price_drift_lines(d.receipt_item, d.product)


def total_mismatch_audit(spark, root):
    d = _data(spark, root)
    return quality.total_mismatch_audit(d.receipt, d.receipt_item)


# Corrections ---------------------------------------------------------------

def recompute_totals(spark, root):
    d = _data(spark, root)
    return corrections.recompute_totals(d.receipt, d.receipt_item)


def default_promotion(spark, root):
    return corrections.default_promotion(_data(spark, root).receipt_item)


def assign_payments(spark, root):
    return corrections.assign_payments(_data(spark, root).receipt)


def sync_line_timestamps(spark, root):
    d = _data(spark, root)
    return corrections.sync_line_timestamps(d.receipt_item, d.receipt)


def assign_promotions(spark, root):
    return corrections.assign_promotions(_data(spark, root).receipt_item)


def backfill_discounts(spark, root):
    return corrections.backfill_discounts(_data(spark, root).receipt_item)


def remap_promotion(spark, root):
    return corrections.remap_promotion(_data(spark, root).receipt_item)


def reassign_cashiers(spark, root):
    d = _data(spark, root)
    receipts, refused = corrections.reassign_cashiers(d.receipt, d.employee)
    run = Run(spark, name="cashiers")
    run.write(refused, "refused_receipt")
    written = run.write(receipts, "receipt")
    run.publish()
    return written


def repair_stored_sales(spark, root):
    """Write lines and receipts as repaired; returns what changed on each receipt."""
    d = _data(spark, root)
    lines = _staged(repairs.repair_lines(d.receipt_item, d.receipt, d.product, d.promotion), "lines")
    run = Run(spark, name="repair")
    run.write(lines.select(*d.receipt_item.columns), "receipt_item")
    totals = run.write(repairs.repaired_totals(d.receipt, lines), "repaired_totals")
    run.write(repairs.with_new_totals(d.receipt, totals), "receipt")
    run.publish()
    return totals


def touch_updated(spark, root):
    return corrections.touch_updated(_data(spark, root).receipt)


def backfill_audit_column(spark, root):
    return maintenance.backfill_audit_columns(spark, root)["receipt"]


def delete_receipts(spark, root):
    _, items = jobs.run_delete_receipts(_data(spark, root))
    return items


def apply_receipt_edits(spark, root):
    d = _data(spark, root)
    out = jobs.run_receipt_edits(d.receipt, d.receipt_item, d.receipt_edit, d.employee,
                                 Run(spark, name="edits"))
    out.run.publish()
    return out.receipt


def receipt_version_history(spark, root):
    """Write every version of each receipt header, and the edits' outcomes."""
    d = _data(spark, root)
    run = Run(spark, name="versions")
    out = receipt_edits.apply_receipt_edits(d.receipt, d.receipt_edit, d.employee,
                                            stage=lambda df, name: run.write(df, name))
    run.write(out.outcomes, "edit_outcome")
    versions = run.write(receipt_edits.receipt_versions(d.receipt, out.pieces), "receipt_version")
    run.publish()
    return versions


def add_promotions(spark, root):
    d = _data(spark, root)
    result = promotions.add_promotions(d.promotion_request, d.promotion)
    run = Run(spark, name="promotions")
    outcomes = run.write(result.outcomes, "promotion_request_outcome")
    run.write(result.promotion, "promotion")
    run.publish()
    return outcomes


# Warehouse -----------------------------------------------------------------

def build_dim_store(spark, root):
    return warehouse.build_dim_store(_data(spark, root).store)


def build_dim_cashier(spark, root):
    return warehouse.build_dim_cashier(_data(spark, root).employee)


def build_dim_product(spark, root):
    return warehouse.build_dim_product(_data(spark, root).product)


def build_dim_promotion(spark, root):
    return warehouse.build_dim_promotion(_data(spark, root).promotion)


def build_dim_payment(spark, root):
    return warehouse.build_dim_payment(_data(spark, root).payment)


def assign_surrogate_keys(spark, root):
    return build_dim_product(spark, root).select("product_id", "dim_product_id")


def _staged(df, name):
    # A table in the shared folder: small on disk, and numbering reads only its keys twice.
    return Run(df.sparkSession, name="staging").write(df, name)


def build_dim_date(spark, root):
    d = _data(spark, root)
    return warehouse.build_dim_date(spark, *warehouse.sale_period(d.receipt, d.receipt_item))


def build_fact_receipt_item(spark, root):
    d = _data(spark, root)
    return warehouse.build_fact_receipt_item(d.receipt_item, d.receipt, _dims(d),
                                             stage=_staged)


def build_fact_receipt(spark, root):
    d = _data(spark, root)
    return warehouse.build_fact_receipt(d.receipt_item, d.receipt, _dims(d),
                                        stage=_staged)


def restate_facts_by_sale_day(spark, root):
    """Write both facts dated by day of sale; returns the amounts that change day."""
    d = _data(spark, root)
    dims = _dims(d)
    run = Run(spark, name="sale-days")

    def dated(df, name):
        # Lines and receipts are still together here, so that finding the day moves no facts.
        return _staged(repairs.with_sale_day(df, d.receipt), name)

    lines = warehouse.build_fact_receipt_item(d.receipt_item, d.receipt, dims, stage=dated)
    run.write(lines.drop("booked_id"), "fact_receipt_item")
    run.write(warehouse.build_fact_receipt(d.receipt_item, d.receipt, dims, stage=dated).drop("booked_id"),
              "fact_receipt")
    run.publish()
    return repairs.moved_amounts(lines)


def reconcile_facts(spark, root):
    d = _data(spark, root)
    dims = _dims(d)
    # Fact keys play no part here, so the measured rows need no numbering.
    return warehouse.reconcile_facts(
        warehouse.measure_receipt_items(d.receipt_item, d.receipt, dims),
        warehouse.measure_receipts(d.receipt_item, d.receipt, dims),
    )


def cashier_receipt_count(spark, root):
    d = _data(spark, root)
    dims = _dims(d)
    return warehouse.cashier_receipt_count(
        warehouse.measure_receipts(d.receipt_item, d.receipt, dims), dims.dim_cashier
    )


def warehouse_product_quantity(spark, root):
    d = _data(spark, root)
    dims = _dims(d)
    product = warehouse.CARRIER_BAG
    lines = d.receipt_item.where(F.col("product_id") == product)
    return warehouse.warehouse_product_quantity(
        warehouse.measure_receipt_items(lines, d.receipt, dims), dims.dim_product, d.receipt,
        product)


def refresh_warehouse(spark, root):
    d = _data(spark, root)
    small = all(d.is_small(t) for t in schemas.MASTER_TABLES)
    return _refresh(d.store, d.employee, d.payment, d.promotion, d.product, d.receipt,
                    d.receipt_item, Run(spark, name="warehouse"), small_masters=small)


def incremental_warehouse_load(spark, root):
    d = _data(spark, root)
    small = all(d.is_small(t) for t in schemas.MASTER_TABLES)
    tables = {n: (d.master(n) if n in schemas.MASTER_TABLES else d.table(n))
              for n in schemas.OPERATIONAL_TABLES}
    target = Run(spark, name="warehouse").root
    # The first load ends with the last full month; the second picks up what came since.
    last = d.receipt.agg(F.max("date_time")).first()[0]
    early = d.receipt.where(F.col("date_time") < F.trunc(F.lit(last).cast("date"), "month"))
    incremental.incremental_warehouse_load(tables | {"receipt": early}, target, small_masters=small)
    return incremental.incremental_warehouse_load(tables, target, small_masters=small)


def strict_warehouse_load(spark, root):
    """Write the warehouse without over-long names; returns each refused row and its sales."""
    d = _data(spark, root)
    dims = _dims(d)
    tables = dims.tables() | {
        "dim_date": build_dim_date(spark, root),
        "fact_receipt_item": warehouse.build_fact_receipt_item(d.receipt_item, d.receipt, dims, stage=_staged),
        "fact_receipt": warehouse.build_fact_receipt(d.receipt_item, d.receipt, dims, stage=_staged)}
    return strict_load.strict_warehouse_load(tables, Run(spark, name="strict-warehouse"), small=dims.small)


def roll_forward_months(spark, root):
    """Close all months into fresh current tables; one row per month."""
    return months.month_report(months.roll_forward_months(_data(spark, root), Run(spark, name="months").root))


def run_bulk_corrections(spark, root):
    d = _data(spark, root)
    return upkeep.run_bulk_corrections(_adopted(d), d.employee)


def archive_loaded_sales(spark, root):
    d = _data(spark, root)
    return upkeep.archive_loaded_sales(_adopted(d), d, _dims(d))


def _adopted(d: SalesData) -> current.CurrentTables:
    return current.adopted(d.spark, Run(d.spark, name="current").root, current.operational(d))


def publish_report_tables(spark, root):
    """Register all tables and the payment view in Spark's catalog; rows per name."""
    d = _data(spark, root)
    run = Run(spark, name="warehouse")
    _refresh(d.store, d.employee, d.payment, d.promotion, d.product, d.receipt, d.receipt_item, run,
             small_masters=all(d.is_small(t) for t in schemas.MASTER_TABLES))
    tables = {n: d.table(n) for n in schemas.OPERATIONAL_TABLES} | {
        n: run.read(n, schema) for n, schema in schemas.WAREHOUSE_TABLES.items()}
    return named_tables.publish_tables(spark, tables, run=run, written=schemas.WAREHOUSE_TABLES)


def takings_revisions(spark, root):
    d = _data(spark, root)
    arrived = d.basket.where("date_time is not null").groupBy("request_id").agg(
        F.min("date_time").alias("date_time"), F.min("received_at").alias("received_at"))
    sales = baskets.accepted_sales(d.basket, d.store, d.employee, d.payment, d.product, d.promotion).join(
        arrived, "request_id")
    pieces = receipt_edits.apply_receipt_edits(d.receipt, d.receipt_edit, d.employee).pieces
    steps = pieces.select("receipt_id", F.inline("end.steps"))
    return revisions.takings_revisions(d.receipt, steps, sales)


def nightly_close(spark, root):
    return nightly.nightly_close(_data(spark, root))


# Table maintenance ---------------------------------------------------------

def read_operational_tables(spark, root):
    return maintenance.read_operational_tables(spark, root)


def copy_operational_tables(spark, root):
    return maintenance.copy_operational_tables(spark, root)


# Analytics -----------------------------------------------------------------

def approx_distinct_products_per_store(spark, root):
    d = _data(spark, root)
    return analytics.approx_distinct_products_per_store(d.receipt_item, d.receipt)


def approx_receipt_value_quantiles(spark, root):
    return analytics.approx_receipt_value_quantiles(_data(spark, root).receipt)


def approx_heavy_hitter_products(spark, root):
    return analytics.approx_heavy_hitter_products(_data(spark, root).receipt_item)


def frequent_itemsets(spark, root):
    d = _data(spark, root)
    return analytics.frequent_itemsets(d.receipt_item, d.receipt, d.product,
                                       stage=_staged)


def association_rules(spark, root):
    d = _data(spark, root)
    return analytics.association_rules(d.receipt_item, d.receipt, d.product,
                                       stage=_staged)


def product_pair_affinity(spark, root):
    d = _data(spark, root)
    return analytics.product_pair_affinity(d.receipt_item, d.receipt, d.product,
                                           stage=_staged)


def forecast_daily_units(spark, root):
    d = _data(spark, root)
    return analytics.forecast_daily_units(d.receipt_item, d.receipt, d.product)


def price_elasticity(spark, root):
    d = _data(spark, root)
    return analytics.price_elasticity(d.receipt_item, d.receipt)


def cluster_stores_by_mix(spark, root):
    d = _data(spark, root)
    return analytics.cluster_stores_by_mix(d.receipt_item, d.receipt, d.product, d.store,
                                           stage=_staged)


def receipt_anomaly_scores(spark, root):
    d = _data(spark, root)
    return analytics.receipt_anomaly_scores(d.receipt, d.receipt_item, d.employee, stage=_staged)



# Streaming -----------------------------------------------------------------

def _stream_run(spark, name: str) -> tuple[str, str]:
    run = Run(spark, name=name)
    return f"{run.root}/sink", f"{run.root}/checkpoint"


def stream_ingest_receipts(spark, root):
    d = _data(spark, root)
    sink, checkpoint = _stream_run(spark, "ingest-stream")
    stream_ingest.start_ingest_stream(d, table_path(root, "basket"), sink,
                                      checkpoint).awaitTermination()
    return stream_ingest.ingested(spark, sink)


def stream_apply_receipt_edits(spark, root):
    d = _data(spark, root)
    sink, checkpoint = _stream_run(spark, "edit-stream")
    stream_edits.start_edit_stream(d.receipt, d.employee, table_path(root, "receipt_edit"),
                                   sink, checkpoint).awaitTermination()
    return stream_edits.write_current(d.receipt, d.receipt_item, sink, Run(spark, name="edited"))


def stream_reject_counts(spark, root):
    d = _data(spark, root)
    sink, checkpoint = _stream_run(spark, "reject-stream")
    stream_windows.start_reject_counts(d, table_path(root, "basket"), sink,
                                       checkpoint).awaitTermination()
    return stream_windows.reject_counts(spark, sink)


def stream_store_sales_windows(spark, root):
    sink, checkpoint = _stream_run(spark, "window-stream")
    stream_windows.start_store_sales_windows(spark, table_path(root, "basket"), sink,
                                             checkpoint).awaitTermination()
    stream_windows.close_open_windows(spark, sink)
    return stream_windows.window_counts(spark, sink)
