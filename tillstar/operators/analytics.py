"""Basket analytics: sketches, frequent product sets, forecasts, clusters, anomalies.

* Distinct counts and quantiles use Spark's HyperLogLog++ and Greenwald-Khanna
  aggregates, whose per-group state is a fixed-size sketch.
* Frequent product sets come from Spark ML's parallel FP-Growth, which splits
  the work by item groups; it never lists all pairs of a receipt, so a long
  receipt or a product on a tenth of all lines (the carrier bag) costs no
  more than its own prefix in each group.
* Forecasts, store clusters and anomaly scores are aggregates and joins
  over per-series or per-receipt rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.common import distinct_lines, line_net, lines_on_receipts


def approx_distinct_products_per_store(items: DataFrame, receipt: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct products sold per store (HyperLogLog++)."""
    # Copies do not change a distinct count, so lines are not collapsed first.
    lines = items.filter(F.col("product_id").isNotNull()).select("receipt_id", "product_id")
    stores = receipt.filter(F.col("store_id").isNotNull()).select("receipt_id", "store_id")
    return (
        lines.join(stores, "receipt_id")
        .groupBy("store_id")
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products"))
    )


APPROX_DISTINCT_PRODUCTS_PER_STORE_SQL = """
select r.store_id, cast(count(distinct ri.product_id) as double) as distinct_products
from receipt_item ri join receipt r on ri.receipt_id = r.receipt_id
where r.store_id is not null and ri.product_id is not null
group by r.store_id
"""


def approx_receipt_value_quantiles(receipt: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of receipt totals per store."""
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        receipt.filter(F.col("total_price").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select("store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_heavy_hitter_products(items: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products on at least ``threshold`` of all distinct lines, with their counts.

    Counts are exact: a partial aggregate per product before the shuffle
    keeps even a product on a third of all lines to one row per task.
    """
    per_product = distinct_lines(items).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # One row per product of the fixed-size catalogue (plus NULL): the total is cheap.
    total = F.sum("_n").over(Window.partitionBy())
    return (
        per_product.withColumn("_m", total)
        .filter(F.col("product_id").isNotNull()
                & (F.col("_n") >= F.lit(Decimal(str(threshold))) * F.col("_m")))
        .select(
            "product_id",
            F.col("_n").cast("double").alias("est_lines"),
            (F.col("_n") / F.col("_m")).cast("double").alias("share"),
        )
    )


APPROX_HEAVY_HITTER_PRODUCTS_SQL = """
with ri as (select distinct * from receipt_item),
c as (select product_id, count(*) as n from ri group by product_id),
m as (select count(*) as m from ri)
select c.product_id, cast(c.n as double) as est_lines, cast(c.n as double) / m.m as share
from c, m where c.product_id is not null and c.n >= 0.01 * m.m
"""


def receipt_baskets(items: DataFrame, receipt: DataFrame, product: DataFrame) -> DataFrame:
    """One row per existing receipt with lines: the set of known products on it.

    Lines shrink to distinct products per receipt before any join, so a
    receipt brings at most one row per catalogue product to its task however
    many lines it has.
    """
    known = product.select("product_id", F.lit(True).alias("_known"))
    pairs = items.select("receipt_id", "product_id").distinct()
    lines = pairs.join(receipt.select("receipt_id"), "receipt_id").join(known, "product_id", "left")
    return lines.groupBy("receipt_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("_known"), F.col("product_id")))).alias("items")
    )


def _fp_growth(baskets: DataFrame, min_support: float, min_confidence: float = 0.0):
    # Mine slightly below the threshold, then apply it exactly in decimals.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0),
                     minConfidence=min_confidence).fit(baskets)
    return model


def frequent_itemsets(items: DataFrame, receipt: DataFrame, product: DataFrame,
                      min_support: float = 0.01, stage=None) -> DataFrame:
    """All product sets on at least ``min_support`` of receipts with lines.

    ``stage(df, name)``, when given, materializes the product sets of the
    receipts (read by the count and by every FP-Growth pass) and the
    frequent sets, which later uses would otherwise mine again.
    """
    baskets = receipt_baskets(items, receipt, product)
    if stage is not None:
        baskets = stage(baskets, "receipt_baskets")
    n = baskets.count()
    sets = _fp_growth(baskets, min_support).freqItemsets
    out = sets.filter(F.col("freq") >= F.lit(Decimal(str(min_support))) * F.lit(n)).select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.col("freq").cast("bigint").alias("receipts"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )
    return stage(out, "frequent_itemsets") if stage is not None else out


def association_rules(items: DataFrame, receipt: DataFrame, product: DataFrame,
                      min_support: float = 0.01, min_confidence: float = 0.2,
                      stage=None) -> DataFrame:
    """Rules X -> y from the frequent sets, with support, confidence and lift."""
    sets = frequent_itemsets(items, receipt, product, min_support, stage=stage)
    # Frequent sets are few (bounded by the support threshold); rules are derived
    # by joining each set of two or more products to its subsets without one item.
    big = sets.filter(F.size("items") >= 2).select(
        F.col("items").alias("s_items"), F.col("receipts").alias("s_n"),
        F.col("support").alias("s_support"),
    )
    split = big.select("*", F.explode("s_items").alias("consequent")).withColumn(
        "antecedent", F.array_sort(F.array_remove("s_items", F.col("consequent")))
    )
    ante = sets.select(F.col("items").alias("antecedent"), F.col("receipts").alias("x_n"))
    single = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("y_support")
    )
    rules = split.join(ante, "antecedent").join(single, "consequent").withColumn(
        "confidence", (F.col("s_n") / F.col("x_n")).cast("double")
    )
    return rules.filter(F.col("confidence") >= min_confidence).select(
        "antecedent", F.col("consequent").cast("bigint"),
        F.col("s_support").alias("support"), "confidence",
        (F.col("confidence") / F.col("y_support")).alias("lift"),
    )


def product_pair_affinity(items: DataFrame, receipt: DataFrame, product: DataFrame,
                          min_support: float = 0.001, stage=None) -> DataFrame:
    """Pairs of products bought together often: support, confidences and lift."""
    sets = frequent_itemsets(items, receipt, product, min_support, stage=stage)
    pairs = sets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"),
        "receipts", "support",
    )
    single = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("_p"), F.col("receipts").alias("_n"),
        F.col("support").alias("_s"),
    )
    a = single.select(F.col("_p").alias("product_a"), F.col("_n").alias("n_a"),
                      F.col("_s").alias("s_a"))
    b = single.select(F.col("_p").alias("product_b"), F.col("_n").alias("n_b"),
                      F.col("_s").alias("s_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "receipts", "support",
        (F.col("receipts") / F.col("n_a")).cast("double").alias("confidence_ab"),
        (F.col("receipts") / F.col("n_b")).cast("double").alias("confidence_ba"),
        (F.col("support") / (F.col("s_a") * F.col("s_b"))).alias("lift"),
    )


def daily_units(items: DataFrame, receipt: DataFrame, product: DataFrame) -> DataFrame:
    """Units sold per product category, store and day."""
    lines = lines_on_receipts(
        items, receipt.filter(F.col("date_time").isNotNull() & F.col("store_id").isNotNull()),
        "store_id", "date_time",
    ).join(product.select("product_id", "product_category"), "product_id")
    return lines.groupBy("product_category", "store_id", F.to_date("date_time").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )


def forecast_daily_units(items: DataFrame, receipt: DataFrame, product: DataFrame,
                         as_of: dt.date | None = None, horizon_days: int = 28,
                         weeks: int = 8) -> DataFrame:
    """Seasonal forecast of daily units per category and store.

    For each (category, store) series the forecast of a future day is the
    mean units of the same weekday over the ``weeks`` weeks before
    ``as_of`` (by default the day after the last sale), counting days without
    sales as zero.  One row per series that ever sold before ``as_of`` and each
    of the ``horizon_days`` days from then on.
    """
    if as_of is None:
        last = receipt.agg(F.max(F.col("date_time").cast("date"))).first()[0]
        # Without sales there is no series, whatever the day.
        as_of = (last or dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    start = as_of - dt.timedelta(days=7 * weeks)
    sold = daily_units(items, receipt, product).filter(F.col("day") < F.lit(as_of))
    hist = sold.filter(F.col("day") >= F.lit(start))
    profile = hist.groupBy("product_category", "store_id",
                           F.dayofweek("day").alias("dow")).agg(F.sum("units").alias("_u")).alias("p")
    series = sold.select("product_category", "store_id").distinct()
    future = series.select(
        "product_category", "store_id",
        F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon_days - 1))))
        .alias("day"),
    ).withColumn("dow", F.dayofweek("day")).alias("f")
    return (
        future.join(profile, F.col("f.product_category").eqNullSafe(F.col("p.product_category"))
                    & (F.col("f.store_id") == F.col("p.store_id")) & (F.col("f.dow") == F.col("p.dow")),
                    "left")
        .select(
            "f.product_category", "f.store_id", "day",
            (F.coalesce(F.col("_u"), F.lit(0)) / F.lit(weeks)).cast("double")
            .alias("forecast_units"),
        )
    )


def price_elasticity(items: DataFrame, receipt: DataFrame, min_weeks: int = 8,
                     min_spread: float = 1.05) -> DataFrame:
    """How each product's weekly units respond to the price that customers paid.

    Per product and week (from Monday), the price is what was paid per unit,
    in cents.  The elasticity is the slope of the least-squares line of
    ln(units) on ln(price): -2 means that one percent more costs two percent
    of the units.  Products need ``min_weeks`` weeks with a price, and a
    highest price of at least ``min_spread`` times the lowest.
    """
    lines = line_net(lines_on_receipts(
        items.where("product_id is not null and quantity > 0"),
        receipt.where("date_time is not null"), "date_time")).where("net is not null")
    weeks = lines.groupBy("product_id", F.trunc(F.col("date_time").cast("date"), "week").alias("week")).agg(
        F.sum("quantity").cast("decimal(20,0)").alias("units"),
        (F.sum("net") * 1_000_000_000).cast("decimal(38,0)").alias("paid")).where("paid > 0")
    # Whole numbers, so that half a cent always rounds up.
    cents = F.expr("(2 * paid + units * 10000000) div (units * 20000000)")
    priced = weeks.select("product_id", "units", cents.alias("cents")).where("cents > 0")
    price = F.col("cents").cast("decimal(36,0)") * F.lit(Decimal("0.01"))
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.min("cents").alias("low"), F.max("cents").alias("high"),
        F.min(price).cast("decimal(38,2)").alias("low_price"), F.max(price).cast("decimal(38,2)").alias("high_price"),
        F.regr_slope(F.log(F.col("units").cast("double")), F.log(price.cast("double"))).alias("elasticity"),
    ).where((F.col("weeks") >= min_weeks) & (F.col("high") >= F.lit(Decimal(str(min_spread))) * F.col("low"))).select(
        "product_id", "weeks", "low_price", "high_price", "elasticity")


PRICE_ELASTICITY_SQL = """
with ri as (select distinct * from receipt_item),
w as (select ri.product_id, date_trunc('week', r.date_time) as week, sum(ri.quantity) as units,
             sum(coalesce(ri.new_total_price, ri.total_price)) as paid
      from ri join receipt r on ri.receipt_id = r.receipt_id
      where ri.product_id is not null and ri.quantity > 0 and r.date_time is not null
        and coalesce(ri.new_total_price, ri.total_price) is not null
      group by 1, 2),
p as (select *, (2 * cast(paid * 1000000000 as hugeint) + units * 10000000) // (units * 20000000) as cents
      from w where paid > 0)
select product_id, count(*) as weeks, cast(min(cents) * 0.01 as decimal(38,2)) as low_price,
       cast(max(cents) * 0.01 as decimal(38,2)) as high_price,
       regr_slope(ln(units), ln(cents / 100.0)) as elasticity
from p where cents > 0 group by product_id
having count(*) >= 8 and max(cents) * 100 >= min(cents) * 105
"""


def category_mix(items: DataFrame, receipt: DataFrame, product: DataFrame,
                 store: DataFrame) -> tuple[DataFrame, list[str]]:
    """Share of each product category in each store's net sales.

    Returns one column ``share_<i>`` for each category, and the categories in
    that order: as names, two that differ only in case would clash.
    """
    lines = line_net(
        lines_on_receipts(items, receipt.filter(F.col("store_id").isNotNull()), "store_id")
    ).join(product.select("product_id", "product_category"), "product_id").join(
        store.select("store_id"), "store_id", "left_semi"
    )
    per = lines.groupBy("store_id", F.coalesce("product_category", F.lit("(none)")).alias("cat")) \
        .agg(F.sum("net").cast("double").alias("_net"))
    total = F.sum("_net").over(Window.partitionBy("store_id"))
    # A store whose sales and returns cancel out has no shares.
    shares = per.withColumn("share", F.try_divide("_net", total))
    # The category list comes from the fixed-size product master.
    cats = sorted(
        r[0] for r in product.select(
            F.coalesce("product_category", F.lit("(none)"))).distinct().collect()
    )
    wide = shares.groupBy("store_id").pivot("cat", cats).agg(F.first("share"))
    return wide.toDF("store_id", *[f"share_{i}" for i in range(len(cats))]).na.fill(0.0), cats


def cluster_stores_by_mix(items: DataFrame, receipt: DataFrame, product: DataFrame,
                          store: DataFrame, k: int = 4, seed: int = 7,
                          stage=lambda df, name: df) -> DataFrame:
    """Group stores by the category mix of their sales (k-means on category shares).

    A single store is a cluster of its own, and without sales there are none.
    ``stage(df, name)`` may materialize the mix, which is read several times.
    """
    wide, cats = category_mix(items, receipt, product, store)
    wide = stage(wide, "category_mix")
    n = wide.count()
    if n < 2 or k < 2:
        assigned = wide.withColumn("cluster", F.lit(0))
    else:
        vec = VectorAssembler(inputCols=wide.columns[1:], outputCol="features").transform(wide)
        assigned = KMeans(k=min(k, n), seed=seed, featuresCol="features",
                          predictionCol="cluster").fit(vec).transform(vec)
    top = F.array_max(F.array(*[F.struct(F.col(s).alias("s"), F.lit(c).alias("c"))
                                for s, c in zip(wide.columns[1:], cats)]))
    return assigned.select(
        "store_id", F.col("cluster").cast("int"), top["c"].alias("top_category"),
        top["s"].alias("top_share"),
    )


def receipt_features(receipt: DataFrame, items: DataFrame) -> DataFrame:
    lines = line_net(distinct_lines(items))
    per = lines.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("net").cast("double").alias("amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
    )
    return receipt.select("receipt_id", "store_id", "employee_id", "date_time").join(
        per, "receipt_id", "left"
    ).select(
        "receipt_id", "store_id", "employee_id",
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.hour("date_time").cast("double").alias("hour"),
    )


_FEATURES = ("n_lines", "amount", "units", "hour")


def _zscores(df: DataFrame, by: str, tag: str, known: DataFrame | None = None) -> DataFrame:
    """Add z-scores of every feature against the receipt's ``by`` group.

    Receipts without a group (a NULL or, with ``known``, an unknown key)
    score 0 on that side.
    """
    # One row per store or cashier, so the statistics table is small.
    base = df.filter(F.col(by).isNotNull())
    if known is not None:
        base = base.join(known, by, "left_semi")
    stats = base.groupBy(by).agg(
        *[F.avg(f).alias(f"_m_{f}") for f in _FEATURES],
        *[F.stddev_pop(f).alias(f"_s_{f}") for f in _FEATURES],
    )
    out = df.join(stats, by, "left")
    for f in _FEATURES:
        z = (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")
        out = out.withColumn(f"z_{f}_{tag}",
                             F.when(F.col(f"_s_{f}") > 0, z).otherwise(F.lit(0.0)))
    return out.drop(*[c for c in out.columns if c.startswith("_m_") or c.startswith("_s_")])


def receipt_anomaly_scores(receipt: DataFrame, items: DataFrame,
                           employee: DataFrame, stage=lambda df, name: df) -> DataFrame:
    """Score every receipt by how far its size, amount, units and hour are from the norm.

    z-scores against the receipt's store and against its cashier; the score
    is the root mean square of all of them, so 0 is typical and larger is
    rarer.  Receipts without a store or a known cashier score 0 on that side.
    ``stage(df, name)`` may materialize the features, which are read several times.
    """
    feats = stage(receipt_features(receipt, items), "receipt_features")
    known = employee.select("employee_id")
    scored = _zscores(_zscores(feats, "store_id", "store"), "employee_id", "cashier", known)
    zs = [F.col(f"z_{f}_{t}") for f in _FEATURES for t in ("store", "cashier")]
    rms = F.sqrt(sum((z * z for z in zs), F.lit(0.0)) / F.lit(len(zs)))
    return scored.select(
        "receipt_id", "store_id", "employee_id", "n_lines", "amount", "units", "hour",
        *[f"z_{f}_store" for f in _FEATURES], *[f"z_{f}_cashier" for f in _FEATURES],
        rms.alias("score"),
    )
