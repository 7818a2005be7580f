"""Streaming counts in hourly windows.

``store_sales_windows`` counts baskets per store in tumbling hours of sale
time.  A basket counts only if it reached the server within 24 hours of its
window's end.  As a stream, each micro-batch adds its baskets to the windows
that are still open and emits those whose limit an arrival has passed, each
once.  Only arrival time closes windows, so a till whose clock runs ahead
costs no other basket.  Batches carry on the open windows alone: a day's
worth, however long the stream runs.

Reject counts per hour of arrival need the full basket validation, so they
use ``foreachBatch``: each micro-batch validates the requests it sees for
the first time and writes its counts per (window, reason); the report sums
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators import baskets
from tillstar.plans.runs import file_names
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData
from tillstar.streaming.batches import BatchSink, new_requests, start_batches, stream_path

LATENESS = dt.timedelta(hours=24)
_WINDOWS = "store_id bigint, window_start timestamp_ntz, baskets bigint, items bigint"


def store_sales_windows(basket: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Baskets and items per store and hour of sale, dropping very late arrivals."""
    start = F.date_trunc("hour", "date_time").cast("timestamp_ntz")
    n_items = F.when(F.col("items").isNull(), 0).otherwise(F.size("items"))
    on_time = basket.where("date_time is not null").withColumn("window_start", start).where(
        F.col("received_at") <= F.col("window_start") + F.lit(dt.timedelta(hours=1) + lateness))
    return on_time.dropDuplicates(["request_id"]).groupBy("store_id", "window_start").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum(n_items).cast("bigint").alias("items"))


class WindowBatches:
    """The ``foreachBatch`` function that counts baskets and emits closed windows."""

    def __init__(self, sink: BatchSink, lateness: dt.timedelta = LATENESS):
        self.sink, self.lateness = sink, lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sink, batch = self.sink, batch.persist()
        last = batch.agg(F.max("received_at").alias("clock"))
        before, open_ = sink.carried("clock", batch_id), sink.carried("open_window", batch_id)
        if before is not None:
            last = last.union(before).agg(F.max("clock").alias("clock"))
        sink.write(last, "clock", batch_id)
        clock = sink.carried("clock", batch_id + 1).first().clock
        counts = store_sales_windows(batch, self.lateness)
        if open_ is not None:
            counts = counts.unionByName(open_).groupBy("store_id", "window_start").agg(
                F.sum("baskets").alias("baskets"), F.sum("items").alias("items"))
        limit = F.col("window_start") + F.lit(dt.timedelta(hours=1) + self.lateness)
        closed = F.coalesce(limit < F.lit(clock).cast("timestamp_ntz"), F.lit(False))
        sink.write(counts.withColumn("closed", closed), "counted", batch_id)
        counted = sink.carried("counted", batch_id + 1)
        sink.write(counted.where("not closed").drop("closed"), "open_window", batch_id)
        sink.write(counted.where("closed").drop("closed"), "windows", batch_id)
        batch.unpersist()


def _basket_stream(spark, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.BASKET)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def start_store_sales_windows(spark, source: str, sink_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Count baskets as they arrive; table ``windows`` of the sink gets each window once closed."""
    stream = new_requests(_basket_stream(spark, source, max_files_per_trigger))
    return start_batches(stream, WindowBatches(BatchSink(spark, sink_root)), checkpoint, available_now)


def close_open_windows(spark, sink_root: str) -> None:
    """Emit the windows still open at the end of the input.

    They take the place of the next batch.  Should more input arrive after
    all, that batch overwrites them and goes on from the open windows.
    """
    sink = BatchSink(spark, sink_root)
    batches = [int(n.split("=")[1]) for n in file_names(spark, sink.path("open_window")) if "=" in n]
    if batches:
        sink.write(sink.carried("open_window", max(batches) + 1), "windows", max(batches) + 1)


def window_counts(spark, sink_root: str) -> DataFrame:
    """All windows emitted so far."""
    return BatchSink(spark, sink_root).final("windows", _WINDOWS)


class RejectBatches:
    """The ``foreachBatch`` function counting rejected baskets per hour of arrival."""

    def __init__(self, data: SalesData, sink: BatchSink, as_of: dt.datetime | None = None):
        self.data = data
        self.sink = sink
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write(batch.select("request_id", "received_at"), "arrival", batch_id)
        arrivals = self.sink.carried("arrival", batch_id + 1)
        d = self.data
        reasons = baskets.reject_baskets(
            batch, d.master("store"), d.master("employee"), d.master("payment"),
            d.master("product"), self.as_of,
        )
        hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
        counts = reasons.join(arrivals, "request_id").groupBy(
            hour.alias("window_start"), "reason").agg(F.count(F.lit(1)).alias("baskets"))
        self.sink.write(counts, "counts", batch_id)


def start_reject_counts(data: SalesData, source: str, sink_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    stream = new_requests(_basket_stream(data.spark, source, max_files_per_trigger))
    return start_batches(stream, RejectBatches(data, BatchSink(data.spark, sink_root)), checkpoint, available_now)


def reject_counts(spark, sink_root: str) -> DataFrame:
    counts = BatchSink(spark, sink_root).read("counts")
    if counts is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, reason string, baskets bigint")
    return counts.groupBy("window_start", "reason").agg(
        F.sum("baskets").cast("bigint").alias("baskets"))


def reject_counts_batch(basket: DataFrame, store: DataFrame, employee: DataFrame,
                        payment: DataFrame, product: DataFrame,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """The same report over a static table of baskets."""
    first = basket.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    reasons = baskets.reject_baskets(basket, store, employee, payment, product, as_of)
    hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
    return reasons.join(first, "request_id").groupBy(hour.alias("window_start"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"))


# DuckDB statements of the final results of both streams.
STORE_SALES_WINDOWS_SQL = """
with b as (select distinct * from basket where date_time is not null),
w as (select *, date_trunc('hour', date_time) as window_start from b)
select store_id, window_start, cast(count(*) as bigint) as baskets,
       cast(sum(case when items is null then 0 else len(items) end) as bigint) as items
from w where received_at <= window_start + interval 25 hour
group by store_id, window_start
"""

REJECT_COUNTS_SQL = baskets.REJECT_BASKETS_SQL.replace(
    "select request_id, reason from v where reason is not null",
    "select date_trunc('hour', received_at) as window_start, reason, "
    "cast(count(*) as bigint) as baskets from v where reason is not null group by 1, 2",
)
