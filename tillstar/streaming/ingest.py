"""Continuous ingestion of till baskets.

Baskets arrive as Parquet files in a landing folder and are read with the
file stream source in arrival order.  Each micro-batch runs the batch
ingestion on the requests it has not seen before, numbering receipts and
lines after every id handed out so far, and writes headers, lines, rejects
and the accepted list as that batch's outputs (see ``batches``).  Re-sent
copies are dropped by the stream's keyed state; late baskets are recorded
like any other.  The result
over a whole input equals the batch ingestion except for the receipt ids,
which follow arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators import baskets
from tillstar.sources import schemas
from tillstar.sources.tables import SalesData
from tillstar.streaming.batches import BatchSink, new_requests, start_batches, stream_path

ACCEPTED = "accepted"


class IngestBatches:
    """The ``foreachBatch`` function of the ingestion stream."""

    def __init__(self, data: SalesData, sink: BatchSink, as_of: dt.datetime | None = None):
        self.data = data
        self.sink = sink
        self.as_of = as_of
        self.base_ids = baskets.next_ids(data.table("receipt"), data.table("receipt_item"))

    def _next_ids(self, batch_id: int) -> tuple[int, int]:
        taken = self.sink.carried("next_ids", batch_id)
        return self.base_ids if taken is None else tuple(taken.first())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first_receipt, first_line = self._next_ids(batch_id)
        d = self.data

        def stage(df: DataFrame, name: str) -> DataFrame:
            self.sink.write(df, f"staging_{name}", batch_id)
            return self.sink.read(f"staging_{name}", upto=batch_id).filter(
                F.col("batch_id") == batch_id).drop("batch_id")

        out = baskets.ingest_receipts(
            batch, d.master("store"), d.master("employee"), d.master("payment"),
            d.master("product"), d.master("promotion"), first_receipt_id=first_receipt,
            first_line_id=first_line, as_of=self.as_of, stage=stage,
        )
        self.sink.write(out.accepted, ACCEPTED, batch_id)
        self.sink.write(out.receipts, "receipt", batch_id)
        self.sink.write(out.lines, "receipt_item", batch_id)
        self.sink.write(out.rejects, "rejects", batch_id)
        accepted = self.sink.read(ACCEPTED, upto=batch_id).filter(F.col("batch_id") == batch_id)
        used = accepted.agg(F.count(F.lit(1)).alias("n"), F.sum("n_lines").alias("lines")).first()
        self.sink.write(
            batch.sparkSession.createDataFrame(
                [(first_receipt + int(used["n"]), first_line + int(used["lines"] or 0))],
                "next_receipt_id bigint, next_line_id bigint",
            ),
            "next_ids", batch_id,
        )


def start_ingest_stream(data: SalesData, source: str, sink_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        as_of: dt.datetime | None = None) -> StreamingQuery:
    """Start recording baskets from ``source`` into ``sink_root``."""
    spark = data.spark
    reader = spark.readStream.schema(schemas.BASKET)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, source))
    return start_batches(new_requests(stream), IngestBatches(data, BatchSink(spark, sink_root), as_of),
                         checkpoint, available_now)


def ingested(spark, sink_root: str) -> DataFrame:
    """Accepted requests recorded by the stream so far."""
    return BatchSink(spark, sink_root).final(ACCEPTED).select(
        "request_id", "receipt_id", "store_id", "employee_id", "payment_id", "date_time",
        "total_price", "n_lines",
    )
