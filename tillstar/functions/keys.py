"""Deterministic, dense key assignment that scales past one partition.

A global ``row_number()`` needs a single partition and
``monotonically_increasing_id`` changes with partitioning.  For large tables
we instead cut the ordering key into ranges at approximate quantiles, count
each range, take a running sum of the counts (one row per range, so tiny),
and number rows within their range.  Ranges are a fixed function of the key,
so the result does not depend on file order, partitioning or re-execution.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_key_range"
# Bytes of stored input for one partition; in memory, rows take some twenty times as much.
PARTITION_BYTES = 4 << 20


def _ranges(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """Tag each row with the quantile range of its key (monotone in the key)."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (10 * buckets)) if probs else []
    inner = sorted(set(float(c) for c in cuts)) or [0.0]  # Bucketizer needs 3+ splits
    splits = [float("-inf")] + inner + [float("inf")]
    tagged = df.withColumn("_key_double", F.col(order_col).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_key_double", outputCol=_BUCKET,
                   handleInvalid="keep")
        .transform(tagged)
        # A whole number: Spark normalises a floating-point key before grouping by it, and would
        # shuffle the rows a second time for that.
        .withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
        .drop("_key_double")
    )


def number_rows(df: DataFrame, order_col: str, rank_col: str | None = None,
                weight_col: str | None = None, before_col: str | None = None,
                start: int = 1, buckets: int = 1, unique: bool = False) -> DataFrame:
    """Add a dense rank and/or an exclusive running sum, both ordered by ``order_col``.

    ``rank_col`` = ``start - 1`` + dense rank of ``order_col`` ascending.
    ``before_col`` = sum of ``weight_col`` over rows with a smaller
    ``order_col`` (which must then be unique).  ``buckets=1`` uses one
    window and suits inputs of bounded size such as master tables; larger
    inputs are numbered in ``buckets`` key ranges in parallel, and both
    columns come from the same pass.  ``unique=True`` states that no two
    rows share ``order_col``; each range is then sized by a plain count,
    which combines map-side, instead of a distinct count that shuffles
    every key.
    """
    order = F.col(order_col).asc()
    exclusive = (Window.unboundedPreceding, -1)
    weight = F.col(weight_col) if weight_col else F.lit(0)
    if buckets <= 1:
        out = df
        if rank_col:
            out = out.withColumn(
                rank_col, (F.dense_rank().over(Window.orderBy(order)) + (start - 1)).cast("bigint")
            )
        if before_col:
            w = Window.orderBy(order).rowsBetween(*exclusive)
            out = out.withColumn(before_col, F.coalesce(F.sum(weight).over(w), F.lit(0))
                                 .cast("bigint"))
        return out
    # Ranges keep their number when they are shuffled, so that no task holds many of them.
    tagged = _ranges(df, order_col, buckets)
    n_keys = F.count(order_col) if unique else F.count_distinct(order_col)
    sizes = tagged.groupBy(_BUCKET).agg(n_keys.alias("_n"), F.sum(weight).alias("_w"))
    over_ranges = Window.orderBy(_BUCKET).rowsBetween(*exclusive)
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(over_ranges), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_w").over(over_ranges), F.lit(0)).alias("_weight_offset"),
    )
    within = Window.partitionBy(_BUCKET).orderBy(order)
    out = (
        tagged.repartition(buckets, _BUCKET).withColumn("_rank", F.dense_rank().over(within))
        .withColumn("_before", F.coalesce(F.sum(weight).over(within.rowsBetween(*exclusive)),
                                          F.lit(0)))
        # One row per key range: the offset table is as small as ``buckets``.
        .join(F.broadcast(offsets), _BUCKET)
    )
    if rank_col:
        out = out.withColumn(
            rank_col, (F.col("_rank_offset") + F.col("_rank") + (start - 1)).cast("bigint")
        )
    if before_col:
        out = out.withColumn(before_col, (F.col("_weight_offset") + F.col("_before"))
                             .cast("bigint"))
    return out.drop(_BUCKET, "_rank", "_before", "_rank_offset", "_weight_offset")


def assign_keys(df: DataFrame, order_col: str, out_col: str, start: int = 1,
                buckets: int = 1, unique: bool = False) -> DataFrame:
    """Add ``out_col`` = ``start - 1`` + dense rank of ``order_col`` ascending."""
    return number_rows(df, order_col, rank_col=out_col, start=start, buckets=buckets,
                       unique=unique)


def prefix_offsets(df: DataFrame, order_col: str, weight_col: str, out_col: str,
                   buckets: int = 1) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over rows with a smaller ``order_col``.

    Used to hand out consecutive line ids to many receipts at once: a
    receipt's first line id is the running count of lines before it.
    """
    return number_rows(df, order_col, weight_col=weight_col, before_col=out_col,
                       buckets=buckets, unique=True)


def _stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; rows that come from elsewhere count as none."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    plans = [leaves.apply(i) for i in range(leaves.size())]
    # Checkpointed rows carry an estimate that multiplies the sizes of joined tables.
    sizes = [p.stats().sizeInBytes() for p in plans if p.getClass().getSimpleName() != "LogicalRDD"]
    return sum(s for s in sizes if s < 1 << 60)  # Spark gives an unknown size as a huge one


def default_buckets(df: DataFrame) -> int:
    """As many partitions as the session sets, and more for large inputs, so that each stays small."""
    session = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(session, -(-_stored_bytes(df) // PARTITION_BYTES))


_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_within(df: DataFrame, group_col: str, order_cols: str | list[str],
                  out_col: str) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group by ``order_cols``.

    ``order_cols`` must be unique within a group, and ``group_col`` a non-NULL
    bigint.  Unlike a window per group, a group holding a large share of all
    rows is not gathered into one task: rows are range-partitioned on group
    and order (sampled bounds split a large group), written to the shared
    folder and numbered per group within their partition.  Only the
    first group of a partition can have begun in an earlier one; its offset,
    one row per partition, is all that is carried over.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else order_cols
    from tillstar.sources.tables import new_run_dir

    # Positions hold only for the partitioning that produced them: materialize them once.
    partitions = default_buckets(df)
    ranged = (
        df.repartitionByRange(partitions, group_col, *order_cols)
        .sortWithinPartitions(group_col, *order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    )
    path = new_run_dir(df.sparkSession, "numbered")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    place = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    # The complement turns the order around, so the minimum is where the last group begins.
    edges = ranged.groupBy("_part").agg(
        F.min(group_col).alias("_first"), F.max(place).alias("_end"),
        F.min(F.struct(F.bitwise_not(group_col).alias("g"), place.alias("at"))).alias("_last"),
    ).select("_part", "_first", F.bitwise_not("_last.g").alias("_group"),
             (F.col("_end") - F.col("_last.at") + 1).alias("_rows"))
    before = edges.select(F.col("_part").alias("_earlier"), "_group", "_rows")
    carried = edges.select("_part", "_first").join(
        before, (F.col("_first") == F.col("_group")) & (F.col("_earlier") < F.col("_part"))
    ).groupBy("_part", F.col("_first").alias(group_col)).agg(F.sum("_rows").alias("_carried"))
    own = F.row_number().over(Window.partitionBy("_part", group_col).orderBy("_mid"))
    # At most one row per partition.
    return ranged.repartition(partitions, "_part", group_col).withColumn("_own", own).join(
        F.broadcast(carried), ["_part", group_col], "left"
    ).withColumn(out_col, (F.col("_own") + F.coalesce("_carried", F.lit(0))).cast("int")).select(
        *df.columns, out_col)
