"""Sessions: runs of a key's events separated by an idle gap.

A plain window function over each key would sort all of a hot key's rows in one
task.  Instead rows are first sessionised inside (key, time bucket) groups, which
split a hot key over many tasks.  Only the first and last piece of each bucket can
continue into a neighbouring bucket; those pieces (at most two per key and bucket,
however many events there are) are stitched together in a second, small pass, and the
interior pieces are final as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US_PER_MINUTE = 60_000_000


def sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    amount_col: str,
    gap_minutes: int = 30,
    bucket_hours: int = 1,
) -> DataFrame:
    """One row per key and session.

    A session is a maximal run of a key's rows, in time order, where each row is less
    than ``gap_minutes`` after the previous one.  Columns: ``key``, ``session_start``
    (first time), ``session_end`` (last time plus the gap), ``order_count`` (rows) and
    ``amount_sum`` (sum of non-NULL amounts, NULL if none).  NULL times are ignored.
    """
    gap_us = gap_minutes * _US_PER_MINUTE
    bucket_us = bucket_hours * 60 * _US_PER_MINUTE
    rows = df.where(F.col(time_col).isNotNull()).select(
        F.col(key).alias("k"),
        F.unix_micros(F.col(time_col)).alias("t"),
        F.col(amount_col).cast("double").alias("a"),
    ).withColumn("b", F.floor(F.col("t") / F.lit(bucket_us)))

    in_bucket = Window.partitionBy("k", "b").orderBy("t")
    prev = F.lag("t").over(in_bucket)
    rows = rows.withColumn("new", (prev.isNull() | (F.col("t") - prev >= gap_us)).cast("int"))
    rows = rows.withColumn("sid", F.sum("new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy("k", "b", "sid").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("a").alias("s"),
    )
    pieces = pieces.withColumn("nsid", F.max("sid").over(Window.partitionBy("k", "b")))
    edge = (F.col("sid") == 1) | (F.col("sid") == F.col("nsid"))
    interior = pieces.where(~edge).select("k", "first", "last", "n", "s")

    edges = pieces.where(edge)
    by_key = Window.partitionBy("k").orderBy("first", "b")
    prev_last = F.lag("last").over(by_key)
    edges = edges.withColumn("new", (prev_last.isNull() | (F.col("first") - prev_last >= gap_us)).cast("int"))
    edges = edges.withColumn("gid", F.sum("new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edges.groupBy("k", "gid").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
    ).drop("gid")

    return interior.unionByName(stitched).select(
        F.col("k").alias(key),
        F.timestamp_micros(F.col("first")).alias("session_start"),
        F.timestamp_micros(F.col("last") + F.lit(gap_us)).alias("session_end"),
        F.col("n").cast("long").alias("order_count"),
        F.col("s").alias("amount_sum"),
    )
