"""Daily health of a topic: volume, lost and unreadable records, and delays.

Nothing needs all records of a day in one task: lost offsets are found within blocks of
offsets and between neighbouring blocks, and delays are counted by value, then by second, so
that quantiles only look at the second they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureflow.functions.feeds import Feed
from featureflow.functions.time import parse_event_time, utc_date
from featureflow.operators.ingest import payload_struct

_BLOCK = 1_000_000
_SECOND = 1_000_000


def checked_records(records: DataFrame, f: Feed) -> DataFrame:
    """One short row per record, copies dropped: its place and day, what is wrong with it, and its delay in microseconds."""
    text = F.col("value").cast("string")
    # The array around it makes sure that the text is parsed once.
    parsed = records.select("partition", "offset", "timestamp", text.isNull().alias("tombstone"), F.explode(F.array(payload_struct(text, f))).alias("p"))
    at = parse_event_time(F.col("p")[f.time_field])
    rows = parsed.select(
        "partition", "offset", utc_date(F.col("timestamp")).alias("day"), "tombstone",
        (~F.col("tombstone") & F.col("p").isNull()).alias("unreadable"),
        (F.col("p").isNotNull() & at.isNull()).alias("no_time"),
        (F.unix_micros("timestamp") - F.unix_micros(at)).alias("delay"),
    )
    return rows.dropDuplicates(["partition", "offset"])


def lost_offsets(rows: DataFrame) -> DataFrame:
    """(day, lost): offsets missing before a record of that day in its partition."""
    rows = rows.select("partition", "offset", "day", F.floor(F.col("offset") / _BLOCK).alias("block"))
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    gaps = rows.select("day", (F.col("offset") - F.lag("offset").over(inside) - 1).alias("lost"))
    edges = rows.groupBy("partition", "block").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.min_by("day", "offset").alias("day"))
    before = F.lag("high").over(Window.partitionBy("partition").orderBy("block"))
    gaps = gaps.union(edges.select("day", (F.col("low") - before - 1).alias("lost")))
    return gaps.groupBy("day").agg(F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))


def delay_quantiles(rows: DataFrame) -> DataFrame:
    """(day, delay_median, delay_p99, delay_max) in seconds, exactly."""
    values = rows.where("delay IS NOT NULL").groupBy("day", "delay").agg(F.count("*").alias("n"))
    values = values.withColumn("second", F.floor(F.col("delay") / _SECOND))
    seconds = values.groupBy("day", "second").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("day").orderBy("second")
    seconds = seconds.select(
        "day", "second", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("day")).alias("total"), F.col("n").alias("inside"),
    )
    ranks = {"low": "(total + 1) div 2", "high": "total div 2 + 1", "p99": "(99 * total + 99) div 100", "last": "total"}
    wanted = " OR ".join(f"({rank}) > before AND ({rank}) <= before + inside" for rank in ranks.values())
    found = values.join(seconds.where(wanted), ["day", "second"])
    place = F.col("before") + F.sum("n").over(Window.partitionBy("day", "second").orderBy("delay"))
    found = found.withColumn("place", place)
    at = {name: F.min(F.when(F.col("place") >= F.expr(rank), F.col("delay"))) for name, rank in ranks.items()}
    return found.groupBy("day").agg(
        ((at["low"] + at["high"]) / (2 * _SECOND)).alias("delay_median"), (at["p99"] / _SECOND).alias("delay_p99"), (at["last"] / _SECOND).alias("delay_max"),
    )


def topic_health(records: DataFrame, f: Feed) -> DataFrame:
    """One row per UTC day of broker time with a record of the topic."""
    rows = checked_records(records, f)
    counts = rows.groupBy("day").agg(
        F.count("*").alias("records"), *[F.count_if(c).alias(f"{c}s" if c == "tombstone" else c) for c in ("tombstone", "unreadable", "no_time")]
    )
    return counts.join(lost_offsets(rows), "day").join(delay_quantiles(rows), "day", "left").select(
        F.lit(f.name).alias("feed"), "day", "records", "lost", "tombstones", "unreadable", "no_time", "delay_median", "delay_p99", "delay_max"
    )
