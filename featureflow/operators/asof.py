"""Joining events with what was known at their time: versions, trailing features, lateness.

None of these sorts all events of a key in one task.  Versions are matched per key and
day, trailing features come from daily totals, and the watermark report orders one row
per landing time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.functions.time import utc_date

_MICROS_PER_MINUTE = 60_000_000


def versions_as_of(
    events: DataFrame,
    versions: DataFrame,
    event_key: str,
    event_time: str,
    version_key: str,
    version_time: str,
    tie_order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Every event with ``columns`` of its key's latest version at or before the event.

    The added columns are ``columns`` and ``_since``, the version's time; all are NULL for
    events without a version, key or time.  Versions of one key and time are settled by
    the greatest ``tie_order``.  Each key and day with events gets the version in force
    when the day began plus those made during it, so events join on key and day: a key
    with many events is spread over its days, and a skewed day can still be split.
    """
    value = F.struct(F.col(version_time).alias("_since"), *[F.col(c) for c in columns])
    made = (
        versions.where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull())
        .groupBy(F.col(version_key).alias("_k"), F.col(version_time).alias("_t"))
        .agg(F.max_by(value, F.struct(*[F.col(c) for c in tie_order])).alias("_v"))
    )
    by_key = Window.partitionBy("_k").orderBy("_t")
    made = made.select("_k", "_t", F.lead("_t").over(by_key).alias("_until"), "_v")
    timed = events.where(F.col(event_key).isNotNull() & F.col(event_time).isNotNull())
    days = timed.select(F.col(event_key).alias("_k"), utc_date(F.col(event_time)).alias("_day")).distinct()
    in_force = F.struct("_until", "_v")
    marks = made.select("_k", "_t", F.lit(1).alias("_made"), in_force.alias("_f")).unionByName(
        days.select("_k", _midnight(F.col("_day")).alias("_t"), F.lit(0).alias("_made")), allowMissingColumns=True
    )
    # A version made at midnight sorts after the day's mark, so it isn't taken twice.
    before = Window.partitionBy("_k").orderBy("_t", "_made").rowsBetween(Window.unboundedPreceding, 0)
    slots = (
        marks.withColumn("_f", F.last("_f", ignorenulls=True).over(before))
        .where(F.col("_f").isNotNull())
        .select("_k", utc_date(F.col("_t")).alias("_day"), "_f._until", "_f._v")
    )
    day, time = utc_date(F.col(event_time)), F.col(event_time)
    matched = events.join(
        slots,
        (F.col(event_key) == F.col("_k"))
        & (day == F.col("_day"))
        & (time >= F.col("_v._since"))
        & (F.col("_until").isNull() | (time < F.col("_until"))),
        "left",
    )
    return matched.select(*events.columns, *[F.col(f"_v.{c}").alias(c) for c in columns], F.col("_v._since"))


def _midnight(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def trailing_totals_as_of(
    wanted: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    time_col: str,
    landed_col: str,
    amount_col: str,
    period_days: int,
) -> DataFrame:
    """Per distinct ``key`` and ``day`` of ``wanted``: totals of the ``period_days`` days before it.

    Only rows of ``history`` that had landed before the day began count.  Columns: ``key``,
    ``day``, ``orders``, ``amount_sum`` (NULL without amounts) and ``amounts``; pairs
    without a counted row are absent.  History is reduced to one row per key, event day
    and first day that may use it, before it meets the wanted days.
    """
    happened = utc_date(F.col(time_col))
    usable = F.date_add(F.greatest(happened, utc_date(F.col(landed_col))), 1)
    totals = (
        history.where(F.col(key).isNotNull() & F.col(time_col).isNotNull() & F.col(landed_col).isNotNull())
        .groupBy(F.col(key).alias("_k"), happened.alias("_d"), usable.alias("_from"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(amount_col).alias("_s"), F.count(amount_col).alias("_c"))
    )
    days = wanted.where(F.col(key).isNotNull()).select(key, day).distinct()
    inside = (F.col(day) >= F.col("_from")) & (F.col(day) <= F.date_add(F.col("_d"), period_days))
    return (
        days.join(totals, (F.col(key) == F.col("_k")) & inside)
        .groupBy(key, day)
        .agg(F.sum("_n").alias("orders"), F.sum("_s").alias("amount_sum"), F.sum("_c").alias("amounts"))
    )


def late_rows_by_delay(
    df: DataFrame, time_col: str, landed_col: str, amount_col: str, delays: Sequence[dt.timedelta]
) -> DataFrame:
    """Per watermark delay, how many rows would have been late, and their amount.

    A row's lag is how far it is behind the latest event time that landed strictly before
    it.  That maximum is first taken per landing time, then per minute of landing, so the
    only ordering without a key runs over one row per minute.
    """
    rows = df.where(F.col(time_col).isNotNull()).select(
        F.unix_micros(time_col).alias("_t"),
        F.unix_micros(landed_col).alias("_l"),
        F.col(amount_col).alias("_a"),
    )
    minute = F.floor(F.col("_l") / F.lit(_MICROS_PER_MINUTE))
    landings = rows.groupBy("_l").agg(F.max("_t").alias("_top")).withColumn("_m", minute)
    earlier = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    minutes = landings.groupBy("_m").agg(F.max("_top").alias("_top"))
    minutes = minutes.select("_m", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy("_m").orderBy("_l").rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        landings.withColumn("_within", F.max("_top").over(within))
        .join(minutes, "_m")
        .select("_l", F.greatest("_before", "_within").alias("_seen"))
    )
    lag = F.col("_seen") - F.col("_t")
    counts = [F.count(F.lit(1)).alias("row_count")]
    for i, delay in enumerate(delays):
        late = lag > F.lit(delay // dt.timedelta(microseconds=1))
        counts += [
            F.count_if(late).alias(f"_n{i}"),
            F.coalesce(F.sum(F.when(late, F.col("_a"))), F.lit(0.0)).alias(f"_s{i}"),
        ]
    report = F.array(
        *[
            F.struct(
                F.lit(int(delay.total_seconds())).cast("long").alias("delay_seconds"),
                F.col("row_count"),
                F.col(f"_n{i}").alias("late_rows"),
                F.when(F.col("row_count") > 0, F.col(f"_n{i}") / F.col("row_count")).alias("late_share"),
                F.col(f"_s{i}").alias("late_amount"),
            )
            for i, delay in enumerate(delays)
        ]
    )
    return rows.join(seen, "_l", "left").agg(*counts).select(F.inline(report))
