"""Offline features: per key, trailing day periods as of a date, in one pass.

``history_range`` keeps the rows a run may use (after the start day, up to and
including the as-of day) with comparisons on the raw time column, so Parquet pushes
them down; on a day-partitioned table it adds a filter on the partition columns so
only partitions that can hold those days are listed and read.  ``keyed_features``
then computes every declared feature in one ``groupBy().agg()``: partial aggregates
are combined before the shuffle, so a key holding a large share of the rows costs one
row per task, not one per event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.features import AnyFeature, aggregate_columns, in_period
from featureflow.functions.packing import pack_features
from featureflow.functions.time import as_date, date_of, day_start

DATE_COLUMNS = ["year", "month", "day"]
# Column that holds each row's UTC date while features are aggregated.
ROW_DAY = "_fs_day_of_row"
_DAY = ROW_DAY


def in_days(as_of: dt.date | str, days: int) -> Column:
    """Inside a custom feature: true for rows in the ``days``-day period ending ``as_of``."""
    return in_period(F.col(ROW_DAY), as_date(as_of), days)


def _dtype(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def history_range(
    df: DataFrame,
    time_col: str,
    start: dt.date | str,
    end: dt.date | str | None,
    partition_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose UTC date is after ``start`` and, unless ``end`` is None, on or before it.

    NULL times are excluded.  ``partition_cols`` (year, month, day) names the table's
    day partitions; they are only used to skip partitions that cannot hold the range.
    Partitions with a NULL value are always read.
    """
    start = as_date(start)
    end = as_date(end) if end is not None else None
    col = F.col(time_col)
    dtype = _dtype(df, time_col)
    if isinstance(dtype, T.TimestampType):
        cond = col >= day_start(start + dt.timedelta(days=1))
        if end is not None:
            cond &= col < day_start(end + dt.timedelta(days=1))
    else:
        day = date_of(col, dtype)
        cond = day > F.lit(start)
        if end is not None:
            cond &= day <= F.lit(end)
    out = df.where(cond)
    if partition_cols:
        y, m, d = partition_cols
        pday = F.make_date(F.col(y), F.col(m), F.col(d))
        pcond = pday > F.lit(start)
        if end is not None:
            pcond &= pday <= F.lit(end)
        out = out.where(pcond | pday.isNull())
    return out


def as_of_stamp(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` of the as-of date."""
    as_of = as_date(as_of)
    return df.withColumns(
        {
            "year": F.lit(as_of.year).cast("int"),
            "month": F.lit(as_of.month).cast("int"),
            "day": F.lit(as_of.day).cast("int"),
        }
    )


def keyed_features(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    as_of: dt.date | str,
    features: Sequence[AnyFeature],
    zero_fill: bool = False,
    map_name: str | None = None,
) -> DataFrame:
    """One row per key: every feature as of ``as_of``, then ``year``, ``month``, ``day``.

    NULL is a key like any other.  With ``map_name`` the features are packed into one
    name-to-double map column of that name.
    """
    as_of = as_date(as_of)
    keys = [key] if isinstance(key, str) else list(key)
    day = date_of(F.col(time_col), _dtype(df, time_col))
    aggs = aggregate_columns(features, F.col(_DAY), as_of, zero_fill=zero_fill)
    out = df.withColumn(_DAY, day).groupBy(*keys).agg(*aggs)
    out = as_of_stamp(out, as_of)
    if map_name:
        out = pack_features(out, keep=keys + DATE_COLUMNS, map_name=map_name)
    return out


def offline_features(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    start: dt.date | str,
    as_of: dt.date | str,
    features: Sequence[AnyFeature],
    bounded: bool = True,
    zero_fill: bool = False,
    map_name: str | None = None,
    partition_cols: Sequence[str] | None = None,
) -> DataFrame:
    """``history_range`` then ``keyed_features``.

    ``bounded=False`` drops the upper date bound, so rows after ``as_of`` count and
    fall in every period; with ``zero_fill=True`` that reproduces the original feature
    store's numbers.
    """
    rows = history_range(df, time_col, start, as_of if bounded else None, partition_cols)
    return keyed_features(rows, key, time_col, as_of, features, zero_fill=zero_fill, map_name=map_name)


def keyed_projection(df: DataFrame) -> DataFrame:
    """Orders that have a customer, as the rows of running per-customer totals."""
    return df.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("key"),
        F.col("order_total_amount").alias("totalAmount"),
        F.col("order_created_at").alias("orderCreatedAt"),
        F.col("fs_ingestion_timestamp"),
    )
