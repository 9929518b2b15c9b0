"""Features from stored partial results: one row per key and day instead of one per event.

Sums, counts, minimums and maximums of a day can be combined over any period, whenever the
day's rows arrived.  So a daily run only has to read what landed since the run before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.features import Feature, Op, check_features, in_period
from featureflow.functions.time import date_of

DAY = "fs_date"


def _names(field: str) -> tuple[str, str, str, str]:
    return f"{field}_sum", f"{field}_count", f"{field}_min", f"{field}_max"


def daily_partials(df: DataFrame, key: str, time_col: str, fields: Sequence[str]) -> DataFrame:
    """Per key and UTC day of ``time_col``: sum, count, minimum and maximum of the non-NULL values of each field."""
    aggregates = []
    for field in fields:
        value = F.col(field).cast("double")
        parts = (F.sum(value), F.count(value), F.min(value), F.max(value))
        aggregates += [part.alias(name) for part, name in zip(parts, _names(field))]
    return df.groupBy(key, date_of(F.col(time_col), df.schema[time_col].dataType).alias(DAY)).agg(*aggregates)


def _combined(feature: Feature, as_of: dt.date) -> Column:
    inside = in_period(F.col(DAY), as_of, feature.period_days)
    total, count, least, greatest = (F.when(inside, F.col(name)) for name in _names(feature.field))
    if feature.op is Op.SUM:
        return F.coalesce(F.sum(total), F.lit(0.0))
    if feature.op is Op.MIN:
        return F.min(least)
    if feature.op is Op.MAX:
        return F.max(greatest)
    return F.try_divide(F.sum(total), F.sum(count))


def features_of_partials(partials: DataFrame, key: str, as_of: dt.date, features: Sequence[Feature]) -> DataFrame:
    """One row per key of ``partials``, with the same ``features`` as an aggregate over the events themselves."""
    check_features(features)
    if any(f.period_days is None for f in features):
        raise ValueError("features from partial results need a period")
    return partials.groupBy(key).agg(*[_combined(f, as_of).alias(f.name) for f in features])
