"""Feature declarations and the aggregate columns they compile to.

A :class:`Feature` is declarative: an operation over a field, optionally restricted to
a trailing period of whole days that ends on the as-of date.  A :class:`CustomFeature`
is any aggregate expression the user writes.  Both compile to plain Spark aggregate
columns, so any number of them, of any mix of periods, run in a single
``groupBy().agg()``: one scan and one shuffle however many periods are asked for.

A row is *in period* for N days as of date E when its UTC date is >= E - (N - 1):
three days as of 12-05 are 12-03, 12-04 and 12-05.
"""

from __future__ import annotations

import datetime as dt
import enum
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class Op(enum.Enum):
    """Operations of declarative features."""

    SUM = "sum"
    MIN = "min"
    MAX = "max"
    MEAN = "mean"
    AVG = "avg"  # a synonym of MEAN


@dataclass(frozen=True)
class Feature:
    """``op`` of ``field`` over the trailing ``period_days`` (all rows when None)."""

    name: str
    field: str
    op: Op
    period_days: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.op, Op):
            object.__setattr__(self, "op", Op(str(self.op).lower()))
        if self.period_days is not None:
            if not isinstance(self.period_days, int) or isinstance(self.period_days, bool):
                raise ValueError(f"{self.name}: a period is a whole number of days")
            if self.period_days < 1:
                raise ValueError(f"{self.name}: a period must be at least one day")


@dataclass(frozen=True)
class CustomFeature:
    """Any aggregate expression, as a Column or SQL text; no period is added to it."""

    name: str
    expression: Column | str

    def column(self) -> Column:
        expr = F.expr(self.expression) if isinstance(self.expression, str) else self.expression
        return expr.alias(self.name)


AnyFeature = Feature | CustomFeature


def in_period(day: Column, as_of: dt.date, days: int) -> Column:
    """True for rows whose date lies in the ``days``-day period ending on ``as_of``."""
    return day >= F.lit(as_of - dt.timedelta(days=days - 1))


def check_features(features: Sequence[AnyFeature]) -> None:
    """Reject an empty feature list and duplicate feature names."""
    if not features:
        raise ValueError("at least one feature is required")
    names = [f.name for f in features]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"duplicate feature names: {dupes}")


def _reduce(op: Op, value: Column, periodic: bool) -> Column:
    if op is Op.SUM:
        return F.coalesce(F.sum(value), F.lit(0.0)) if periodic else F.sum(value)
    if op is Op.MIN:
        return F.min(value)
    if op is Op.MAX:
        return F.max(value)
    return F.avg(value)


def aggregate_columns(
    features: Sequence[AnyFeature],
    day: Column | None = None,
    as_of: dt.date | None = None,
    zero_fill: bool = False,
) -> list[Column]:
    """Aggregate columns for ``features``.

    ``day`` is the row's UTC date and ``as_of`` the period end; without them periods
    are ignored (the online form).  By default rows outside a feature's period are
    skipped, and a period sum is 0.0 when no row is in period (a period-free sum is
    NULL when every value is NULL).  ``zero_fill=True`` makes them contribute 0.0 instead, which dilutes
    averages and pulls minimums and maximums towards zero; that is the formula of the
    original feature store, kept for reproducing its numbers.
    """
    check_features(features)
    out = []
    for f in features:
        if isinstance(f, CustomFeature):
            out.append(f.column())
            continue
        value = F.col(f.field).cast("double")
        periodic = f.period_days is not None and day is not None and as_of is not None
        if periodic:
            value = F.when(in_period(day, as_of, f.period_days), value)
            if zero_fill:
                value = value.otherwise(F.lit(0.0))
        out.append(_reduce(f.op, value, periodic).alias(f.name))
    return out
