"""Reading quarantined order records again, whose time or amount was only written in another form."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.feeds import feed
from featureflow.operators.ingest import (
    CALENDAR,
    STAMP,
    materialize,
    one_json_value,
    order_rejection_reason,
    payload_struct,
    with_calendar,
    with_ingestion_stamp,
)

# Date, "T" or a space, time, up to six fraction digits, then "Z" or an offset.
OTHER_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
MILLIS_REGEX = r"^\d{13}\z"
JSON_NUMBER_REGEX = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def any_event_time(text: Column) -> Column:
    """Event time as date and time with "Z" or an offset, or as milliseconds since 1970; else NULL."""
    return (
        F.when(text.rlike(MILLIS_REGEX), F.timestamp_millis(text.try_cast("long")))
        .when(text.rlike(OTHER_TIME_REGEX), text.try_cast("timestamp"))
    )


def reread_orders(quarantine: DataFrame) -> DataFrame:
    """Quarantined order records with ``_order``, the payload after repair, and ``open_reason``, why it is still unusable.

    ``open_reason`` is NULL where nothing is wrong any more.
    """
    f = feed("order-events")
    as_text = T.StructType([T.StructField(x.name, T.StringType()) for x in f.schema.fields])
    rows = materialize(quarantine, {"_text": payload_struct(F.col("value"), replace(f, schema=as_text))})
    amount = F.col("_text.order_total_amount")
    order = F.col("_text").withField(f.time_field, any_event_time(F.col(f"_text.{f.time_field}")))
    order = order.withField("order_total_amount", F.when(amount.rlike(JSON_NUMBER_REGEX), amount.try_cast("double")))
    rows = materialize(rows, {"_order": order}).drop("_text")
    reason = order_rejection_reason(F.col("value"), F.col("_order"), F.col(f"_order.{f.time_field}"))
    return rows.withColumn("open_reason", reason)


def repaired_events(reread: DataFrame, keep: list[str]) -> DataFrame:
    """The event-table rows of the records that :func:`reread_orders` repaired, with ``keep`` columns."""
    f = feed("order-events")
    rows = reread.where(F.col("open_reason").isNull()).select("key", "_order.*", *keep)
    rows = rows.withColumns({c: one_json_value(F.col(c), t) for c, t in f.nested.items()})
    rows = with_ingestion_stamp(with_calendar(rows, f.time_field))
    return rows.select("key", *f.schema.names, *CALENDAR, STAMP, *keep)
