"""Turning topic records into typed event-table rows.

The steps are plain projections, so Spark fuses them into one stage with no shuffle:
decode the envelope, parse the JSON payload by the feed's schema (one ``from_json``
call), parse embedded JSON columns, parse event time, add UTC calendar parts and the
ingestion stamp.  A bad message never stops the job: unreadable JSON gives NULL
fields and unreadable times give NULL, and such rows land in the NULL partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.feeds import Feed, feed
from featureflow.functions.time import instant, parse_event_time, utc_calendar

CALENDAR = ["fs_year", "fs_month", "fs_day", "fs_hour", "fs_minute"]
STAMP = "fs_ingestion_timestamp"
# Fields of the object that record texts are parsed in.
_VALUE, _END = "fs_value", "fs_end_of_value"


def decode_envelope(df: DataFrame) -> DataFrame:
    """Record key and value bytes as UTF-8 text; other envelope fields are dropped."""
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def payload_struct(value: Column, f: Feed) -> Column:
    """The record value parsed by the feed's schema (NULL fields when unreadable)."""
    return one_json_value(value.cast("string"), f.schema)


def one_json_value(text: Column, kind: T.DataType) -> Column:
    """``text`` parsed as exactly one JSON value of ``kind``, else NULL.

    Spark's parser stops after the first value, so trailing text and further values would
    pass.  Here the value is a field of an object whose last field must be reached too.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    framed = T.StructType([T.StructField(_VALUE, kind), T.StructField(_END, T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit(f'{{"{_VALUE}":'), text, F.lit(f',"{_END}":1}}')), framed, strict)
    # The one-element array around it makes sure that the text is parsed once.
    return F.get(F.filter(F.array(parsed), lambda v: v[_END] == 1), F.lit(0))[_VALUE]


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace ``columns``, each evaluated once per row.

    Catalyst pushes a later filter below the projection that computes a column and
    substitutes the expression into it, so a filter on three payload fields would parse
    the JSON three more times.  Emitting the row through a one-element generator keeps
    the computed values as plain columns: filters stay above it and read them.
    """
    fields = [columns.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns]
    fields += [e.alias(n) for n, e in columns.items() if n not in df.columns]
    return df.select(F.inline(F.array(F.struct(*fields))))


def decode_payload(
    df: DataFrame, f: Feed | str, keep: list[str] | None = None, parse_once: bool = False
) -> DataFrame:
    """``key`` plus one column per payload field; a malformed message gives NULL fields.

    ``keep`` names envelope columns to carry along (for example ``partition`` and
    ``offset`` for tie-breaking or quarantine).  With ``parse_once`` the JSON is parsed
    once per record even when later filters test payload fields (see
    :func:`materialize`); without later filters the plain projection is cheaper.
    """
    f = feed(f) if isinstance(f, str) else f
    rows = df.select(F.col("key").cast("string").alias("key"), F.col("value"), *[F.col(c) for c in (keep or [])])
    payload = payload_struct(F.col("value"), f)
    parsed = materialize(rows, {"_payload": payload}) if parse_once else rows.withColumn("_payload", payload)
    return parsed.select("key", "_payload.*", *(keep or []))


def decode_nested(df: DataFrame, f: Feed | str) -> DataFrame:
    """Replace each embedded JSON text column of the feed with its nested value, in place."""
    f = feed(f) if isinstance(f, str) else f
    if not f.nested:
        return df
    return df.withColumns({c: one_json_value(F.col(c), t) for c, t in f.nested.items()})


def with_event_time(df: DataFrame, column: str) -> DataFrame:
    """Replace event-time text with a UTC timestamp; unreadable forms give NULL."""
    return df.withColumn(column, parse_event_time(F.col(column)))


def with_calendar(df: DataFrame, column: str, minute: bool = True) -> DataFrame:
    """Add the UTC calendar parts ``fs_year`` .. ``fs_minute`` of ``column``."""
    return df.withColumns(utc_calendar(F.col(column), minute=minute))


def with_ingestion_stamp(df: DataFrame, fixed: dt.datetime | str | None = None) -> DataFrame:
    """Add ``fs_ingestion_timestamp``: the micro-batch's processing time, or ``fixed``."""
    stamp = instant(fixed) if fixed is not None else F.current_timestamp()
    return df.withColumn(STAMP, stamp)


def type_payload(
    rows: DataFrame,
    feed_name: str,
    fixed_stamp: dt.datetime | str | None = None,
    keep: list[str] | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Decoded payload rows to event-table rows: nested JSON, event time, calendar, stamp."""
    f = feed(feed_name)
    parsed = {c: one_json_value(F.col(c), t) for c, t in f.nested.items()}
    parsed[f.time_field] = parse_event_time(F.col(f.time_field))
    rows = materialize(rows, parsed) if parse_once else rows.withColumns(parsed)
    rows = with_calendar(rows, f.time_field)
    rows = with_ingestion_stamp(rows, fixed_stamp)
    payload = [fld.name for fld in f.schema.fields]
    return rows.select("key", *payload, *CALENDAR, STAMP, *(keep or []))


def ingest(
    df: DataFrame,
    feed_name: str,
    fixed_stamp: dt.datetime | str | None = None,
    keep: list[str] | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Topic records of ``feed_name`` to typed event-table rows.

    Columns: ``key``, the payload fields in schema order (embedded JSON parsed, event
    time a timestamp), ``fs_year`` .. ``fs_minute`` and ``fs_ingestion_timestamp``, then
    any ``keep`` envelope columns.  Pass ``parse_once=True`` when the rows are filtered
    on payload fields afterwards, so the filters do not parse the JSON again.
    """
    rows = decode_payload(df, feed_name, keep=keep, parse_once=parse_once)
    return type_payload(rows, feed_name, fixed_stamp, keep, parse_once=parse_once)


# Quarantine reasons, in the order they are tested.
REASONS = ["unreadable", "no_time", "no_customer", "no_amount", "no_order"]


def order_rejection_reason(value: Column, parsed: Column, created_at: Column) -> Column:
    """Why an order record is unusable, or NULL when it is fine.

    ``value`` is the record text, ``parsed`` the payload struct and ``created_at`` the
    parsed event time.  A record is unreadable unless its text is one JSON object.
    """
    return (
        F.when(value.isNull() | parsed.isNull(), "unreadable")
        .when(created_at.isNull(), "no_time")
        .when(parsed["customer_id"].isNull(), "no_customer")
        .when(parsed["order_total_amount"].isNull(), "no_amount")
        .when(parsed["order_id"].isNull(), "no_order")
    )
