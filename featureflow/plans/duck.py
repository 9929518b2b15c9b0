"""SQL text pieces for checking the topic jobs with DuckDB over the same tables.

They restate the feed rules in DuckDB's JSON functions: a record is read only if its
value is one JSON object; text fields keep their text (other JSON values their JSON
text); numeric fields take JSON numbers only; event time takes only the
``yyyy-MM-ddTHH:mm:ss.S{1,3}Z`` form, as UTC.
"""

from __future__ import annotations

from featureflow.functions.feeds import feed

_TIME_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,3}Z"


def utc_time(text: str) -> str:
    """Event-time text to a naive UTC timestamp, NULL unless in the feed's form."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{_TIME_REGEX}') THEN "
        f"try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S') + "
        f"to_microseconds(CAST(rpad(regexp_extract({text}, '\\.(\\d+)Z', 1), 6, '0') AS BIGINT)) END"
    )


def json_object(text: str) -> str:
    """``text`` if it is one JSON object, else NULL (never an error)."""
    return f"CASE WHEN json_valid({text}) THEN (CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END) END"


def _field(name: str, sql_type: str) -> str:
    path = f"'$.\"{name}\"'"
    if sql_type == "DOUBLE":
        return (
            f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}"
        )
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) = 'NULL' THEN NULL ELSE CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}"
    )


def payload_sql(feed_name: str, table: str, envelope: str = "") -> str:
    """One row per record of ``table``: ``key``, the payload fields, then ``envelope`` columns."""
    f = feed(feed_name)
    fields = ", ".join(
        _field(x.name, "DOUBLE" if x.dataType.simpleString() == "double" else "VARCHAR") for x in f.schema.fields
    )
    extra = f", {envelope}" if envelope else ""
    return (
        f"SELECT decode(key) AS key, {fields}{extra} FROM ("
        f"SELECT *, {json_object('decode(value)')} AS j FROM {table})"
    )


def typed_sql(feed_name: str, table: str, envelope: str = "") -> str:
    """``payload_sql`` with the event time parsed (UTC, as TIMESTAMPTZ)."""
    f = feed(feed_name)
    t = f.time_field
    return (
        f"SELECT * REPLACE (({utc_time(t)}) AT TIME ZONE 'UTC' AS {t}) "
        f"FROM ({payload_sql(feed_name, table, envelope)})"
    )
