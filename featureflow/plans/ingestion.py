"""Ingestion jobs: topic records to typed, day-partitioned event tables.

The streaming jobs subscribe from the earliest offset, cap intake per micro-batch,
append to the event table partitioned by UTC event day and keep one checkpoint per
query, so a restart resumes from committed offsets with no loss and no duplicates.
The batch jobs apply the same transforms to what a topic holds now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.feeds import feed
from featureflow.functions.time import parse_event_time, utc_calendar
from featureflow.operators.ingest import (
    decode_envelope as decode_records,
    decode_nested,
    decode_payload as decode_fields,
    ingest,
    materialize,
    order_rejection_reason,
    payload_struct,
    type_payload,
    with_ingestion_stamp,
)
from featureflow.plans.common import JSON_ALL_FIELDS, nested_as_json, output_dir
from featureflow.plans.duck import json_object, payload_sql, typed_sql, utc_time
from featureflow.sinks.tables import event_table_writer
from featureflow.sources.tables import table_path
from featureflow.sources.topics import ENVELOPE, read_topic, read_topic_stream
from featureflow.streaming.runner import batch_sizes, run_available, run_available_together

# Which dump table holds each feed's topic.
TOPIC_TABLES = {
    "order-events": "order_topic",
    "order-status-events": "status_topic",
    "restaurant-events": "restaurant_topic",
    "consumer-events": "consumer_topic",
}


def topic_batch(spark: SparkSession, tables_dir: str, feed_name: str) -> DataFrame:
    """Everything a feed's topic dump holds, as a batch."""
    return read_topic(spark, feed_name, dump_path=table_path(tables_dir, TOPIC_TABLES[feed_name]))


def topic_stream(
    spark: SparkSession,
    tables_dir: str,
    feed_name: str,
    max_files_per_trigger: int | None = None,
    dump_path: str | None = None,
    bootstrap_servers: str | None = None,
    max_records_per_trigger: int | None = None,
) -> DataFrame:
    """A feed's topic as a stream: from Kafka when brokers are given, else from its dump."""
    if bootstrap_servers:
        return read_topic_stream(
            spark, feed_name, bootstrap_servers=bootstrap_servers, max_records_per_trigger=max_records_per_trigger
        )
    return read_topic_stream(
        spark,
        feed_name,
        dump_path=dump_path or table_path(tables_dir, TOPIC_TABLES[feed_name]),
        max_files_per_trigger=max_files_per_trigger,
    )


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records' key and value as text."""
    return decode_records(topic_batch(spark, tables_dir, "order-events"))


DECODE_ENVELOPE_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM order_topic"


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records parsed into one column per payload field; items and time stay text."""
    return decode_fields(topic_batch(spark, tables_dir, "order-events"), "order-events")


DECODE_PAYLOAD_SQL = payload_sql("order-events", "order_topic")


def decode_nested_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's embedded item text parsed to the nested item list (shown as JSON)."""
    rows = decode_nested(decode_payload(spark, tables_dir), "order-events")
    return rows.select("order_id", F.to_json("items", JSON_ALL_FIELDS).alias("items"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order event-time text and the UTC instant it names (NULL when unreadable)."""
    rows = decode_payload(spark, tables_dir)
    return rows.select(
        "order_id",
        F.col("order_created_at").alias("created_at_text"),
        parse_event_time(F.col("order_created_at")).alias("order_created_at"),
    )


EVENT_TIME_SQL = f"""
SELECT order_id, order_created_at AS created_at_text,
       ({utc_time("order_created_at")}) AT TIME ZONE 'UTC' AS order_created_at
FROM ({DECODE_PAYLOAD_SQL})
"""


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order event time with its UTC calendar parts, the event table's partition values."""
    rows = event_time(spark, tables_dir).select("order_id", "order_created_at")
    return rows.withColumns(utc_calendar(F.col("order_created_at")))


CALENDAR_COLUMNS_SQL = f"""
WITH t AS (SELECT order_id, {utc_time("order_created_at")} AS u FROM ({DECODE_PAYLOAD_SQL}))
SELECT order_id, u AT TIME ZONE 'UTC' AS order_created_at, CAST(year(u) AS INTEGER) AS fs_year,
       CAST(month(u) AS INTEGER) AS fs_month, CAST(day(u) AS INTEGER) AS fs_day,
       CAST(hour(u) AS INTEGER) AS fs_hour, CAST(minute(u) AS INTEGER) AS fs_minute
FROM t
"""


def ingest_writer(
    spark: SparkSession,
    tables_dir: str,
    feed_name: str,
    table: str,
    checkpoint: str,
    fixed_stamp: dt.datetime | str | None = None,
    max_files_per_trigger: int | None = None,
    dump_path: str | None = None,
    bootstrap_servers: str | None = None,
    max_records_per_trigger: int | None = None,
):
    """The streaming write that ingests a feed's topic into its event table.

    Returns the writer and the schema of the rows it writes.
    """
    stream = topic_stream(
        spark, tables_dir, feed_name, max_files_per_trigger, dump_path, bootstrap_servers, max_records_per_trigger
    )
    rows = ingest(stream, feed_name, fixed_stamp)
    return event_table_writer(rows, table, checkpoint), rows.schema


def ingest_feed(
    spark: SparkSession,
    tables_dir: str,
    feed_name: str,
    table: str | None = None,
    checkpoint: str | None = None,
    fixed_stamp: dt.datetime | str | None = None,
    max_files_per_trigger: int | None = None,
    dump_path: str | None = None,
    bootstrap_servers: str | None = None,
    max_records_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a feed's topic into its event table and return the table as stored.

    ``feed_name`` chooses the schema; an unknown name is an error.  With
    ``bootstrap_servers`` the topic is read from Kafka, at most
    ``max_records_per_trigger`` records per micro-batch.  Embedded JSON columns come
    back as JSON text.
    """
    feed(feed_name)
    out = output_dir(spark, table, f"events-{feed_name}")
    ckpt = output_dir(spark, checkpoint, f"checkpoint-ingest-{feed_name}")
    writer, schema = ingest_writer(
        spark, tables_dir, feed_name, out, ckpt, fixed_stamp, max_files_per_trigger, dump_path,
        bootstrap_servers, max_records_per_trigger,
    )
    run_available(writer)
    return read_event_table(spark, out, schema)


def read_event_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """An event table as stored, columns in ingestion order, nested columns as JSON."""
    stored = spark.read.schema(schema).parquet(path)
    return nested_as_json(stored.select(*schema.names))


def ingested_sql(feed_name: str) -> str:
    """DuckDB SQL of an ingested event table, without the processing-time stamp column."""
    f = feed(feed_name)
    t = f.time_field
    cols = ", ".join(
        ["key"] + [f"_u AT TIME ZONE 'UTC' AS {x.name}" if x.name == t else x.name for x in f.schema.fields]
    )
    return f"""
WITH r AS ({payload_sql(feed_name, TOPIC_TABLES[feed_name])}), u AS (SELECT *, {utc_time(t)} AS _u FROM r)
SELECT {cols},
       CAST(year(_u) AS INTEGER) AS fs_year, CAST(month(_u) AS INTEGER) AS fs_month,
       CAST(day(_u) AS INTEGER) AS fs_day, CAST(hour(_u) AS INTEGER) AS fs_hour,
       CAST(minute(_u) AS INTEGER) AS fs_minute
FROM u
"""


INGEST_SQL = {name: ingested_sql(name) for name in TOPIC_TABLES}
INGEST_ORDERS_SQL = ingested_sql("order-events")
INGEST_ORDER_STATUSES_SQL = ingested_sql("order-status-events")
INGEST_RESTAURANTS_SQL = ingested_sql("restaurant-events")
INGEST_CONSUMERS_SQL = ingested_sql("consumer-events")


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records to the typed order event table."""
    return ingest_feed(spark, tables_dir, "order-events")


def ingest_order_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-status records to the typed order-status event table."""
    return ingest_feed(spark, tables_dir, "order-status-events")


def ingest_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant records to the typed restaurant event table."""
    return ingest_feed(spark, tables_dir, "restaurant-events")


def ingest_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer records to the typed consumer event table."""
    return ingest_feed(spark, tables_dir, "consumer-events")


def sink_events_partitioned(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Ingested order events appended by a stream to the day-partitioned event table."""
    return ingest_feed(spark, tables_dir, "order-events", table=table)


def ingestion_stamp(
    spark: SparkSession,
    tables_dir: str,
    fixed_stamp: dt.datetime | str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Each record's partition and offset with the stamp of the micro-batch that took it in.

    Without ``fixed_stamp`` the stamp is the batch's processing time; with it, every
    row carries that instant, which makes replays repeatable.
    """
    stream = with_ingestion_stamp(
        topic_stream(spark, tables_dir, "order-events").select("partition", "offset"), fixed_stamp
    )
    out = output_dir(spark, table, "ingestion-stamps")
    ckpt = output_dir(spark, None, "checkpoint-ingestion-stamps")
    run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt))
    return spark.read.schema(stream.schema).parquet(out)


def source_event_stream(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every order-topic record, envelope unchanged, delivered by a stream from the start."""
    stream = topic_stream(spark, tables_dir, "order-events")
    out = output_dir(spark, table, "topic-copy")
    ckpt = output_dir(spark, None, "checkpoint-topic-copy")
    run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt))
    return spark.read.schema(ENVELOPE).parquet(out)


SOURCE_EVENT_STREAM_SQL = "SELECT * FROM order_topic"


def copy_topic(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    dump_path: str | None = None,
    bootstrap_servers: str | None = None,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, list[int]]:
    """Copy a topic to a table with capped micro-batches; returns the table and batch sizes."""
    stream = read_topic_stream(
        spark,
        topic,
        bootstrap_servers=bootstrap_servers,
        dump_path=dump_path,
        max_records_per_trigger=max_records_per_trigger,
        max_files_per_trigger=max_files_per_trigger,
    )
    query = run_available(
        stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(ENVELOPE).parquet(table), batch_sizes(query)


def validate_order_messages(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    quarantine: str | None = None,
    fixed_stamp: dt.datetime | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest orders with validation; returns the quarantine of bad records with a reason.

    Good records go to the event table exactly as :func:`ingest_orders` writes them;
    each bad one goes to the quarantine with the first reason that applies.  The two
    sinks are separate streaming queries over the same source, each with its own
    checkpoint, so each is exactly-once and a bad record never stops ingestion.
    """
    f = feed("order-events")
    stream = topic_stream(spark, tables_dir, "order-events", max_files_per_trigger)
    text = F.col("value").cast("string")
    base = materialize(
        stream.select("partition", "offset", F.col("key").cast("string").alias("key"), text.alias("value")),
        {"_payload": payload_struct(F.col("value"), f)},
    )
    parsed = F.col("_payload")
    checked = materialize(
        base, {"_reason": order_rejection_reason(F.col("value"), parsed, parse_event_time(parsed[f.time_field]))}
    )
    valid = checked.where(F.col("_reason").isNull()).select("key", "_payload.*")
    good = type_payload(valid, "order-events", fixed_stamp)
    bad = checked.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", "key", "value", F.col("_reason").alias("reason")
    )
    events = output_dir(spark, table, "events-order-events")
    held = output_dir(spark, quarantine, "quarantine-order-events")
    run_available_together(
        [
            event_table_writer(good, events, output_dir(spark, None, "checkpoint-valid-orders")),
            bad.writeStream.format("parquet")
            .option("path", held)
            .option("checkpointLocation", output_dir(spark, None, "checkpoint-quarantine")),
        ]
    )
    return spark.read.schema(bad.schema).parquet(held)


VALIDATE_ORDER_MESSAGES_SQL = f"""
WITH r AS ({typed_sql("order-events", "order_topic", "partition, \"offset\", decode(value) AS raw, "
              f"({json_object('decode(value)')}) IS NOT NULL AS readable")})
SELECT partition, "offset", key, raw AS value,
       CASE WHEN readable IS NOT TRUE THEN 'unreadable'
            WHEN order_created_at IS NULL THEN 'no_time'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN order_total_amount IS NULL THEN 'no_amount'
            WHEN order_id IS NULL THEN 'no_order' END AS reason
FROM r
WHERE readable IS NOT TRUE OR order_created_at IS NULL OR customer_id IS NULL
   OR order_total_amount IS NULL OR order_id IS NULL
"""
