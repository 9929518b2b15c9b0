"""Streaming feature jobs over the order event table.

The event table is read as a stream (rows already there first, then appended ones).
Every job keeps its own checkpoint, so a restart continues from committed offsets and
saved window state; windowed jobs run in append mode and write each window once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.features import CustomFeature, Feature, Op
from featureflow.functions.packing import pack_features
from featureflow.functions.time import instant
from featureflow.operators.offline import keyed_projection
from featureflow.plans.common import nested_as_json, output_dir
from featureflow.plans.history import SLIDE, WINDOW, WINDOW_FEATURES
from featureflow.sinks.tables import feature_stream_writer, read_feature_table
from featureflow.sinks.updates import latest_rows_writer, read_latest_rows
from featureflow.sources.tables import read_table_stream, table_path
from featureflow.streaming.online import (
    first_copies_writer,
    read_first_copies,
    session_features_stream as stream_sessions,
    running_daily_totals,
    running_daily_totals_with_expiry,
    sliding_window_features,
)
from featureflow.streaming.runner import run_available, run_until_idle, use_disk_state

AMOUNT = "order_total_amount"

# The online order features of the original job; the names keep "1h" whatever the window.
ONLINE_ORDER_FEATURES = [
    CustomFeature("customer-count-1h", "count(customer_id)"),
    *(Feature(f"total-amount-{op.value}-1h", AMOUNT, op) for op in (Op.SUM, Op.MEAN, Op.MIN, Op.MAX, Op.AVG)),
]


def history_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, path: str | None = None
) -> DataFrame:
    """The order event table (or the table at ``path``) as a stream."""
    return read_table_stream(
        spark, path or table_path(tables_dir, "order_history"), max_files_per_trigger=max_files_per_trigger
    )


def write_features(
    spark: SparkSession, stream: DataFrame, table: str | None, checkpoint: str | None, label: str
) -> DataFrame:
    """Append a feature stream to its table until the input is used up; return the table."""
    out = output_dir(spark, table, label)
    ckpt = output_dir(spark, checkpoint, f"checkpoint-{label}")
    use_disk_state(spark)
    run_available(feature_stream_writer(stream, out, ckpt))
    return read_feature_table(spark, out)


def online_order_features(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    duration: str = "5 seconds",
    slide: str = "5 seconds",
    watermark: str = "10 seconds",
    time_col: str = "fs_ingestion_timestamp",
    source: str | None = None,
) -> DataFrame:
    """Per customer and window of ingestion time: order count and amount statistics, packed."""
    stream = sliding_window_features(
        history_stream(spark, tables_dir, path=source), "customer_id", time_col, duration, slide, watermark,
        ONLINE_ORDER_FEATURES,
    )
    return write_features(spark, stream, table, checkpoint, "online-order-features")


def online_table_new_feature(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime | str = "2025-10-01T00:00:00Z",
    table: str | None = None,
) -> DataFrame:
    """An online feature table whose later windows have one more column, ``last_order_at``.

    The first query takes what landed before ``since``, the second everything else.  Both
    write to one table, and neither rewrites the other's rows.
    """
    out = output_dir(spark, table, "online-order-features")
    landed, since = "fs_ingestion_timestamp", instant(since)
    last_order = CustomFeature("last_order_at", F.max("order_created_at"))
    queries = [(F.col(landed) < since, []), (F.col(landed) >= since, [last_order])]
    for rows, added in queries:
        windows = sliding_window_features(
            history_stream(spark, tables_dir).where(rows), "customer_id", landed, "5 seconds", None, "10 seconds",
            [*ONLINE_ORDER_FEATURES, *added], map_name=None,
        )
        added = [f.name for f in added]
        stream = pack_features(windows, keep=["customer_id", "window", *added])
        stream = stream.select("customer_id", "window", "features", *added)
        write_features(spark, stream, out, None, "online-order-features")
    return read_feature_table(spark, out)


def sliding_features_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                            source: str | None = None) -> DataFrame:
    """Per customer, order count and amount sum over 1-hour windows sliding by 15 minutes."""
    return sliding_window_features(
        history_stream(spark, tables_dir, max_files_per_trigger, source),
        "customer_id", "order_created_at", WINDOW, SLIDE, "10 minutes", WINDOW_FEATURES,
    )


def stream_sliding(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """The sliding-window customer features, each window written once when it closes."""
    stream = sliding_features_stream(spark, tables_dir, max_files_per_trigger, source)
    return write_features(spark, stream, table, checkpoint, "sliding-features")


def sink_online_features(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Closed sliding windows appended to an unpartitioned online feature table."""
    return stream_sliding(spark, tables_dir, table=table)


def stream_tumbling(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Per merchant and 1-hour window of event time: order count, amount sum and maximum."""
    feats = [
        CustomFeature("order_count", F.count(F.lit(1))),
        CustomFeature("amount_sum", F.sum(AMOUNT)),
        CustomFeature("amount_max", F.max(AMOUNT)),
    ]
    stream = sliding_window_features(
        history_stream(spark, tables_dir), "merchant_id", "order_created_at", "1 hour", None, "1 hour", feats,
        map_name=None,
    )
    return write_features(spark, stream, table, None, "tumbling-features")


def session_features_stream(
    spark: SparkSession, tables_dir: str, table: str | None = None, gap: str = "30 minutes"
) -> DataFrame:
    """Each customer's order sessions (30 idle minutes apart), written once each closes."""
    stream = stream_sessions(history_stream(spark, tables_dir), "customer_id", "order_created_at", AMOUNT, gap)
    return write_features(spark, stream, table, None, "session-features")


def stream_publish_topic(
    spark: SparkSession,
    tables_dir: str,
    bootstrap_servers: str | None = None,
    topic: str = "customer-online-features",
    table: str | None = None,
) -> DataFrame:
    """Closed sliding windows as keyed JSON records for a serving topic.

    With brokers the records go to Kafka; otherwise they land as a topic dump
    (``key``, ``value`` files) that a topic loader can replay.  Returns the records.
    """
    windows = sliding_features_stream(spark, tables_dir)
    records = windows.select(feature_records(windows))
    records = records.select("_r.key", "_r.value")
    ckpt = output_dir(spark, None, "checkpoint-feature-records")
    if bootstrap_servers:
        run_available(
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", ckpt)
        )
        return records
    out = output_dir(spark, table, "feature-records")
    run_available(records.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt))
    return spark.read.schema(records.schema).parquet(out)


_JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC", "ignoreNullFields": "false"}


def feature_records(windows: DataFrame, key: str = "customer_id") -> F.Column:
    """A window row as a record: the key, and JSON with UTC window bounds and the features."""
    body = F.struct(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("features"),
    )
    return F.struct(F.col(key).alias("key"), F.to_json(body, _JSON_TIME).alias("value")).alias("_r")


def update_log_writer(stream: DataFrame, path: str, checkpoint: str):
    """Write update-mode output per micro-batch; a replayed batch replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def stream_running_daily(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    watermark: str | None = "1 day",
    fold_every: int = 20,
) -> DataFrame:
    """Running per-customer totals of the ingestion day; returns each day's latest totals.

    Once rows are a day past a date, by ingestion time, its state is freed; its totals stay in the table.
    """
    stream = running_daily_totals(keyed_projection(history_stream(spark, tables_dir)), watermark=watermark)
    out = output_dir(spark, table, "running-daily")
    use_disk_state(spark)
    keys, day = ["key", "fs_year", "fs_month", "fs_day"], F.make_date("fs_year", "fs_month", "fs_day")
    ckpt = output_dir(spark, checkpoint, "checkpoint-running-daily")
    run_available(latest_rows_writer(stream, out, ckpt, keys, day, fold_every))
    return read_latest_rows(spark, out, stream.schema, keys)


def stream_idle_expiry(
    spark: SparkSession,
    tables_dir: str,
    idle_timeout: dt.timedelta = dt.timedelta(hours=1),
    clock: str = "event",
    table: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Running daily totals forgotten after ``idle_timeout`` without rows for them.

    Returns every update emitted, in order (``batch_id``); after an expiry a day's totals
    start again from zero.  The event clock measures idleness on ingestion time, for
    replays; the processing clock is for live jobs.
    """
    stream = running_daily_totals_with_expiry(
        keyed_projection(history_stream(spark, tables_dir, path=source)), idle_timeout=idle_timeout, clock=clock
    )
    out = output_dir(spark, table, "running-daily-expiring")
    use_disk_state(spark)
    writer = update_log_writer(stream, out, output_dir(spark, checkpoint, "checkpoint-running-daily-expiring"))
    if clock == "processing":
        run_until_idle(writer)
    else:
        run_available(writer)
    return spark.read.parquet(out)


def stream_dedupe_orders(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The order event stream without re-delivered orders: the first landed copy of each."""
    source = history_stream(spark, tables_dir)
    out = output_dir(spark, table, "orders-deduped")
    ckpt = output_dir(spark, None, "checkpoint-orders-deduped")
    run_available(first_copies_writer(source, out, ckpt, "order_id", "fs_ingestion_timestamp", dt.timedelta(days=30)))
    return nested_as_json(read_first_copies(spark, out, source.schema))


def source_table_stream(spark: SparkSession, tables_dir: str, table: str | None = None,
                        source: str | None = None) -> DataFrame:
    """The order event table read as a stream and copied; upstream deletes do not stop it."""
    stream = history_stream(spark, tables_dir, path=source)
    out = output_dir(spark, table, "order-history-copy")
    ckpt = output_dir(spark, None, "checkpoint-order-history-copy")
    run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt))
    return nested_as_json(spark.read.schema(stream.schema).parquet(out))


# DuckDB SQL of the windowed jobs with window bounds and features as flat columns.
ONLINE_ORDER_FEATURES_FLAT_SQL = f"""
WITH r AS (SELECT customer_id, fs_ingestion_timestamp AS t, {AMOUNT} AS a FROM order_history
           WHERE fs_ingestion_timestamp IS NOT NULL),
w AS (SELECT *, time_bucket(INTERVAL 5 SECOND, t, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws FROM r)
SELECT customer_id, ws AS window_start, ws + INTERVAL 5 SECOND AS window_end,
       CAST(count(customer_id) AS DOUBLE) AS "customer-count-1h", sum(a) AS "total-amount-sum-1h",
       avg(a) AS "total-amount-mean-1h", min(a) AS "total-amount-min-1h", max(a) AS "total-amount-max-1h",
       avg(a) AS "total-amount-avg-1h"
FROM w GROUP BY customer_id, ws
HAVING ws + INTERVAL 5 SECOND <= (SELECT max(fs_ingestion_timestamp) FROM order_history) - INTERVAL 10 SECOND
"""

STREAM_TUMBLING_FLAT_SQL = f"""
WITH w AS (SELECT merchant_id, {AMOUNT} AS a,
                  time_bucket(INTERVAL 1 HOUR, order_created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
           FROM order_history WHERE order_created_at IS NOT NULL)
SELECT merchant_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS order_count,
       sum(a) AS amount_sum, max(a) AS amount_max
FROM w GROUP BY merchant_id, ws
HAVING ws + INTERVAL 1 HOUR <= (SELECT max(order_created_at) FROM order_history) - INTERVAL 1 HOUR
"""

STREAM_RUNNING_DAILY_FLAT_SQL = f"""
SELECT customer_id AS key, CAST(year(d) AS INTEGER) AS fs_year, CAST(month(d) AS INTEGER) AS fs_month,
       CAST(day(d) AS INTEGER) AS fs_day, CAST(0 AS INTEGER) AS fs_hour,
       CAST(count(*) AS DOUBLE) AS "order-total-order-count-1d",
       coalesce(sum({AMOUNT}), 0.0) AS "order-total-order-sum-1d"
FROM (SELECT *, CAST(fs_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM order_history
      WHERE customer_id IS NOT NULL)
GROUP BY customer_id, d
"""
