"""Event topics: subscribe from the earliest offset, with a cap on records per batch.

A topic is read from Kafka when brokers are given.  Without brokers it is read from a
dump of the topic in files (the seven envelope columns, one file or a folder of
files), which is how a topic is replayed for backfills and tests.  Either way the
result has the envelope columns and nothing is parsed or filtered besides the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.sources.tables import read_table, read_table_stream

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_topic_stream(
    spark: SparkSession,
    topic: str | Sequence[str],
    *,
    bootstrap_servers: str | None = None,
    dump_path: str | None = None,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    dump_format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topic``, or to several topics, from the earliest offset.

    On Kafka, ``max_records_per_trigger`` caps the offsets taken per micro-batch.  A
    file dump has no record offsets to cap by; its intake is capped per file with
    ``max_files_per_trigger``, so a dump landed with a bounded number of records per
    file bounds every micro-batch.
    """
    topics = [topic] if isinstance(topic, str) else list(topic)
    if bootstrap_servers:
        opts = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **(options or {}),
        }
        if max_records_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    if dump_path is None:
        raise ValueError("give either bootstrap_servers or dump_path")
    stream = read_table_stream(
        spark,
        dump_path,
        fmt=dump_format,
        schema=ENVELOPE,
        max_files_per_trigger=max_files_per_trigger,
        options=options,
    )
    return stream.where(F.col("topic").isin(topics)).select(*ENVELOPE_COLUMNS)


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    dump_path: str | None = None,
    dump_format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Everything currently in ``topic``, as a batch."""
    if bootstrap_servers:
        opts = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            **(options or {}),
        }
        return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    if dump_path is None:
        raise ValueError("give either bootstrap_servers or dump_path")
    df = read_table(spark, dump_path, fmt=dump_format, options=options)
    return df.where(F.col("topic") == F.lit(topic)).select(*ENVELOPE_COLUMNS)
