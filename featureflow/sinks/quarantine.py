"""Quarantined records that a repair lands in the event table after all.

A replay writes the repaired rows to a folder of their own below the event table and then
stores one small file that names it.  That file is what makes the rows part of the event table
and takes their records out of the quarantine, both at once: a replay that fails before it has
changed nothing, and of two replays at a time only one counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.sinks.tables import EVENT_PARTITIONS, write_partitioned
from featureflow.sources.tables import create_text, exists, file_names, read_text

RECORD = ["partition", "offset"]
_LISTS, _SET = "_replays", "fs_replay"


def _replayed(spark: SparkSession, events: str, schema: T.StructType) -> DataFrame:
    """The rows that replays landed, with the place of each one's record in the topic."""
    names = [read_text(spark, f"{events}/{_LISTS}/{n}") for n in file_names(spark, f"{events}/{_LISTS}")]
    stored = T.StructType([*schema.fields, T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
    if not names:
        return spark.createDataFrame([], stored)
    root = f"{events}/replayed"
    with_set = T.StructType([*stored.fields, T.StructField(_SET, T.StringType())])
    reader = spark.read.schema(with_set).option("basePath", root)
    return reader.parquet(*[f"{root}/{_SET}={n}" for n in names]).select(*stored.names)


def read_events(spark: SparkSession, events: str, schema: T.StructType) -> DataFrame:
    """The event table at ``events``: what its stream wrote and what replays landed."""
    begun = exists(spark, f"{events}/_spark_metadata")
    rows = spark.read.schema(schema).parquet(events) if begun else spark.createDataFrame([], schema)
    return rows.select(*schema.names).unionByName(_replayed(spark, events, schema).select(*schema.names))


def read_quarantine(spark: SparkSession, held: str, events: str, schema: T.StructType) -> DataFrame:
    """The records in quarantine at ``held`` that no replay has landed in ``events``."""
    gone = _replayed(spark, events, T.StructType()).select(*RECORD).distinct()
    return spark.read.schema(schema).parquet(held).join(gone, RECORD, "left_anti").select(*schema.names)


def land_repaired(
    spark: SparkSession,
    events: str,
    repair: Callable[[], DataFrame],
    partition_cols: Sequence[str] = EVENT_PARTITIONS,
) -> bool:
    """Land the event rows that ``repair`` makes of the quarantine, with their ``partition`` and ``offset``.

    Returns False, with nothing changed, if there is nothing to land.  If another replay
    finished meanwhile, the repair is made again from what that one left.
    """
    while True:
        turn = len(file_names(spark, f"{events}/{_LISTS}")) + 1
        rows = repair()
        if rows.isEmpty():
            return False
        name = uuid.uuid4().hex
        write_partitioned(rows, f"{events}/replayed/{_SET}={name}", partition_cols)
        if create_text(spark, f"{events}/{_LISTS}/{turn:06d}", name):
            return True
