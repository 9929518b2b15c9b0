"""Writing event tables and feature tables, in batch and from streams.

Streams write through Spark's file sink (or Delta), whose commit log makes every
micro-batch land exactly once even when tasks or executors are lost and retried;
readers see only committed batches.  Each query keeps its own checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from featureflow.sources.tables import create_text, exists, file_names, read_text

EVENT_PARTITIONS = ["fs_year", "fs_month", "fs_day"]
SNAPSHOT_PARTITIONS = ["year", "month", "day"]
# Innermost partition of tables that several outputs of one stream are written to.
BATCH = "fs_batch"


_OWNER = "_writer"
_WRITERS = "_writers"


def claim_table(spark, path: str, checkpoint: str) -> None:
    """Make the streaming query with ``checkpoint`` the only writer of table ``path``.

    The first writer leaves a hidden ``_writer`` file naming its checkpoint; a query
    with another checkpoint is refused.  A file sink's readers only see what its own
    commit log lists, and a second query would number its batches from zero again, so
    the sink would skip them as already written.
    """
    marker = f"{path}/{_OWNER}"
    owner = read_text(spark, marker)
    if owner is None and create_text(spark, marker, checkpoint):
        return
    owner = read_text(spark, marker)
    if owner != checkpoint:
        raise RuntimeError(f"table {path} is written by the query checkpointed at {owner}")


def event_table_writer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_cols: Sequence[str] = EVENT_PARTITIONS,
) -> DataStreamWriter:
    """Append a stream of event rows to a table partitioned by UTC event day.

    Rows with a NULL time land in the NULL partition.  One writer per table folder
    (:func:`claim_table`).
    """
    claim_table(stream.sparkSession, path, checkpoint)
    return (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(*partition_cols)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )


def batch_table_writer(
    stream: DataFrame,
    split: Callable[[DataFrame], Mapping[str, DataFrame]],
    checkpoint: str,
    partition_cols: Sequence[str] = EVENT_PARTITIONS,
) -> DataStreamWriter:
    """Append each micro-batch of one stream to several tables.

    ``split`` turns a micro-batch into rows by table path.  Each table has ``partition_cols``
    and below them a folder per micro-batch, so a batch that runs again replaces exactly
    what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for path, rows in split(batch).items():
            rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            (
                rebalanced(rows, partition_cols).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_cols, BATCH)
                .parquet(path)
            )

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def read_batches(spark, path: str, schema: T.StructType) -> DataFrame:
    """A table of :func:`batch_table_writer`, without its batch column; empty if nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(stored).parquet(path).select(*schema.names)


def table_writers(spark, path: str) -> list[dict]:
    """The queries that write feature table ``path``: the checkpoint, folder and columns of each, oldest first."""
    return [json.loads(read_text(spark, f"{path}/{_WRITERS}/{name}")) for name in file_names(spark, f"{path}/{_WRITERS}")]


def register_writer(spark, path: str, checkpoint: str, schema: T.StructType) -> str:
    """The folder in which the query with ``checkpoint`` keeps its rows of feature table ``path``.

    A file sink's readers only see what its own commit log lists, so every query has a folder
    of its own: the first one the table's, later ones a version below it.  The list of queries
    is kept with the table; a query that comes back with other columns is listed again.
    """
    columns = schema.jsonValue()
    while True:
        known = table_writers(spark, path)
        own = [w for w in known if w["checkpoint"] == checkpoint]
        if own and own[-1]["columns"] == columns:
            break
        others = {w["folder"] for w in known}
        folder = own[-1]["folder"] if own else f"version={len(others) + 1:04d}" if known else ""
        entry = {"checkpoint": checkpoint, "folder": folder, "columns": columns}
        create_text(spark, f"{path}/{_WRITERS}/{len(known) + 1:06d}", json.dumps(entry))
    return f"{path}/{own[-1]['folder']}".rstrip("/")


def feature_stream_writer(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Append closed feature windows to an unpartitioned table.

    A later query with another checkpoint may add columns to the same table: Delta merges the
    schema on write, and Parquet tables are read with :func:`read_feature_table`.
    """
    folder = path if fmt == "delta" else register_writer(stream.sparkSession, path, checkpoint, stream.schema)
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    return writer


def read_feature_table(spark, path: str) -> DataFrame:
    """The rows of all queries that wrote feature table ``path``, with NULL where one lacks a column.

    Columns are matched by name.  Each query's rows are read through its own commit log, so
    only finished batches count, and nothing is inferred from files.
    """
    columns = {w["folder"]: T.StructType.fromJson(w["columns"]) for w in table_writers(spark, path)}
    if not columns:
        raise ValueError(f"no query has written a feature table at {path}")
    found = []
    for name, schema in columns.items():
        folder = f"{path}/{name}".rstrip("/")
        begun = exists(spark, f"{folder}/_spark_metadata")
        found.append(spark.read.schema(schema).parquet(folder) if begun else spark.createDataFrame([], schema))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Adaptive execution sizes the result: a large partition is split over several
    tasks and small ones are merged, so each output folder gets a few files of the
    advisory size instead of one small file per task.
    """
    return df.hint("rebalance", *partition_cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                      mode: str = "errorifexists") -> None:
    """Write a table laid out in ``partition_cols`` folders."""
    rebalanced(df, partition_cols).write.format(fmt).mode(mode).partitionBy(*partition_cols).save(path)


def write_snapshot(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "replace",
    partition_cols: Sequence[str] = SNAPSHOT_PARTITIONS,
    dates: Sequence[dt.date] = (),
) -> None:
    """Write feature snapshots partitioned by as-of date.

    ``mode="replace"`` overwrites only the dates present in ``df`` and leaves every
    other date as it was, so re-running a date never duplicates it.  ``mode="append"``
    adds rows, as the original feature store did.  ``dates`` are the as-of dates being
    replaced: one that has no rows in ``df`` ends up with an empty partition, not with
    the rows of an earlier run.
    """
    spark = df.sparkSession
    folders = [
        "/".join([path, *(f"{c}={v}" for c, v in zip(partition_cols, (d.year, d.month, d.day)))]) for d in dates
    ]
    before = [file_names(spark, folder) for folder in folders]
    writer = rebalanced(df, partition_cols).write.format(fmt).partitionBy(*partition_cols)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    writer.save(path)
    if mode == "replace":
        schema = T.StructType([f for f in df.schema if f.name not in partition_cols])
        for folder, files in zip(folders, before):
            if file_names(spark, folder) == files:  # no rows came for this date
                spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").save(folder)
