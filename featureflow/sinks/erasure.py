"""Rewriting the parts of a stored event table that hold given persons' data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.session import new_work_dir
from featureflow.sinks.tables import BATCH, EVENT_PARTITIONS, rebalanced
from featureflow.sources.tables import exists

MATCHED = "fs_matched"


def mark_matches(rows: DataFrame, ids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``fs_matched``: whether any of ``columns`` equals one of ``ids``, a single column without repeats."""
    out, found = rows, F.lit(False)
    for i, column in enumerate(columns):
        own = ids.select(F.col(ids.columns[0]).alias(f"_id{i}"))
        out = out.join(own, F.col(column) == F.col(f"_id{i}"), "left")
        found = found | F.col(f"_id{i}").isNotNull()
    return out.select(*rows.columns, found.alias(MATCHED))


def rewrite_matches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    ids: DataFrame,
    columns: Sequence[str],
    change: Callable[[DataFrame], DataFrame],
    partition_cols: Sequence[str] = EVENT_PARTITIONS,
) -> int:
    """Apply ``change`` to the partitions of a table in which a row has one of ``ids`` in ``columns``.

    The table is one that streams write batch by batch (``batch_table_writer``), which may go on
    meanwhile: only finished batches are touched.  ``change`` gets a partition's rows with
    ``fs_matched`` and returns those to keep.  They are staged first and then replace the
    partition's files, so no file keeps what was there before.  Returns the number of
    partitions rewritten; after a failure, run it again.
    """
    if not exists(spark, path):
        return 0
    parts = [*partition_cols, BATCH]
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    held = F.explode(F.array_distinct(F.array(*columns))).alias("_id")
    keys = spark.read.schema(stored).parquet(path).select(*parts, held)
    touched = keys.join(ids.toDF("_id"), "_id", "left_semi").select(*parts).distinct()
    # One row per partition folder, which Spark's driver lists in any case.
    folders = [_folder(row.asDict(), parts) for row in touched.collect()]
    if not folders:
        return 0
    reader = spark.read.schema(stored).option("basePath", path)
    rows = reader.parquet(*[f"{path}/{f}" for f in folders]).select(*stored.names)
    staged = new_work_dir(spark, "erasure")
    change(mark_matches(rows, ids, columns)).select(*stored.names).write.parquet(staged)
    kept = spark.read.schema(stored).parquet(staged)
    rebalanced(kept, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    left = {_folder(row.asDict(), parts) for row in kept.select(*parts).distinct().collect()}
    empty = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in parts])).coalesce(1)
    for folder in set(folders) - left:
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")
    return len(folders)


def _folder(row: dict, parts: Sequence[str]) -> str:
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in parts)
