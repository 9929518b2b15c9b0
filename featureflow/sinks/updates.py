"""Tables of the latest row per key, fed by streams in update mode.

Each micro-batch only adds its changes to a log.  From time to time the log is folded into a
base, which is kept in parts (one per day, say): only parts that changed are written again.
Readers take the base and the changes since, so what they read doesn't grow with the number
of batches.  A fold counts once its small list of parts exists, so readers always see a
complete one.  Folders that no list names any more are left to the storage's clean-up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from featureflow.sinks.tables import rebalanced
from featureflow.sources.tables import child_dirs, create_text, file_names, read_text

_CHANGES, _BASE, _FOLDS = "changes", "base", "_folds"
_BATCH, _PART = "fs_batch", "fs_part"


def latest_rows_writer(
    stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], part: Column, fold_every: int = 20
) -> DataStreamWriter:
    """Keep the latest row per ``keys`` of an update-mode ``stream`` in the table at ``path``.

    ``part`` says to which part of the base a row belongs; all rows of a key must give the
    same.  The log is folded after every ``fold_every`` batches.  A batch that runs again
    replaces its own changes.
    """
    schema = stream.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{_CHANGES}/{_BATCH}={batch_id:012d}")
        if (batch_id + 1) % fold_every == 0:
            fold_changes(batch.sparkSession, path, schema, keys, part, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def _newest_fold(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The last batch in the base, and the folder of each of its parts."""
    folds = file_names(spark, f"{path}/{_FOLDS}")
    return (int(folds[-1]), json.loads(read_text(spark, f"{path}/{_FOLDS}/{folds[-1]}"))) if folds else (-1, {})


def _rows(spark: SparkSession, path: str, schema: T.StructType, after: int, upto: float, parts: Sequence[str]) -> DataFrame:
    """Changes of the batches after ``after`` up to ``upto``, and the rows of base folders ``parts`` as older ones."""
    numbered = T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType())])
    batches = [d for d in child_dirs(spark, f"{path}/{_CHANGES}") if after < int(d.split("=")[1]) <= upto]
    rows = spark.createDataFrame([], numbered)
    if batches:
        reader = spark.read.schema(numbered).option("basePath", f"{path}/{_CHANGES}")
        rows = rows.union(reader.parquet(*[f"{path}/{_CHANGES}/{d}" for d in batches]))
    if parts:
        base = spark.read.schema(schema).parquet(*[f"{path}/{_BASE}/{p}" for p in parts])
        rows = rows.union(base.withColumn(_BATCH, F.lit(-1).cast("long")))
    return rows


def _latest(rows: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    others = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(_BATCH)).alias("_u"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_u.{c}").alias(c) for c in schema.names])


def fold_changes(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], part: Column, upto: int) -> None:
    """Fold the changes up to batch ``upto`` into the base, writing only the parts that they touch."""
    last, parts = _newest_fold(spark, path)
    if last >= upto:
        return
    name = F.coalesce(part.cast("string"), F.lit("none"))
    changed = _rows(spark, path, schema, last, upto, []).select(name.alias("part")).distinct()
    touched = [r["part"] for r in changed.collect()]
    rows = _rows(spark, path, schema, last, upto, [parts[p] for p in touched if p in parts])
    folder = f"fold={upto:012d}-{uuid.uuid4().hex[:8]}"
    folded = _latest(rows, schema, keys).withColumn(_PART, name)
    rebalanced(folded, [_PART]).write.partitionBy(_PART).parquet(f"{path}/{_BASE}/{folder}")
    create_text(spark, f"{path}/{_FOLDS}/{upto:012d}", json.dumps(parts | {p: f"{folder}/{_PART}={p}" for p in touched}))


def read_latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The table of :func:`latest_rows_writer`: one row per ``keys``."""
    last, parts = _newest_fold(spark, path)
    return _latest(_rows(spark, path, schema, last, float("inf"), list(parts.values())), schema, keys)
