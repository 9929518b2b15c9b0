"""Shared pieces of the ready-made jobs: inputs, outputs and the evaluation dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.session import new_work_dir
from featureflow.sources.tables import is_day_partitioned, read_table, table_path
from featureflow.sinks.tables import EVENT_PARTITIONS

# Default start (exclusive) and as-of date of the offline jobs over the order history.
HISTORY_START = dt.date(2025, 6, 30)
AS_OF = dt.date(2025, 12, 20)

JSON_ALL_FIELDS = {"ignoreNullFields": "false"}


def history(spark: SparkSession, tables_dir: str, name: str = "order_history") -> tuple[DataFrame, list[str] | None]:
    """The order event table and, if it is laid out by day, its partition columns."""
    path = table_path(tables_dir, name)
    parts = EVENT_PARTITIONS if is_day_partitioned(spark, path) else None
    return read_table(spark, path), parts


def output_dir(spark: SparkSession, given: str | None, label: str) -> str:
    """``given`` if set, else a fresh folder for ``label`` under the checkpoint directory."""
    return given or new_work_dir(spark, label)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Array and map columns as JSON text with every field present, NULL kept NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType)):
            c = F.to_json(c, JSON_ALL_FIELDS).alias(f.name)
        cols.append(c)
    return df.select(*cols)
