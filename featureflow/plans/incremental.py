"""Daily features kept up to date from newly landed events only.

A run reads what landed since the run before it, adds its partial results to a table
partitioned by event day, and computes the snapshot from the days that the longest period
covers.  An order that lands late adds to its own day, so later snapshots count it there.
Each run is noted once it is complete; running it again changes nothing, and a run that
failed midway replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.features import Feature, Op
from featureflow.functions.time import as_date, day_start
from featureflow.operators.offline import as_of_stamp, history_range
from featureflow.operators.partials import DAY, daily_partials, features_of_partials
from featureflow.plans.common import HISTORY_START, history, output_dir
from featureflow.plans.offline import AMOUNT, ORDER_FEATURES, TIME, order_features_sql, read_snapshot, since_sql
from featureflow.sinks.tables import rebalanced, write_snapshot
from featureflow.sources.tables import create_text, exists, file_names

RUN = "fs_run"
LANDED = "fs_ingestion_timestamp"
INCREMENTAL_FEATURES = [*ORDER_FEATURES, Feature("total_avg_30d", AMOUNT, Op.AVG, 30)]


def _replace(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Write ``rows``, replacing only the partitions that they belong to."""
    writer = rebalanced(rows, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def _stored(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The table at ``path``, which has the columns of ``rows``; empty if nothing was written yet."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def run_day(
    events: DataFrame,
    root: str,
    as_of: dt.date,
    features: Sequence[Feature] = tuple(INCREMENTAL_FEATURES),
    key: str = "customer_id",
    time_col: str = TIME,
    landed_col: str = LANDED,
    start: dt.date = HISTORY_START,
    partition_cols: Sequence[str] | None = None,
) -> bool:
    """Take in what landed up to the end of ``as_of`` and write that date's snapshot; False if that was done before.

    Runs go forward in time.  The snapshot has every key with a row after ``start`` up to
    ``as_of``; a NULL key is one too.
    """
    spark, runs = events.sparkSession, file_names(events.sparkSession, f"{root}/_runs")
    if as_of.isoformat() in runs:
        return False
    if runs and runs[-1] > as_of.isoformat():
        raise ValueError(f"the run of {runs[-1]} has taken in later events than those of {as_of}")

    landed = F.col(landed_col) < day_start(as_of + dt.timedelta(days=1))
    if runs:
        landed &= F.col(landed_col) >= day_start(as_date(runs[-1]) + dt.timedelta(days=1))
    new = history_range(events.where(landed), time_col, start, None, partition_cols)
    run = F.lit(as_of).alias(RUN)
    fields = list(dict.fromkeys(f.field for f in features))
    partials = daily_partials(new, key, time_col, fields).select("*", run)
    _replace(partials, f"{root}/partials", [DAY, RUN])
    partials = _stored(spark, f"{root}/partials", partials)

    # One row per key, with its first day, tells who belongs to a snapshot without older partial results.
    firsts = partials.where(F.col(RUN) == F.lit(as_of)).groupBy(key).agg(F.min(DAY).alias(DAY)).select("*", run)
    known = _stored(spark, f"{root}/keys", firsts).where(F.col(RUN) != F.lit(as_of)).select(F.col(key).alias("_key"), F.col(DAY).alias("_day"))
    _replace(firsts.join(known, firsts[key].eqNullSafe(known["_key"]) & (F.col("_day") <= F.col(DAY)), "left_anti"), f"{root}/keys", [RUN])

    longest = max(f.period_days for f in features)
    recent = partials.where(F.col(DAY).between(F.lit(as_of - dt.timedelta(days=longest - 1)), F.lit(as_of))).drop(RUN)
    keys = _stored(spark, f"{root}/keys", firsts).where(F.col(DAY) <= F.lit(as_of)).select(key)
    snapshot = features_of_partials(recent.unionByName(keys, allowMissingColumns=True), key, as_of, features)
    write_snapshot(as_of_stamp(snapshot, as_of), f"{root}/snapshots", dates=[as_of])
    create_text(spark, f"{root}/_runs/{as_of}", "")
    return True


def incremental_offline_features(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str = dt.date(2025, 12, 14),
    last: dt.date | str = dt.date(2025, 12, 20),
    root: str | None = None,
) -> DataFrame:
    """One run for each date from ``first`` to ``last``; returns the snapshots as the runs wrote them."""
    events, parts = history(spark, tables_dir)
    root, day, last = output_dir(spark, root, "incremental-features"), as_date(first), as_date(last)
    while day <= last:
        run_day(events, root, day, partition_cols=parts)
        day += dt.timedelta(days=1)
    return read_snapshot(spark, f"{root}/snapshots")


def _snapshot_sql(as_of: dt.date) -> str:
    known = f"(SELECT * FROM order_history WHERE {LANDED} < TIMESTAMPTZ '{as_of + dt.timedelta(days=1)} 00:00:00+00')"
    return order_features_sql(as_of, source=known).replace(
        "       CAST(", f"       avg({AMOUNT}) FILTER (WHERE {since_sql(30, as_of)}) AS total_avg_30d,\n       CAST(", 1
    )


INCREMENTAL_OFFLINE_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_snapshot_sql(dt.date(2025, 12, day))})" for day in range(14, 21)
)
