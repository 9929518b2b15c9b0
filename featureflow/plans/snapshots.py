"""Jobs over daily feature snapshots: repair, change publishing, statistics and jobs from settings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.functions.features import Feature
from featureflow.functions.feeds import FEEDS
from featureflow.functions.time import as_date, utc_date
from featureflow.operators.offline import DATE_COLUMNS, history_range, offline_features
from featureflow.operators.statistics import feature_statistics as describe_features
from featureflow.plans.common import AS_OF, HISTORY_START, history, output_dir
from featureflow.plans.flows import (
    OFFLINE_BACKFILL_RANGE_SQL,
    backfill_order_features,
    daily_order_totals,
    offline_backfill_range,
)
from featureflow.plans.offline import (
    AMOUNT,
    ORDER_FEATURES,
    TIME,
    order_features,
    order_features_sql,
    ranged_history_sql,
    read_snapshot,
)
from featureflow.plans.orders import feed_rows
from featureflow.sinks.state import apply_changes, replace_state
from featureflow.sinks.tables import write_snapshot

LANDED = "fs_ingestion_timestamp"
FIRST, LAST = dt.date(2025, 12, 1), dt.date(2025, 12, 31)
ORDER_FEATURE_NAMES = [f.name for f in ORDER_FEATURES]
# Amounts that are this close count as equal when snapshots are compared.
TOLERANCE = 0.005


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def differs(left: Column, right: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two feature values differ: only one is NULL, or they are further apart than ``tolerance``."""
    return (left.isNull() != right.isNull()) | F.coalesce(F.abs(left - right) > F.lit(tolerance), F.lit(False))


def _any_differs(left: str, right: str, names: Sequence[str]) -> Column:
    out = F.lit(False)
    for name in names:
        out |= differs(F.col(f"{left}.{name}"), F.col(f"{right}.{name}"))
    return out


def repair_snapshots(
    spark: SparkSession, true: DataFrame, path: str, key: str, names: Sequence[str], corrections: str
) -> DataFrame:
    """Correct the snapshots stored at ``path`` so that they equal ``true``; returns the corrections.

    A correction is a row of ``true`` that is missing from its date's snapshot or differs
    from it.  They are stored at ``corrections`` first; then only the dates that have any
    are rewritten, so repairing again finds nothing and writes nothing.
    """
    same_row = F.col(f"t.{key}").eqNullSafe(F.col(f"s.{key}"))
    for c in DATE_COLUMNS:
        same_row &= F.col(f"t.{c}") == F.col(f"s.{c}")
    stored = read_snapshot(spark, path)
    marked = stored.withColumn("_stored", F.lit(True))
    wrong = true.alias("t").join(marked.alias("s"), same_row, "left").where(
        F.col("s._stored").isNull() | _any_differs("t", "s", names)
    )
    wrong.select("t.*").write.parquet(corrections)
    fixes = spark.read.schema(true.schema).parquet(corrections)
    dates = [dt.date(r.year, r.month, r.day) for r in fixes.select(*DATE_COLUMNS).distinct().collect()]
    if dates:
        affected = stored.join(F.broadcast(spark.createDataFrame(
            [(d.year, d.month, d.day) for d in dates], "year int, month int, day int")), DATE_COLUMNS, "left_semi")
        kept = affected.alias("s").join(fixes.alias("t"), same_row, "left_anti")
        write_snapshot(kept.unionByName(fixes), path, dates=dates)
    return fixes


def late_snapshot_repair(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str = FIRST,
    last: dt.date | str = LAST,
    snapshots: str | None = None,
) -> DataFrame:
    """Correct daily customer snapshots after orders landed late; returns the corrected rows.

    The first snapshots hold what had landed by the end of each date; they are stored one
    partition per date and then brought to what all rows give.
    """
    first, last = as_date(first), as_date(last)
    df, parts = history(spark, tables_dir)
    out = output_dir(spark, snapshots, "repaired-snapshots")
    landed = daily_order_totals(df, last, partition_cols=parts, landed_col=LANDED)
    write_snapshot(backfill_order_features(df, first, last, daily=landed), out, dates=_dates(first, last))
    true = offline_backfill_range(spark, tables_dir, first, last)
    return repair_snapshots(
        spark, true, out, "customer_id", ORDER_FEATURE_NAMES, output_dir(spark, None, "snapshot-corrections")
    )


_FIRST_SNAPSHOTS_SQL = OFFLINE_BACKFILL_RANGE_SQL.replace(
    "ON h.d <= dates.e", f"ON h.d <= dates.e AND CAST({LANDED} AT TIME ZONE 'UTC' AS DATE) <= dates.e"
)


def _differs_sql(left: str, right: str) -> str:
    return " OR ".join(
        f"({left}.{n} IS NULL) <> ({right}.{n} IS NULL) OR coalesce(abs({left}.{n} - {right}.{n}) > {TOLERANCE}, false)"
        for n in ORDER_FEATURE_NAMES
    )


LATE_SNAPSHOT_REPAIR_SQL = f"""
SELECT t.* FROM ({OFFLINE_BACKFILL_RANGE_SQL}) t
LEFT JOIN (SELECT *, true AS stored FROM ({_FIRST_SNAPSHOTS_SQL})) s
  ON t.customer_id IS NOT DISTINCT FROM s.customer_id AND t.year = s.year AND t.month = s.month AND t.day = s.day
WHERE s.stored IS NULL OR {_differs_sql("t", "s")}
"""


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Per ``key`` that changed: ``change`` (insert, update or delete) and the new values.

    Rows without a key are left out, unchanged ones too.
    """
    o = old.where(F.col(key).isNotNull()).withColumn("_there", F.lit(True)).alias("o")
    n = new.where(F.col(key).isNotNull()).withColumn("_there", F.lit(True)).alias("n")
    change = (
        F.when(F.col("o._there").isNull(), "insert")
        .when(F.col("n._there").isNull(), "delete")
        .when(_any_differs("o", "n", names), "update")
    )
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    return joined.select(
        F.coalesce(f"o.{key}", f"n.{key}").alias(key), change.alias("change"), *[F.col(f"n.{c}") for c in names]
    ).where(F.col("change").isNotNull())


def publish_feature_changes(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, days: int = 30, store: str | None = None
) -> DataFrame:
    """Bring a serving store from yesterday's customer features to today's; returns the changes.

    Customers without an order in the last ``days`` days have no features and are deleted.
    """
    as_of = as_date(as_of)
    df, parts = history(spark, tables_dir)

    def snapshot(day: dt.date) -> DataFrame:
        rows = order_features(df, day, day - dt.timedelta(days=days), partition_cols=parts)
        return rows.where(F.col("customer_id").isNotNull()).select("customer_id", *ORDER_FEATURE_NAMES)

    store = output_dir(spark, store, "serving-customer-features")
    old = replace_state(spark, snapshot(as_of - dt.timedelta(days=1)), store, "customer_id")
    log = output_dir(spark, None, "serving-changes")
    snapshot_changes(old, snapshot(as_of), "customer_id", ORDER_FEATURE_NAMES).write.parquet(log)
    changes = spark.read.parquet(log)
    apply_changes(spark, changes, store, "customer_id")
    return changes


PUBLISH_FEATURE_CHANGES_SQL = f"""
WITH o AS (SELECT * FROM ({order_features_sql(dt.date(2025, 12, 19), dt.date(2025, 11, 19))})
           WHERE customer_id IS NOT NULL),
n AS (SELECT * FROM ({order_features_sql(dt.date(2025, 12, 20), dt.date(2025, 11, 20))})
      WHERE customer_id IS NOT NULL)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join(f"n.{c}" for c in ORDER_FEATURE_NAMES)}
FROM o FULL JOIN n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL OR {_differs_sql("o", "n")}
"""


@dataclass(frozen=True)
class FeatureJob:
    """An offline feature job as data.

    ``source`` is a stored table, or a feed whose topic is ingested (see
    :data:`featureflow.functions.feeds.FEEDS`).
    """

    name: str
    source: str
    key: str
    time_field: str
    start: dt.date
    as_of: dt.date
    features: tuple[Feature, ...]

    @classmethod
    def from_settings(cls, settings: Mapping) -> FeatureJob:
        """A job from plain settings; each feature has ``name``, ``field``, ``op`` and ``period_days``."""
        values = dict(settings)
        values["start"], values["as_of"] = as_date(values["start"]), as_date(values["as_of"])
        values["features"] = tuple(Feature(**f) for f in values["features"])
        return cls(**values)


# Two jobs on different inputs, keys and clocks.
FEATURE_JOBS = [
    {
        "name": "merchants_by_landing", "source": "order_history", "key": "merchant_id", "time_field": LANDED,
        "start": "2025-06-30", "as_of": "2025-12-20",
        "features": [
            {"name": "amount-sum-7d", "field": AMOUNT, "op": "sum", "period_days": 7},
            {"name": "amount-max-30d", "field": AMOUNT, "op": "max", "period_days": 30},
        ],
    },
    {
        "name": "platforms", "source": "order-events", "key": "origin_platform", "time_field": TIME,
        "start": "2025-11-30", "as_of": "2025-12-20",
        "features": [
            {"name": "amount-avg-7d", "field": AMOUNT, "op": "avg", "period_days": 7},
            {"name": "amount-min-1d", "field": AMOUNT, "op": "min", "period_days": 1},
        ],
    },
]


def run_feature_job(spark: SparkSession, tables_dir: str, job: FeatureJob, snapshots: str) -> DataFrame:
    """Compute a job's features and store its date's snapshot at ``snapshots``; returns that snapshot."""
    if job.source in FEEDS:
        df, parts = feed_rows(spark, tables_dir, job.source), None
    else:
        df, parts = history(spark, tables_dir, job.source)
    unknown = sorted({job.key, job.time_field, *(f.field for f in job.features)} - set(df.columns))
    if unknown:
        raise ValueError(f"job {job.name}: {job.source} has no fields {unknown}")
    # Day partitions are those of the event time; another clock can't use them.
    parts = parts if job.time_field == TIME else None
    features = offline_features(
        df, job.key, job.time_field, job.start, job.as_of, job.features, map_name="features", partition_cols=parts
    )
    features = features.select(F.col(job.key).cast("string").alias("key"), "features", *DATE_COLUMNS)
    write_snapshot(features, snapshots, dates=[job.as_of])
    return read_snapshot(spark, snapshots, job.as_of)


def configured_feature_jobs(
    spark: SparkSession, tables_dir: str, jobs: Sequence[Mapping] = FEATURE_JOBS, root: str | None = None
) -> DataFrame:
    """Run the feature jobs that settings declare, each with its own snapshot table under ``root``."""
    root = output_dir(spark, root, "feature-jobs")
    out = None
    for job in [FeatureJob.from_settings(s) for s in jobs]:
        rows = run_feature_job(spark, tables_dir, job, f"{root}/{job.name}")
        rows = rows.select(F.lit(job.name).alias("job"), "key", "features", *DATE_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no feature jobs are declared")
    return out


def merchant_backfill(
    df: DataFrame, first: dt.date, last: dt.date, start: dt.date = HISTORY_START, parts: list[str] | None = None
) -> DataFrame:
    """The merchant features of every as-of date from ``first`` to ``last``.

    History is reduced to one row per merchant, customer and day.  A customer counts for a
    merchant on the dates from an order's day until 30 days later or their next order, so
    these stretches don't overlap and distinct customers are a sum; stretches are counted
    per merchant before they are spread over dates.
    """
    rows = history_range(df, TIME, start, last, parts)
    daily = rows.groupBy("merchant_id", "customer_id", utc_date(F.col(TIME)).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("s"), F.count(AMOUNT).alias("c")
    )
    lo, hi = F.lit(first), F.lit(last)
    zero = F.lit(0)

    def spread(df: DataFrame, begin: Column, end: Column, *values: Column) -> DataFrame:
        begin, end = F.greatest(begin, lo), F.least(end, hi)
        return df.where(begin <= end).select("merchant_id", F.explode(F.sequence(begin, end)).alias("e"), "d", *values)

    totals = daily.groupBy("merchant_id", "d").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    sums = spread(
        totals, F.col("d"), F.date_add("d", 29), F.col("n"), F.col("s"), F.col("c"), zero.alias("u")
    ).withColumn("n", F.when(F.col("d") >= F.date_sub("e", 6), F.col("n")).otherwise(zero))
    following = F.lead("d").over(Window.partitionBy("merchant_id", "customer_id").orderBy("d"))
    until = F.least(F.date_add("d", 29), F.date_sub(following, 1))
    stretches = (
        daily.where(F.col("customer_id").isNotNull())
        .withColumn("until", until)
        .groupBy("merchant_id", "d", "until")
        .agg(F.count(F.lit(1)).alias("u"))
    )
    none = F.lit(None).cast("double")
    customers = spread(stretches, F.col("d"), F.col("until"), zero.alias("n"), none.alias("s"), zero.alias("c"), F.col("u"))
    since = totals.groupBy("merchant_id").agg(F.min("d").alias("d"))
    present = spread(since, F.col("d"), hi, zero.alias("n"), none.alias("s"), zero.alias("c"), zero.alias("u"))
    return (
        sums.unionByName(customers)
        .unionByName(present)
        .groupBy("merchant_id", "e")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("u").alias("u"))
        .select(
            "merchant_id",
            F.col("n").alias("order_count_7d"),
            F.coalesce("s", F.lit(0.0)).alias("amount_sum_30d"),
            F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("amount_avg_30d"),
            F.col("u").alias("customers_30d"),
            F.year("e").alias("year"), F.month("e").alias("month"), F.dayofmonth("e").alias("day"),
        )
    )


MERCHANT_FEATURE_NAMES = ["order_count_7d", "amount_sum_30d", "amount_avg_30d", "customers_30d"]


def feature_statistics(
    spark: SparkSession, tables_dir: str, first: dt.date | str = FIRST, last: dt.date | str = LAST
) -> DataFrame:
    """Per feature and as-of date, the size, NULLs and spread of the customer and merchant snapshots."""
    first, last = as_date(first), as_date(last)
    df, parts = history(spark, tables_dir)
    merchants = output_dir(spark, None, "merchant-backfill")
    write_snapshot(merchant_backfill(df, first, last, parts=parts), merchants, dates=_dates(first, last))
    tables = {
        "customer": (offline_backfill_range(spark, tables_dir, first, last), ORDER_FEATURE_NAMES),
        "merchant": (read_snapshot(spark, merchants), MERCHANT_FEATURE_NAMES),
    }
    stats = [
        describe_features(snapshots, names, DATE_COLUMNS).select(F.lit(table).alias("feature_table"), "*")
        for table, (snapshots, names) in tables.items()
    ]
    return stats[0].unionByName(stats[1])


_MERCHANT_BACKFILL_SQL = f"""
WITH h AS ({ranged_history_sql(HISTORY_START, LAST)}),
dates AS (SELECT CAST(range AS DATE) AS e FROM range(DATE '2025-12-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT merchant_id, e, count(*) FILTER (WHERE d >= e - 6) AS order_count_7d,
       coalesce(sum({AMOUNT}) FILTER (WHERE d >= e - 29), 0.0) AS amount_sum_30d,
       avg({AMOUNT}) FILTER (WHERE d >= e - 29) AS amount_avg_30d,
       count(DISTINCT customer_id) FILTER (WHERE d >= e - 29) AS customers_30d
FROM h JOIN dates ON h.d <= dates.e GROUP BY merchant_id, e
"""


def _statistics_sql(table: str, name: str, source: str) -> str:
    return f"""
SELECT '{table}' AS feature_table, '{name}' AS feature, CAST(year(e) AS INTEGER) AS year,
       CAST(month(e) AS INTEGER) AS month, CAST(day(e) AS INTEGER) AS day, count(*) AS row_count,
       count(*) - count({name}) AS null_count, CAST(min({name}) AS DOUBLE) AS min_value,
       CAST(max({name}) AS DOUBLE) AS max_value, CAST(avg({name}) AS DOUBLE) AS mean_value,
       CAST(median({name}) AS DOUBLE) AS median_value
FROM {source} GROUP BY e"""


FEATURE_STATISTICS_SQL = (
    f"WITH c AS (SELECT *, make_date(year, month, day) AS e FROM ({OFFLINE_BACKFILL_RANGE_SQL})), "
    f"m AS ({_MERCHANT_BACKFILL_SQL}) "
    + " UNION ALL ".join(
        [_statistics_sql("customer", n, "c") for n in ORDER_FEATURE_NAMES]
        + [_statistics_sql("merchant", n, "m") for n in MERCHANT_FEATURE_NAMES]
    )
)
