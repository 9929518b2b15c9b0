"""Offline feature jobs over the order event table.

Each job reads the history once.  The range filter compares the raw event time with
literals, so it reaches the Parquet scan; on a day-partitioned table it also prunes
partitions.  All features of a job, of whatever periods, come from one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.features import CustomFeature, Feature, Op
from featureflow.functions.packing import pack_features as pack_columns
from featureflow.functions.packing import prefix_feature_names
from featureflow.functions.time import as_date, utc_date
from featureflow.operators.offline import (
    as_of_stamp as stamp_as_of,
    history_range as restrict_range,
    in_days,
    keyed_features,
    keyed_projection as project_keyed,
    offline_features,
)
from featureflow.plans.common import AS_OF, HISTORY_START, history, nested_as_json, output_dir
from featureflow.sinks.tables import write_snapshot

AMOUNT = "order_total_amount"
TIME = "order_created_at"

# The order features of the daily offline job, named as the original job names them
# with "-" written "_".
ORDER_FEATURES = [
    Feature("total_amount_3d", AMOUNT, Op.SUM, 3),
    Feature("total_avg_3d", AMOUNT, Op.AVG, 3),
    Feature("total_amount_1d", AMOUNT, Op.SUM, 1),
]

MIXED_FEATURES = [
    Feature("amount_sum_7d", AMOUNT, Op.SUM, 7),
    Feature("amount_avg_30d", AMOUNT, Op.AVG, 30),
    Feature("amount_min_30d", AMOUNT, Op.MIN, 30),
    Feature("amount_max_30d", AMOUNT, Op.MAX, 30),
    Feature("amount_sum_90d", AMOUNT, Op.SUM, 90),
]

PERIODS = [1, 3, 7, 14, 30, 60, 90]


def _utc_day(col: str = TIME) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def ranged_history_sql(
    start: dt.date = HISTORY_START, end: dt.date | None = AS_OF, source: str = "order_history"
) -> str:
    """DuckDB SQL: the rows of ``source`` in the history range, with their UTC date ``d``."""
    upper = f" AND {_utc_day()} <= DATE '{end}'" if end else ""
    return f"SELECT *, {_utc_day()} AS d FROM {source} WHERE {_utc_day()} > DATE '{start}'{upper}"


def since_sql(days: int, as_of: dt.date = AS_OF) -> str:
    """DuckDB SQL condition: the row's date ``d`` is in the ``days``-day period."""
    return f"d >= DATE '{as_of - dt.timedelta(days=days - 1)}'"


_STAMP_SQL = (
    f"CAST({AS_OF.year} AS INTEGER) AS year, CAST({AS_OF.month} AS INTEGER) AS month, "
    f"CAST({AS_OF.day} AS INTEGER) AS day"
)


def order_features(
    df: DataFrame,
    as_of: dt.date | str = AS_OF,
    start: dt.date | str = HISTORY_START,
    bounded: bool = True,
    zero_fill: bool = False,
    partition_cols: list[str] | None = None,
) -> DataFrame:
    """Per customer: 3-day and 1-day amount sums and the 3-day average, as of a date."""
    return offline_features(
        df, "customer_id", TIME, start, as_of, ORDER_FEATURES,
        bounded=bounded, zero_fill=zero_fill, partition_cols=partition_cols,
    )


def offline_order_features(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str = AS_OF,
    start: dt.date | str = HISTORY_START,
    snapshots: str | None = None,
) -> DataFrame:
    """Daily batch: compute the order features as of ``as_of`` and store that date's snapshot.

    The snapshot table is partitioned by ``year``, ``month``, ``day``; re-running a
    date replaces its partition.  Returns the stored snapshot of that date.
    """
    as_of = as_date(as_of)
    df, parts = history(spark, tables_dir)
    out = output_dir(spark, snapshots, "offline-order-features")
    write_snapshot(order_features(df, as_of, start, partition_cols=parts), out, dates=[as_of])
    return read_snapshot(spark, out, as_of)


def read_snapshot(spark: SparkSession, path: str, as_of: dt.date | None = None) -> DataFrame:
    """The snapshot table at ``path``, or only the partition of ``as_of``."""
    snap = spark.read.parquet(path)
    if as_of is not None:
        snap = snap.where(
            (F.col("year") == as_of.year) & (F.col("month") == as_of.month) & (F.col("day") == as_of.day)
        )
    return snap


def order_features_sql(as_of: dt.date = AS_OF, start: dt.date = HISTORY_START, source: str = "order_history") -> str:
    """DuckDB SQL of :func:`order_features` over the table or subquery ``source``."""
    stamp = (
        f"CAST({as_of.year} AS INTEGER) AS year, CAST({as_of.month} AS INTEGER) AS month, "
        f"CAST({as_of.day} AS INTEGER) AS day"
    )
    return f"""
WITH h AS ({ranged_history_sql(start, as_of, source)})
SELECT customer_id,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(3, as_of)}), 0.0) AS total_amount_3d,
       avg({AMOUNT}) FILTER (WHERE {since_sql(3, as_of)}) AS total_avg_3d,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(1, as_of)}), 0.0) AS total_amount_1d,
       {stamp}
FROM h GROUP BY customer_id
"""


ORDER_FEATURES_SQL = order_features_sql()


def features_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five features of mixed periods (7, 30 and 90 days), one column each."""
    df, parts = history(spark, tables_dir)
    return offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, MIXED_FEATURES, partition_cols=parts)


FEATURES_WIDE_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(7)}), 0.0) AS amount_sum_7d,
       avg({AMOUNT}) FILTER (WHERE {since_sql(30)}) AS amount_avg_30d,
       min({AMOUNT}) FILTER (WHERE {since_sql(30)}) AS amount_min_30d,
       max({AMOUNT}) FILTER (WHERE {since_sql(30)}) AS amount_max_30d,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(90)}), 0.0) AS amount_sum_90d,
       {_STAMP_SQL}
FROM h GROUP BY customer_id
"""


def features_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features of :func:`features_wide` packed into one ``features`` map per key."""
    df, parts = history(spark, tables_dir)
    return offline_features(
        df, "customer_id", TIME, HISTORY_START, AS_OF, MIXED_FEATURES, map_name="features", partition_cols=parts
    )


def _single(spark: SparkSession, tables_dir: str, feature: Feature) -> DataFrame:
    df, parts = history(spark, tables_dir)
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, [feature], partition_cols=parts)
    return out.select("customer_id", feature.name)


def trailing_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the 7-day amount sum (0.0 when nothing is in period)."""
    return _single(spark, tables_dir, Feature("amount_sum_7d", AMOUNT, Op.SUM, 7))


def trailing_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the 7-day mean amount (older rows are not counted)."""
    return _single(spark, tables_dir, Feature("amount_avg_7d", AMOUNT, Op.AVG, 7))


def trailing_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the smallest amount of the last 7 days."""
    return _single(spark, tables_dir, Feature("amount_min_7d", AMOUNT, Op.MIN, 7))


def trailing_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the largest amount of the last 7 days."""
    return _single(spark, tables_dir, Feature("amount_max_7d", AMOUNT, Op.MAX, 7))


def _trailing_sql(name: str, agg: str) -> str:
    expr = f"{agg}({AMOUNT}) FILTER (WHERE {since_sql(7)})"
    if agg == "sum":
        expr = f"coalesce({expr}, 0.0)"
    return f"WITH h AS ({ranged_history_sql()}) SELECT customer_id, {expr} AS {name} FROM h GROUP BY customer_id"


TRAILING_SUM_SQL = _trailing_sql("amount_sum_7d", "sum")
TRAILING_AVG_SQL = _trailing_sql("amount_avg_7d", "avg")
TRAILING_MIN_SQL = _trailing_sql("amount_min_7d", "min")
TRAILING_MAX_SQL = _trailing_sql("amount_max_7d", "max")


def trailing_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-day average, minimum and maximum where older rows in range count as 0.0."""
    df, parts = history(spark, tables_dir)
    feats = [
        Feature("avg_3d", AMOUNT, Op.AVG, 3),
        Feature("min_3d", AMOUNT, Op.MIN, 3),
        Feature("max_3d", AMOUNT, Op.MAX, 3),
    ]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, zero_fill=True, partition_cols=parts)
    return out.select("customer_id", "avg_3d", "min_3d", "max_3d")


_ZERO_FILLED_3D = f"CASE WHEN {since_sql(3)} THEN {AMOUNT} ELSE 0.0 END"
TRAILING_ZERO_FILLED_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id, avg({_ZERO_FILLED_3D}) AS avg_3d, min({_ZERO_FILLED_3D}) AS min_3d,
       max({_ZERO_FILLED_3D}) AS max_3d
FROM h GROUP BY customer_id
"""


def features_no_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, minimum, maximum, mean and average over all rows in range, no period."""
    df, parts = history(spark, tables_dir)
    feats = [
        Feature("amount_sum", AMOUNT, Op.SUM),
        Feature("amount_min", AMOUNT, Op.MIN),
        Feature("amount_max", AMOUNT, Op.MAX),
        Feature("amount_mean", AMOUNT, Op.MEAN),
        Feature("amount_avg", AMOUNT, Op.AVG),
    ]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)
    return out.select("customer_id", *[f.name for f in feats])


FEATURES_NO_PERIOD_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id, sum({AMOUNT}) AS amount_sum, min({AMOUNT}) AS amount_min, max({AMOUNT}) AS amount_max,
       avg({AMOUNT}) AS amount_mean, avg({AMOUNT}) AS amount_avg
FROM h GROUP BY customer_id
"""


def features_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A declarative 7-day sum next to custom aggregates that state their own periods."""
    df, parts = history(spark, tables_dir)
    feats = [
        Feature("total_amount_7d", AMOUNT, Op.SUM, 7),
        CustomFeature("order_count_7d", F.count(F.when(in_days(AS_OF, 7), F.lit(1)))),
        CustomFeature(
            "scheduled_share_30d",
            F.avg(F.when(in_days(AS_OF, 30), F.when(F.col("order_scheduled") == "true", 1.0).otherwise(0.0))),
        ),
    ]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)
    return out.select("customer_id", *[f.name for f in feats])


FEATURES_CUSTOM_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(7)}), 0.0) AS total_amount_7d,
       count(*) FILTER (WHERE {since_sql(7)}) AS order_count_7d,
       avg(CASE WHEN order_scheduled IS NOT DISTINCT FROM 'true' THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE {since_sql(30)}) AS scheduled_share_30d
FROM h GROUP BY customer_id
"""


def features_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the 3-day sum of items per order (named as an average, as it always was)."""
    df, parts = history(spark, tables_dir)
    items = F.when(F.col("items").isNotNull(), F.size("items"))
    feats = [CustomFeature("avg_items_count", F.sum(F.when(in_days(AS_OF, 3), items).otherwise(F.lit(0))))]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)
    return out.select("customer_id", "avg_items_count")


FEATURES_ITEM_COUNT_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id, sum(CASE WHEN {since_sql(3)} THEN len(items) ELSE 0 END) AS avg_items_count
FROM h GROUP BY customer_id
"""


def offline_features_original_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order features by the original formula: no upper bound, older rows as 0.0."""
    df, parts = history(spark, tables_dir)
    return order_features(df, AS_OF, HISTORY_START, bounded=False, zero_fill=True, partition_cols=parts)


def _zero_filled(days: int) -> str:
    return f"CASE WHEN {since_sql(days)} THEN {AMOUNT} ELSE 0.0 END"


OFFLINE_FEATURES_ORIGINAL_FORMULA_SQL = f"""
WITH h AS ({ranged_history_sql(end=None)})
SELECT customer_id,
       coalesce(sum({_zero_filled(3)}), 0.0) AS total_amount_3d,
       avg({_zero_filled(3)}) AS total_avg_3d,
       coalesce(sum({_zero_filled(1)}), 0.0) AS total_amount_1d,
       {_STAMP_SQL}
FROM h GROUP BY customer_id
"""


def multi_period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount sums and order counts over seven trailing periods, from one read."""
    df, parts = history(spark, tables_dir)
    feats = [Feature(f"amount_sum_{n}d", AMOUNT, Op.SUM, n) for n in PERIODS]
    feats += [CustomFeature(f"order_count_{n}d", F.count(F.when(in_days(AS_OF, n), F.lit(1)))) for n in PERIODS]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)
    return out.select("customer_id", *[f.name for f in feats])


MULTI_PERIOD_FEATURES_SQL = (
    f"WITH h AS ({ranged_history_sql()}) SELECT customer_id, "
    + ", ".join(f"coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(n)}), 0.0) AS amount_sum_{n}d" for n in PERIODS)
    + ", "
    + ", ".join(f"count(*) FILTER (WHERE {since_sql(n)}) AS order_count_{n}d" for n in PERIODS)
    + " FROM h GROUP BY customer_id"
)


def merchant_offline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: 7-day order count, 30-day amount sum and mean, 30-day distinct customers."""
    df, parts = history(spark, tables_dir)
    feats = [
        CustomFeature("order_count_7d", F.count(F.when(in_days(AS_OF, 7), F.lit(1)))),
        Feature("amount_sum_30d", AMOUNT, Op.SUM, 30),
        Feature("amount_avg_30d", AMOUNT, Op.AVG, 30),
        CustomFeature("customers_30d", F.count_distinct(F.when(in_days(AS_OF, 30), F.col("customer_id")))),
    ]
    return offline_features(df, "merchant_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)


MERCHANT_OFFLINE_FEATURES_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT merchant_id,
       count(*) FILTER (WHERE {since_sql(7)}) AS order_count_7d,
       coalesce(sum({AMOUNT}) FILTER (WHERE {since_sql(30)}), 0.0) AS amount_sum_30d,
       avg({AMOUNT}) FILTER (WHERE {since_sql(30)}) AS amount_avg_30d,
       count(DISTINCT customer_id) FILTER (WHERE {since_sql(30)}) AS customers_30d,
       {_STAMP_SQL}
FROM h GROUP BY merchant_id
"""


def chained_aggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of daily totals: the largest daily spend in 7 days, active days in 30.

    The first aggregate reduces the history to one row per customer and day, so the
    second runs on at most (customers x days) rows.
    """
    df, parts = history(spark, tables_dir)
    daily = keyed_daily_totals(restrict_range(df, TIME, HISTORY_START, AS_OF, parts))
    feats = [
        CustomFeature("max_daily_amount_7d", F.max(F.when(in_days(AS_OF, 7), F.col("daily_amount")))),
        CustomFeature("active_days_30d", F.count(F.when(in_days(AS_OF, 30), F.lit(1)))),
    ]
    out = keyed_features(daily, "customer_id", "day_of_orders", AS_OF, feats)
    return out.select("customer_id", "max_daily_amount_7d", "active_days_30d")


def keyed_daily_totals(df: DataFrame) -> DataFrame:
    """Per customer and UTC day, the sum of non-NULL amounts (NULL if none)."""
    return df.groupBy("customer_id", utc_date(F.col(TIME)).alias("day_of_orders")).agg(
        F.sum(AMOUNT).alias("daily_amount")
    )


CHAINED_AGGREGATION_SQL = f"""
WITH h AS ({ranged_history_sql()}),
daily AS (SELECT customer_id, d, sum({AMOUNT}) AS daily_amount FROM h GROUP BY customer_id, d)
SELECT customer_id, max(daily_amount) FILTER (WHERE {since_sql(7)}) AS max_daily_amount_7d,
       count(*) FILTER (WHERE {since_sql(30)}) AS active_days_30d
FROM daily GROUP BY customer_id
"""


def approx_distinct_merchants(spark: SparkSession, tables_dir: str, rsd: float = 0.03) -> DataFrame:
    """Per customer, an estimate of distinct merchants in 30 days (HyperLogLog++, fixed memory per key)."""
    df, parts = history(spark, tables_dir)
    feats = [
        CustomFeature(
            "merchants_30d", F.approx_count_distinct(F.when(in_days(AS_OF, 30), F.col("merchant_id")), rsd)
        )
    ]
    out = offline_features(df, "customer_id", TIME, HISTORY_START, AS_OF, feats, partition_cols=parts)
    return out.select("customer_id", "merchants_30d")


APPROX_DISTINCT_MERCHANTS_EXACT_SQL = f"""
WITH h AS ({ranged_history_sql()})
SELECT customer_id, count(DISTINCT merchant_id) FILTER (WHERE {since_sql(30)}) AS merchants_30d
FROM h GROUP BY customer_id
"""


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per merchant, approximate median and 90th percentile of 30-day amounts.

    The quantile summary per key is bounded by ``accuracy`` (rank error at most
    n / accuracy), not by the number of orders.
    """
    df, parts = history(spark, tables_dir)
    q = F.percentile_approx(F.when(in_days(AS_OF, 30), F.col(AMOUNT)), [0.5, 0.9], accuracy)
    out = offline_features(
        df, "merchant_id", TIME, HISTORY_START, AS_OF, [CustomFeature("_q", q)], partition_cols=parts
    )
    return out.select(
        "merchant_id", F.col("_q")[0].alias("amount_p50"), F.col("_q")[1].alias("amount_p90")
    )


def history_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order history from after 2025-09-30 to 2025-11-30 inclusive, rows unchanged."""
    df, parts = history(spark, tables_dir)
    return nested_as_json(restrict_range(df, TIME, dt.date(2025, 9, 30), dt.date(2025, 11, 30), parts))


HISTORY_RANGE_SQL = f"""
SELECT * REPLACE (to_json(items)::VARCHAR AS items) FROM order_history
WHERE {_utc_day()} > DATE '2025-09-30' AND {_utc_day()} <= DATE '2025-11-30'
"""


def source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order event table as it is."""
    df, _ = history(spark, tables_dir)
    return nested_as_json(df)


SOURCE_TABLE_SQL = "SELECT * REPLACE (to_json(items)::VARCHAR AS items) FROM order_history"


def keyed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a customer, as key, amount, order time and ingestion time."""
    df, _ = history(spark, tables_dir)
    return project_keyed(df)


KEYED_PROJECTION_SQL = """
SELECT customer_id AS key, order_total_amount AS totalAmount, order_created_at AS orderCreatedAt,
       fs_ingestion_timestamp
FROM order_history WHERE customer_id IS NOT NULL
"""


def as_of_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts stamped with the as-of date's year, month and day."""
    df, _ = history(spark, tables_dir)
    return stamp_as_of(df.select("order_id", AMOUNT), AS_OF)


AS_OF_STAMP_SQL = f"SELECT order_id, order_total_amount, {_STAMP_SQL} FROM order_history"


def pack_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and calendar parts of each order folded into one ``features`` map."""
    df, _ = history(spark, tables_dir)
    cols = ["order_id", AMOUNT, "fs_year", "fs_month", "fs_day", "fs_hour"]
    return pack_columns(df.select(*cols), keep=["order_id"], map_name="features")


def feature_namespaces(spark: SparkSession, tables_dir: str, namespace: str = "orders") -> DataFrame:
    """The packed features with every name prefixed by ``namespace``."""
    return prefix_feature_names(features_packed(spark, tables_dir), namespace)

