"""Jobs that give each order what was known when it was placed, and measure late landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions.time import utc_date
from featureflow.operators.asof import late_rows_by_delay, trailing_totals_as_of, versions_as_of
from featureflow.plans.common import history
from featureflow.plans.duck import typed_sql
from featureflow.plans.offline import AMOUNT, TIME
from featureflow.plans.orders import feed_rows

LANDED = "fs_ingestion_timestamp"
RESTAURANT_ATTRIBUTES = ["price_range", "average_ticket", "minimum_order_value", "enabled"]
WATERMARK_DELAYS = [
    dt.timedelta(seconds=10),
    dt.timedelta(minutes=10),
    dt.timedelta(hours=1),
    dt.timedelta(hours=6),
    dt.timedelta(days=1),
    dt.timedelta(days=3),
    dt.timedelta(days=30),
]


def order_restaurant_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of the history with its restaurant's attributes as they were when it was placed."""
    orders, _ = history(spark, tables_dir)
    versions = feed_rows(spark, tables_dir, "restaurant-events", keep=["offset", "timestamp", "partition"])
    out = versions_as_of(
        orders.select("order_id", "merchant_id", TIME, AMOUNT), versions, "merchant_id", TIME,
        "id", "created_at", ["offset", "timestamp", "partition"], RESTAURANT_ATTRIBUTES,
    )
    return out.withColumnRenamed("_since", "restaurant_since")


ORDER_RESTAURANT_AS_OF_SQL = f"""
WITH v AS (
  SELECT id, created_at, {", ".join(RESTAURANT_ATTRIBUTES)}
  FROM ({typed_sql("restaurant-events", "restaurant_topic", 'partition, "offset", timestamp')})
  WHERE id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY "offset" DESC, timestamp DESC, partition DESC) = 1)
SELECT o.order_id, o.merchant_id, o.{TIME}, o.{AMOUNT},
       {", ".join(f"v.{c}" for c in RESTAURANT_ATTRIBUTES)}, v.created_at AS restaurant_since
FROM order_history o ASOF LEFT JOIN v ON o.merchant_id = v.id AND o.{TIME} >= v.created_at
"""


def order_scoring_features(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per new order, its customer's and restaurant's trailing features as known the day before.

    Orders come from the topic, one per id (the first record of it); the features come
    from history that had landed before the order's day, so a score computed then and one
    computed today agree.
    """
    records = feed_rows(spark, tables_dir, "order-events", keep=["timestamp", "partition", "offset"])
    order = F.struct("order_id", "customer_id", "merchant_id", TIME)
    orders = (
        records.where(F.col("order_id").isNotNull() & F.col(TIME).isNotNull())
        .groupBy(F.col("order_id").alias("_id"))
        .agg(F.min_by(order, F.struct("timestamp", "partition", "offset")).alias("_o"))
        .select("_o.*")
        .withColumn("_day", utc_date(F.col(TIME)))
    )
    past, _ = history(spark, tables_dir)
    scored = orders
    for key in ("customer_id", "merchant_id"):
        totals = trailing_totals_as_of(orders, past, key, "_day", TIME, LANDED, AMOUNT, days)
        who = key.removesuffix("_id")
        totals = totals.select(
            key, "_day", F.col("orders").alias(f"_{who}_n"), F.col("amount_sum").alias(f"_{who}_s"),
            F.col("amounts").alias(f"_{who}_c"),
        )
        scored = scored.join(totals, [key, "_day"], "left")

    def mean(who: str) -> F.Column:
        return F.when(F.col(f"_{who}_c") > 0, F.col(f"_{who}_s") / F.col(f"_{who}_c"))

    return scored.select(
        "order_id", "customer_id", "merchant_id", TIME,
        F.coalesce("_customer_n", F.lit(0)).alias(f"customer_orders_{days}d"),
        F.coalesce("_customer_s", F.lit(0.0)).alias(f"customer_amount_sum_{days}d"),
        mean("customer").alias(f"customer_amount_avg_{days}d"),
        F.coalesce("_merchant_n", F.lit(0)).alias(f"merchant_orders_{days}d"),
        mean("merchant").alias(f"merchant_amount_avg_{days}d"),
    )


def _trailing_sql(key: str) -> str:
    return f"""
  SELECT o.order_id, count(h.{TIME}) AS n, sum(h.{AMOUNT}) AS s, avg(h.{AMOUNT}) AS a
  FROM o LEFT JOIN order_history h ON h.{key} = o.{key}
   AND CAST(h.{LANDED} AT TIME ZONE 'UTC' AS DATE) < o.d
   AND CAST(h.{TIME} AT TIME ZONE 'UTC' AS DATE) BETWEEN o.d - 30 AND o.d - 1
  GROUP BY o.order_id"""


ORDER_SCORING_FEATURES_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, merchant_id, {TIME}, CAST({TIME} AT TIME ZONE 'UTC' AS DATE) AS d
  FROM ({typed_sql("order-events", "order_topic", 'partition, "offset", timestamp')})
  WHERE order_id IS NOT NULL AND {TIME} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp, partition, "offset") = 1),
c AS ({_trailing_sql("customer_id")}),
m AS ({_trailing_sql("merchant_id")})
SELECT o.order_id, customer_id, merchant_id, {TIME}, c.n AS customer_orders_30d,
       coalesce(c.s, 0.0) AS customer_amount_sum_30d, c.a AS customer_amount_avg_30d,
       m.n AS merchant_orders_30d, m.a AS merchant_amount_avg_30d
FROM o JOIN c ON c.order_id = o.order_id JOIN m ON m.order_id = o.order_id
"""


def watermark_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders each possible watermark delay would treat as late."""
    df, _ = history(spark, tables_dir)
    return late_rows_by_delay(df, TIME, LANDED, AMOUNT, WATERMARK_DELAYS)


WATERMARK_LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT {AMOUNT} AS a, epoch_us(max({TIME}) OVER (ORDER BY epoch_us({LANDED})
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us({TIME}) AS lag
  FROM order_history WHERE {TIME} IS NOT NULL),
d AS (SELECT unnest([{", ".join(str(int(d.total_seconds())) for d in WATERMARK_DELAYS)}])::BIGINT AS delay_seconds)
SELECT delay_seconds, (SELECT count(*) FROM r) AS row_count, count(a.lag) AS late_rows,
       count(a.lag) / nullif((SELECT count(*) FROM r), 0) AS late_share, coalesce(sum(a.a), 0.0) AS late_amount
FROM d LEFT JOIN r a ON a.lag > d.delay_seconds * 1000000
GROUP BY delay_seconds
"""
