"""Daily health of the event feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from featureflow.functions.feeds import FEEDS, feed
from featureflow.operators.health import topic_health
from featureflow.plans.duck import json_object, utc_time
from featureflow.plans.ingestion import TOPIC_TABLES, topic_batch


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: volume, lost and unreadable records, and how long events took to arrive."""
    return reduce(DataFrame.unionByName, [topic_health(topic_batch(spark, tables_dir, name), feed(name)) for name in FEEDS])


def _feed_sql(name: str) -> str:
    time = f"json_extract_string(j, '$.{FEEDS[name].time_field}')"
    return f"""
SELECT '{name}' AS feed, day, count(*) AS records, CAST(coalesce(sum(o - before - 1), 0) AS BIGINT) AS lost,
       count(*) FILTER (WHERE v IS NULL) AS tombstones, count(*) FILTER (WHERE v IS NOT NULL AND j IS NULL) AS unreadable,
       count(*) FILTER (WHERE j IS NOT NULL AND happened IS NULL) AS no_time, median(delay) / 1e6 AS delay_median,
       list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[CAST((99 * count(delay) + 99) // 100 AS INTEGER)] / 1e6 AS delay_p99,
       max(delay) / 1e6 AS delay_max
FROM (SELECT *, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, lag(o) OVER (PARTITION BY p ORDER BY o) AS before,
             epoch_us(t) - epoch_us(happened) AS delay
      FROM (SELECT *, {utc_time(time)} AS happened
            FROM (SELECT *, {json_object('v')} AS j
                  FROM (SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS t, decode(value) AS v FROM {TOPIC_TABLES[name]}))))
GROUP BY day"""


FEED_HEALTH_SQL = " UNION ALL ".join(f"SELECT * FROM ({_feed_sql(name)})" for name in FEEDS)
