"""Streams over several topics: ingestion of all feeds, delivery times, versions of a feature table."""

import datetime as dt

import pytest

from featureflow.plans import online
from tests.conftest import tables_dir
from tests.support import assert_same, duck


def record(topic, offset, value):
    return (b"k", value.encode(), topic, 0, offset, dt.datetime(2025, 3, 1, 12), 0)


def test_a_new_feature_leaves_earlier_windows_as_they_were(spark, scratch):
    d = tables_dir("sf0.01")
    got = online.online_table_new_feature(spark, d, table=scratch)
    flat = got.selectExpr(
        "customer_id", "window.start AS window_start", "features['total-amount-sum-1h'] AS s", "last_order_at"
    )
    expected = """
        WITH r AS (SELECT *, fs_ingestion_timestamp >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS later FROM order_history),
        w AS (SELECT *, max(fs_ingestion_timestamp) OVER (PARTITION BY later) - INTERVAL 10 SECOND AS mark,
                     time_bucket(INTERVAL 5 SECOND, fs_ingestion_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ws
              FROM r)
        SELECT customer_id, ws AS window_start, sum(order_total_amount) AS s,
               max(order_created_at) FILTER (WHERE later) AS last_order_at
        FROM w WHERE ws + INTERVAL 5 SECOND <= mark GROUP BY customer_id, ws"""
    assert_same(flat.toPandas(), duck(d, expected))
