"""Daily features from partial results equal those of all events together."""

import datetime as dt

import pytest

from featureflow.functions.features import Feature, Op
from featureflow.operators.offline import offline_features
from featureflow.plans import incremental
from tests.conftest import tables_dir
from tests.support import assert_same, duck

EVENTS = "customer_id string, order_total_amount double, order_created_at timestamp, fs_ingestion_timestamp timestamp"


def at(day, hour=12):
    return dt.datetime(2025, 12, day, hour, tzinfo=dt.timezone.utc)


def test_snapshots_match_their_sql(spark):
    d = tables_dir("sf0.01")
    assert_same(incremental.incremental_offline_features(spark, d).toPandas(), duck(d, incremental.INCREMENTAL_OFFLINE_FEATURES_SQL))


def test_runs_take_in_late_orders_once(spark, scratch):
    # Made-up orders: one lands two days late, one is dated after it landed, one has no customer, one no time.
    rows = [
        ("a", 10.0, at(1), at(1)), ("a", 4.0, at(2), at(4)), ("b", 6.0, at(3), at(2)), (None, None, at(2), at(2)), ("c", 1.0, None, at(2)),
        ("a", 10.0, at(1), at(1)), ("d", 5.0, at(4), at(4, 23)),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    features = [Feature(op.value, "order_total_amount", op, days) for op, days in ((Op.SUM, 2), (Op.AVG, 3), (Op.MIN, 30), (Op.MAX, 3))]
    start = dt.date(2025, 11, 1)
    for day in (2, 3, 4):
        as_of = dt.date(2025, 12, day)
        assert incremental.run_day(events, scratch, as_of, features, start=start)
        assert not incremental.run_day(events, scratch, as_of, features, start=start)
        known = events.where(f"fs_ingestion_timestamp < timestamp '2025-12-{day + 1:02d} 00:00:00Z'")
        want = offline_features(known, "customer_id", "order_created_at", start, as_of, features)
        got = incremental.read_snapshot(spark, f"{scratch}/snapshots", as_of)
        assert_same(got.toPandas(), want.toPandas())
    with pytest.raises(ValueError):
        incremental.run_day(events, scratch, dt.date(2025, 12, 1), features, start=start)
    # The last run read one day of events: what it stored are the late order and the new one.
    stored = spark.read.parquet(f"{scratch}/partials").where("fs_run = '2025-12-04'")
    assert {(r.customer_id, r.fs_date.day) for r in stored.collect()} == {("a", 2), ("d", 4)}
