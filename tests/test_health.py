"""Feed health against its SQL, and against a small topic worked out by hand."""

import datetime as dt

import pytest

from featureflow.functions.feeds import feed
from featureflow.operators import health
from featureflow.plans import health as jobs
from featureflow.sources.topics import ENVELOPE
from tests.conftest import tables_dir
from tests.support import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_health_matches_its_sql(spark, scale):
    d = tables_dir(scale)
    assert_same(jobs.feed_health(spark, d).toPandas(), duck(d, jobs.FEED_HEALTH_SQL))


@pytest.mark.parametrize("block", [1_000_000, 2])
def test_lost_records_and_delays(spark, monkeypatch, block):
    monkeypatch.setattr(health, "_BLOCK", block)
    noon = dt.datetime(2025, 12, 1, 12, tzinfo=dt.timezone.utc)

    def record(partition, offset, value, seconds=0.0):
        return (b"k", None if value is None else value.encode(), "t", partition, offset, noon + dt.timedelta(seconds=seconds), 0)

    made = '{"created_at":"2025-12-01T12:00:00.000Z"}'
    rows = [record(0, 3, made, 1), record(0, 4, made, 2.5), record(0, 9, made, -1), record(0, 9, made, -1), record(1, 0, None), record(1, 2, ""),
            record(1, 3, '{"created_at":"yesterday"}'), record(1, 10, made, 86400)]
    got = health.topic_health(spark.createDataFrame(rows, ENVELOPE), feed("consumer-events")).orderBy("day").collect()
    assert [tuple(r)[2:] for r in got] == [(6, 5, 1, 1, 1, 1.0, 2.5, 2.5), (1, 6, 0, 0, 0, 86400.0, 86400.0, 86400.0)]
