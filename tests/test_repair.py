"""Quarantined orders that are landed after all, and customers erased from stored events."""

import datetime as dt

import pytest

from featureflow.operators.ingest import ingest
from featureflow.plans import repair
from featureflow.sinks.quarantine import read_events, read_quarantine
from featureflow.sources.topics import ENVELOPE
from tests.conftest import tables_dir
from tests.support import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_orders_match_their_sql(spark, scale):
    d = tables_dir(scale)
    assert_same(repair.replay_quarantined_orders(spark, d).toPandas(), duck(d, repair.REPLAY_QUARANTINED_ORDERS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_orders_match_their_sql(spark, scale):
    d = tables_dir(scale)
    got = repair.erase_customer_data(spark, d).toPandas().drop(columns=["items", "fs_ingestion_timestamp"])
    expected = duck(d, repair.ERASE_CUSTOMER_DATA_SQL)
    assert expected["customer_id"].isna().any()
    assert_same(got, expected)


def record(topic, offset, value, key="k"):
    return (key.encode(), value.encode(), topic, 0, offset, dt.datetime(2025, 3, 1, 12), 0)


def test_a_record_leaves_the_quarantine_once(spark, scratch):
    # Orders made up for the test.
    made = [
        ('"2025-03-01 07:30:00-03:00"', '"12.50"', "10:30 12.5"),
        ("1740825000000", "7", "10:30 7.0"),
        ('"2025-02-30T10:00:00Z"', "7", None),
        ('"2025-03-01T10:00:00.000Z"', '" 7"', None),
        ('"2025-03-01T10:00:00.000Z"', "3", "10:00 3.0"),  # nothing wrong with it
    ]
    rows = [
        record("order-events", i, f'{{"order_id":"{i}","customer_id":"c","order_created_at":{t},"order_total_amount":{a}}}')
        for i, (t, a, _) in enumerate(made)
    ]
    rows.append(rows[0])
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/order_topic.parquet")
    events, held = f"{scratch}/events", f"{scratch}/held"
    repair.replay_quarantined_orders(spark, scratch, events, held)
    records = spark.read.parquet(held).schema
    assert not repair.replay_quarantine(spark, held, events, records)
    schema = ingest(spark.createDataFrame([], ENVELOPE), "order-events").schema
    landed = read_events(spark, events, schema).select("order_id", "fs_hour", "fs_minute", "order_total_amount").collect()
    expected = [(str(i), x) for i, (_, _, x) in enumerate(made) if x]
    found = sorted((r.order_id, f"{r.fs_hour}:{r.fs_minute:02d} {r.order_total_amount}") for r in landed)
    assert found == sorted([*expected, expected[0]])
    assert sorted(r.offset for r in read_quarantine(spark, held, events, records).collect()) == [2, 3]
