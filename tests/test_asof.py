"""What was known when an order was placed, on small rows with hand-worked results."""

import datetime as dt

import pytest

from featureflow.operators.asof import late_rows_by_delay, trailing_totals_as_of, versions_as_of
from featureflow.plans import asof
from tests.conftest import tables_dir
from tests.support import assert_same, duck


def at(text):
    return dt.datetime.fromisoformat(text)


def test_events_take_the_latest_version_not_after_them(spark):
    versions = spark.createDataFrame(
        [
            ("r1", at("2025-03-01 00:00:00"), 1, "old"),
            ("r1", at("2025-03-05 00:00:00"), 2, "loses the tie"),
            ("r1", at("2025-03-05 00:00:00"), 3, "midnight"),
            ("r1", at("2025-03-05 12:00:00"), 4, None),
            (None, at("2025-03-01 00:00:00"), 5, "no key"),
        ],
        "id string, made timestamp, n int, v string",
    )
    events = spark.createDataFrame(
        [
            (1, "r1", at("2025-02-28 23:59:59")),
            (2, "r1", at("2025-03-04 23:59:59")),
            (3, "r1", at("2025-03-05 00:00:00")),
            (3, "r1", at("2025-03-05 00:00:00")),
            (4, "r1", at("2025-03-09 08:00:00")),
            (5, "r2", at("2025-03-09 08:00:00")),
            (6, None, at("2025-03-09 08:00:00")),
            (7, "r1", None),
        ],
        "e int, r string, t timestamp",
    )
    out = versions_as_of(events, versions, "r", "t", "id", "made", ["n"], ["v"])
    assert sorted((r.e, r.v or "", str(r._since)[:10]) for r in out.collect()) == [
        (1, "", "None"), (2, "old", "2025-03-01"), (3, "midnight", "2025-03-05"), (3, "midnight", "2025-03-05"),
        (4, "", "2025-03-05"), (5, "", "None"), (6, "", "None"), (7, "", "None"),
    ]


def test_trailing_totals_ignore_what_landed_later(spark):
    past = spark.createDataFrame(
        [
            ("a", at("2025-03-01 10:00:00"), at("2025-03-01 10:00:01"), 5.0),
            ("a", at("2025-03-02 10:00:00"), at("2025-03-04 10:00:00"), 7.0),  # landed two days late
            ("a", at("2025-03-03 23:00:00"), at("2025-03-03 23:00:01"), None),
            (None, at("2025-03-03 23:00:00"), at("2025-03-03 23:00:01"), 9.0),
        ],
        "k string, t timestamp, l timestamp, a double",
    )
    days = [dt.date(2025, 3, d) for d in (1, 2, 4, 5, 9)]
    wanted = spark.createDataFrame([("a", d) for d in days] + [(None, days[0])], "k string, d date")
    out = trailing_totals_as_of(wanted, past, "k", "d", "t", "l", "a", 3)
    assert sorted((r.d.day, r.orders, r.amount_sum, r.amounts) for r in out.collect()) == [
        (2, 1, 5.0, 1), (4, 2, 5.0, 1), (5, 2, 7.0, 1),
    ]


def test_late_rows_count_against_strictly_earlier_landings(spark):
    rows = spark.createDataFrame(
        [
            (at("2025-03-01 10:00:00"), at("2025-03-01 10:00:01"), 1.0),
            (at("2025-03-01 09:00:00"), at("2025-03-01 10:00:01"), 2.0),  # landed together: no lag
            (at("2025-03-01 09:59:50"), at("2025-03-01 10:00:02"), 4.0),  # exactly 10 s behind
            (at("2025-03-01 09:59:49"), at("2025-03-01 10:05:00"), 8.0),
            (None, at("2025-03-01 10:06:00"), 16.0),
        ],
        "t timestamp, l timestamp, a double",
    )
    delays = [dt.timedelta(seconds=5), dt.timedelta(seconds=10), dt.timedelta(hours=1)]
    got = late_rows_by_delay(rows, "t", "l", "a", delays).collect()
    assert [tuple(r) for r in got] == [(5, 4, 2, 0.5, 12.0), (10, 4, 1, 0.25, 8.0), (3600, 4, 0, 0.0, 0.0)]
    none = late_rows_by_delay(rows.limit(0), "t", "l", "a", delays).collect()
    assert [tuple(r) for r in none] == [(s, 0, 0, None, 0.0) for s in (5, 10, 3600)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (asof.order_restaurant_as_of, asof.ORDER_RESTAURANT_AS_OF_SQL),
        (asof.order_scoring_features, asof.ORDER_SCORING_FEATURES_SQL),
        (asof.watermark_late_rows, asof.WATERMARK_LATE_ROWS_SQL),
    ],
)
def test_jobs_match_their_sql(spark, job, sql):
    d = tables_dir("sf0.01")
    assert_same(job(spark, d).toPandas(), duck(d, sql))
