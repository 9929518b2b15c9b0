import datetime as dt
import pathlib
import uuid

import pytest

from featureflow.plans import offline as offline_jobs
from featureflow.sinks.tables import write_snapshot
from tests.conftest import tables_dir

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_snapshot_rerun_replaces_only_its_date(spark, scratch):
    def snap(day, v):
        return spark.createDataFrame([("a", v, 2020, 12, day)], "k string, v double, year int, month int, day int")

    write_snapshot(snap(4, 1.0), scratch)
    write_snapshot(snap(5, 2.0), scratch)
    write_snapshot(snap(5, 3.0), scratch)
    rows = sorted((r.day, r.v) for r in spark.read.parquet(scratch).collect())
    assert rows == [(4, 1.0), (5, 3.0)]
    write_snapshot(snap(5, 4.0), scratch, mode="append")
    assert spark.read.parquet(scratch).where("day = 5").count() == 2


def test_snapshot_rerun_without_rows_clears_its_date(spark, scratch):
    rows = spark.createDataFrame([("a", 1.0, 2024, 3, 9), ("a", 2.0, 2024, 3, 10)], "k string, v double, year int, month int, day int")
    write_snapshot(rows, scratch, dates=[dt.date(2024, 3, 9), dt.date(2024, 3, 10)])
    write_snapshot(rows.where("v > 5"), scratch, dates=[dt.date(2024, 3, 10)])
    assert [(r.day, r.v) for r in spark.read.parquet(scratch).collect()] == [(9, 1.0)]


def test_offline_features_without_orders_in_range_are_an_empty_snapshot(spark, scratch):
    out = offline_jobs.offline_order_features(
        spark, tables_dir("sf0.001"), as_of=dt.date(2001, 1, 2), start=dt.date(2001, 1, 1), snapshots=scratch
    )
    assert out.count() == 0 and {"customer_id", "total_amount_3d", "year", "month", "day"} <= set(out.columns)


def test_rerunning_a_snapshot_date_replaces_it(spark, scratch):
    d = tables_dir("sf0.001")
    first = offline_jobs.offline_order_features(spark, d, snapshots=scratch).count()
    again = offline_jobs.offline_order_features(spark, d, snapshots=scratch).count()
    assert first == again == spark.read.parquet(scratch).count()
    assert {p.name for p in pathlib.Path(scratch).iterdir() if p.is_dir()} == {"year=2025"}
