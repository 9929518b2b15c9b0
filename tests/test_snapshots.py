"""Snapshot repair, change publishing, statistics and jobs from settings."""

import datetime as dt
import random
import statistics

import pytest

from featureflow.operators.statistics import feature_statistics
from featureflow.plans import snapshots as jobs
from featureflow.sinks.tables import write_snapshot
from tests.conftest import tables_dir
from tests.support import assert_same, duck

SNAPSHOT = "k string, v double, year int, month int, day int"


def test_repair_rewrites_only_wrong_dates_and_finds_nothing_again(spark, scratch):
    stored = [("a", 1.0, 2025, 3, 1), ("a", 1.0, 2025, 3, 2), ("b", None, 2025, 3, 2), (None, 4.0, 2025, 3, 2)]
    true = [("a", 1.004, 2025, 3, 1), ("a", 2.0, 2025, 3, 2), ("b", None, 2025, 3, 2), (None, 4.0, 2025, 3, 2),
            ("c", 5.0, 2025, 3, 2), (None, 6.0, 2025, 3, 3)]
    path = f"{scratch}/snapshots"
    write_snapshot(spark.createDataFrame(stored, SNAPSHOT), path)
    true = spark.createDataFrame(true, SNAPSHOT)
    fixes = jobs.repair_snapshots(spark, true, path, "k", ["v"], f"{scratch}/fixes-1")
    assert sorted((r.k or "", r.v, r.day) for r in fixes.collect()) == [("", 6.0, 3), ("a", 2.0, 2), ("c", 5.0, 2)]
    after = sorted((r.day, r.k or "", r.v) for r in spark.read.parquet(path).collect())
    assert after == [(1, "a", 1.0), (2, "", 4.0), (2, "a", 2.0), (2, "b", None), (2, "c", 5.0), (3, "", 6.0)]
    assert jobs.repair_snapshots(spark, true, path, "k", ["v"], f"{scratch}/fixes-2").count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 7001, 30000])
def test_medians_are_exact(spark, size):
    numbers = random.Random(size)
    values = [float(numbers.choice([0, numbers.randrange(10**6)])) for _ in range(size)]
    df = spark.createDataFrame([(1, v) for v in values] + [(1, None), (2, None)], "g int, v double").repartition(7)
    got = {r.g: r for r in feature_statistics(df, ["v"], ["g"]).collect()}
    assert (got[1].row_count, got[1].null_count, got[1].median_value) == (size + 1, 1, statistics.median(values))
    assert (got[2].row_count, got[2].null_count, got[2].median_value, got[2].max_value) == (1, 1, None, None)


def test_declared_jobs_store_their_own_snapshots(spark, scratch):
    d = tables_dir("sf0.01")
    got = jobs.configured_feature_jobs(spark, d, root=scratch)
    merchants = got.where("job = 'merchants_by_landing'").selectExpr(
        "key", "features['amount-sum-7d'] AS s", "features['amount-max-30d'] AS m"
    )
    day = "CAST(fs_ingestion_timestamp AT TIME ZONE 'UTC' AS DATE)"
    expected = f"""
        SELECT merchant_id AS key,
               coalesce(sum(order_total_amount) FILTER (WHERE {day} >= DATE '2025-12-14'), 0.0) AS s,
               max(order_total_amount) FILTER (WHERE {day} >= DATE '2025-11-21') AS m
        FROM order_history WHERE {day} > DATE '2025-06-30' AND {day} <= DATE '2025-12-20' GROUP BY merchant_id"""
    assert_same(merchants.toPandas(), duck(d, expected))
    assert spark.read.parquet(f"{scratch}/platforms").count() == got.where("job = 'platforms'").count() > 0


def test_declared_jobs_reject_unknown_fields_and_operations(spark, scratch):
    settings = {"name": "x", "source": "order_history", "key": "merchant_id", "time_field": "order_created_at",
                "start": dt.date(2025, 6, 30), "as_of": dt.date(2025, 12, 20)}
    for feature in ({"field": "no_such_field", "op": "sum"}, {"field": "order_total_amount", "op": "mode"}):
        with pytest.raises(ValueError):
            jobs.configured_feature_jobs(
                spark, tables_dir("sf0.01"), [settings | {"features": [feature | {"name": "f"}]}], scratch
            )


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.late_snapshot_repair, jobs.LATE_SNAPSHOT_REPAIR_SQL),
        (jobs.publish_feature_changes, jobs.PUBLISH_FEATURE_CHANGES_SQL),
        (jobs.feature_statistics, jobs.FEATURE_STATISTICS_SQL),
    ],
)
def test_jobs_match_their_sql(spark, job, sql):
    d = tables_dir("sf0.01")
    assert_same(job(spark, d).toPandas(), duck(d, sql))
