import json

import pandas as pd
from pyspark.sql import functions as F

from featureflow.functions.packing import flatten_windows, unpack_features
from featureflow.plans import offline, online
from tests.conftest import tables_dir
from tests.support import assert_same, duck

SF = "sf0.01"


def test_pack_features_job_keeps_null_entries(spark):
    rows = offline.pack_features(spark, tables_dir(SF))
    assert rows.columns == ["order_id", "features"]
    keys = {tuple(sorted(r.features)) for r in rows.limit(50).collect()}
    assert keys == {("fs_day", "fs_hour", "fs_month", "fs_year", "order_total_amount")}
    nulls = rows.where(F.col("features")["order_total_amount"].isNull() & F.map_contains_key("features", "order_total_amount"))
    expected = spark.read.parquet(f"{tables_dir(SF)}/order_history.parquet").where("order_total_amount IS NULL")
    assert nulls.count() == expected.count()


def test_packed_features_equal_wide_ones(spark):
    d = tables_dir(SF)
    names = [f.name for f in offline.MIXED_FEATURES]
    packed = unpack_features(offline.features_packed(spark, d), names)
    wide = offline.features_wide(spark, d)
    assert_same(packed.select(*wide.columns).toPandas(), wide.toPandas())


def test_namespaces_prefix_every_feature(spark):
    rows = offline.feature_namespaces(spark, tables_dir(SF)).collect()
    assert rows and all(set(r.features) == {f"orders.{f.name}" for f in offline.MIXED_FEATURES} for r in rows)


def _flat(df, names):
    return flatten_windows(df, names).toPandas()


def test_online_order_features_contents(spark):
    d = tables_dir(SF)
    names = [f.name for f in online.ONLINE_ORDER_FEATURES]
    got = _flat(online.online_order_features(spark, d), names)
    assert_same(got, duck(d, online.ONLINE_ORDER_FEATURES_FLAT_SQL))


def test_tumbling_window_contents(spark):
    d = tables_dir(SF)
    out = online.stream_tumbling(spark, d)
    got = out.select(
        "merchant_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "order_count",
        "amount_sum",
        "amount_max",
    ).toPandas()
    assert_same(got, duck(d, online.STREAM_TUMBLING_FLAT_SQL))


def test_running_daily_final_totals(spark):
    d = tables_dir(SF)
    out = online.stream_running_daily(spark, d)
    got = unpack_features(out, ["order-total-order-count-1d", "order-total-order-sum-1d"]).toPandas()
    assert_same(got, duck(d, online.STREAM_RUNNING_DAILY_FLAT_SQL))
