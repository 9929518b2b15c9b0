import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from featureflow.plans import online as jobs
from featureflow.sinks.tables import feature_stream_writer, read_feature_table
from featureflow.sources.tables import read_table_stream
from featureflow.streaming.runner import run_available
from tests.conftest import tables_dir
from tests.support import land_files

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "k string, ts timestamp, v double"


def _rows(spark, seconds):
    return spark.createDataFrame([("a", T0 + dt.timedelta(seconds=s), 1.0) for s in seconds], SCHEMA)


def test_a_column_is_added_to_an_online_table_in_use(spark, scratch):
    d, table = tables_dir("sf0.01"), f"{scratch}/online"
    before = jobs.sink_online_features(spark, d, table=table).collect()
    windows = jobs.sliding_features_stream(spark, d).withColumn("orders", F.col("features")["order_count"])
    run_available(feature_stream_writer(windows, table, f"{scratch}/second"))
    after = read_feature_table(spark, table)
    assert after.columns == ["customer_id", "window", "features", "orders"]
    assert after.where("orders IS NULL").count() == len(before) > 0
    assert after.where("orders IS NOT NULL").count() == len(before)


def test_table_stream_survives_upstream_deletes(spark, scratch):
    import os

    frames = [_rows(spark, [1]), _rows(spark, [2]), _rows(spark, [3])]
    src = land_files(spark, frames, f"{scratch}/in")
    schema = frames[0].schema

    def copy():
        stream = read_table_stream(spark, src, schema=schema, max_files_per_trigger=1)
        run_available(
            stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
        )

    copy()
    os.remove(f"{src}/batch-001.parquet")
    land_files(spark, [_rows(spark, [4])], f"{scratch}/more")
    os.link(f"{scratch}/more/batch-000.parquet", f"{src}/batch-009.parquet")
    copy()
    got = sorted(int((r.ts - T0).total_seconds()) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [1, 2, 3, 4]


@pytest.mark.parametrize("name", ["stream_tumbling", "online_order_features"])
def test_windows_appear_iff_closed(spark, name):
    d = tables_dir("sf0.01")
    hist = spark.read.parquet(f"{d}/order_history.parquet")
    if name == "stream_tumbling":
        out, time_col, delay, size = jobs.stream_tumbling(spark, d), "order_created_at", 3600, 3600
    else:
        out, time_col, delay, size = jobs.online_order_features(spark, d), "fs_ingestion_timestamp", 10, 5
    top = hist.agg(F.max(time_col)).first()[0]
    cut = top - dt.timedelta(seconds=delay)
    assert out.where(F.col("window.end") > F.lit(cut)).count() == 0
    expected = (
        hist.where(F.col(time_col).isNotNull())
        .select(F.window(time_col, f"{size} seconds").alias("w"))
        .where(F.col("w.end") <= F.lit(cut))
    )
    key = "merchant_id" if name == "stream_tumbling" else "customer_id"
    n_expected = (
        hist.where(F.col(time_col).isNotNull())
        .select(key, F.window(time_col, f"{size} seconds").alias("w"))
        .where(F.col("w.end") <= F.lit(cut))
        .distinct()
        .count()
    )
    assert expected.count() >= n_expected
    assert out.count() == n_expected


def test_orders_without_repeats_have_the_columns_of_the_history(spark):
    d = tables_dir("sf0.01")
    assert jobs.stream_dedupe_orders(spark, d).columns == spark.read.parquet(f"{d}/order_history.parquet").columns
