"""Results that must not depend on how a table's files are laid out or dated."""

import inspect
import os
import time

from pyspark.sql import functions as F

from featureflow.plans.offline import features_wide, history_range
from featureflow.sources.tables import read_table_stream
from featureflow.streaming import runner
from tests.conftest import tables_dir


def test_days_in_the_null_partition_count(spark, scratch):
    one_file = tables_dir("sf0.001")
    orders = spark.read.parquet(f"{one_file}/order_history.parquet")
    # Some rows lose their calendar fields, as when an ingestion could not tell the day.
    lost = F.pmod(F.hash("order_id"), F.lit(7)) == 0
    parts = {c: F.when(~lost, F.col(c)) for c in ("fs_year", "fs_month", "fs_day")}
    orders.withColumns(parts).write.partitionBy(*parts).parquet(f"{scratch}/order_history.parquet")
    assert history_range(spark, scratch).count() == history_range(spark, one_file).count()
    columns = features_wide(spark, one_file).columns
    by_day, whole = features_wide(spark, scratch).select(columns), features_wide(spark, one_file)
    amounts = [c for c, kind in whole.dtypes if kind == "double"]
    totals = [F.round(F.sum(c), 6) for c in amounts]
    assert by_day.agg(F.count("*"), *totals).first() == whole.agg(F.count("*"), *totals).first()


def test_a_stream_delivers_appended_files_with_old_dates(spark, scratch):
    table, out = f"{scratch}/table", f"{scratch}/out"

    def run():
        stream = read_table_stream(spark, table, schema=spark.range(1).schema)
        runner.run_available(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/log"))
        return sorted(r.id for r in spark.read.parquet(out).collect())

    spark.range(3).write.parquet(table)
    assert run() == [0, 1, 2]
    before = set(os.listdir(table))
    spark.range(3, 5).write.mode("append").parquet(table)
    old = time.time() - 10 * 86_400
    for name in set(os.listdir(table)) - before:
        os.utime(f"{table}/{name}", (old, old))
    assert run() == [0, 1, 2, 3, 4]


def test_runners_have_no_time_limit_of_their_own():
    for run in (runner.run_available, runner.run_available_together, runner.run_until_idle, runner.run_batches):
        assert inspect.signature(run).parameters["timeout_s"].default is None
