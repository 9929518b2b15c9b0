import datetime as dt

import pytest
from pyspark.sql import functions as F

from featureflow import CustomFeature, Feature, Op
from featureflow.functions.packing import pack_features, unpack_features
from featureflow.operators.offline import as_of_stamp, history_range, in_days, keyed_features, offline_features
from featureflow.plans import offline as jobs
from tests.conftest import tables_dir
from tests.support import assert_same, duck

AS_OF = dt.date(2020, 12, 5)

SNAPSHOT = dt.date(2024, 3, 10)

# Invented for the test: customer, amount, day, number of items.
ROWS = [
    ("ana", 7.5, "2024-03-08", 1),
    ("cy", 4.0, "2024-02-27", 6),
    ("ana", 12.5, "2024-03-10", 2),
    ("bo", 31.0, "2024-03-09", 5),
    ("cy", 18.0, "2024-03-10", 1),
]


@pytest.fixture
def orders(spark):
    df = spark.createDataFrame(
        ROWS, "customer_id string, order_total_amount double, fs_ingestion_timestamp string, n int"
    )
    return df.withColumn("items", F.expr("array_repeat('x', n)")).drop("n")


def _features(zero_fill):
    return [
        Feature("sum_3d", "order_total_amount", Op.SUM, 3),
        Feature("sum_1d", "order_total_amount", Op.SUM, 1),
        Feature("avg_3d", "order_total_amount", Op.AVG, 3),
        Feature("min_3d", "order_total_amount", Op.MIN, 3),
        Feature("max_3d", "order_total_amount", Op.MAX, 3),
        CustomFeature("items_3d", F.sum(F.when(in_days(SNAPSHOT, 3), F.size("items")).otherwise(F.lit(0)))),
    ]


def _collect(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_trailing_features_skip_older_rows(orders):
    out = _collect(keyed_features(orders, "customer_id", "fs_ingestion_timestamp", SNAPSHOT, _features(False)))
    # Three days reach back to March 8, so only cy's order of February is too old.
    expected = {
        "ana": {"sum_3d": 20.0, "sum_1d": 12.5, "items_3d": 3, "avg_3d": 10.0, "min_3d": 7.5, "max_3d": 12.5},
        "bo": {"sum_3d": 31.0, "sum_1d": 0.0, "items_3d": 5, "avg_3d": 31.0, "min_3d": 31.0, "max_3d": 31.0},
        "cy": {"sum_3d": 18.0, "sum_1d": 18.0, "items_3d": 1, "avg_3d": 18.0, "min_3d": 18.0, "max_3d": 18.0},
    }
    stamp = {"year": 2024, "month": 3, "day": 10}
    assert out == {key: {"customer_id": key, **features, **stamp} for key, features in expected.items()}


def test_zero_fill_counts_older_rows_as_zero(orders):
    out = _collect(keyed_features(orders, "customer_id", "fs_ingestion_timestamp", SNAPSHOT, _features(True), zero_fill=True))
    assert (out["cy"]["sum_3d"], out["cy"]["avg_3d"], out["cy"]["min_3d"]) == (18.0, 9.0, 0.0)
    assert (out["ana"]["avg_3d"], out["bo"]["avg_3d"]) == (10.0, 31.0)


def test_range_excludes_start_day_and_includes_end_day(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "2020-12-01"), ("a", 2.0, "2020-12-02"), ("a", 4.0, "2020-12-05"), ("a", 8.0, "2020-12-06")],
        "k string, v double, t string",
    )
    kept = history_range(df, "t", dt.date(2020, 12, 1), dt.date(2020, 12, 5))
    assert sorted(r.v for r in kept.collect()) == [2.0, 4.0]
    unbounded = history_range(df, "t", dt.date(2020, 12, 1), None)
    assert sorted(r.v for r in unbounded.collect()) == [2.0, 4.0, 8.0]


def test_rows_after_as_of_change_nothing_unless_unbounded(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "2020-12-05"), ("a", 100.0, "2020-12-07")], "k string, v double, t string"
    )
    feats = [Feature("s", "v", Op.SUM, 3)]
    bounded = offline_features(df, "k", "t", dt.date(2020, 11, 30), AS_OF, feats).first()
    leaky = offline_features(df, "k", "t", dt.date(2020, 11, 30), AS_OF, feats, bounded=False).first()
    assert bounded.s == 1.0
    assert leaky.s == 101.0


def test_null_key_null_amount_negative_amount_and_old_only_keys(spark):
    df = spark.createDataFrame(
        [(None, 5.0, "2020-12-05"), (None, None, "2020-12-05"), ("n", -3.0, "2020-12-04"), ("old", 7.0, "2020-11-20")],
        "k string, v double, t string",
    )
    feats = [
        Feature("s", "v", Op.SUM, 3),
        Feature("a", "v", Op.AVG, 3),
        Feature("m", "v", Op.MIN, 3),
        Feature("x", "v", Op.MAX, 3),
    ]
    out = {r.k: r for r in offline_features(df, "k", "t", dt.date(2020, 11, 1), AS_OF, feats).collect()}
    assert out[None].s == 5.0 and out[None].a == 5.0
    assert out["n"].x == -3.0 and out["n"].m == -3.0
    assert out["old"].s == 0.0 and out["old"].a is None and out["old"].m is None


def test_feature_declarations_are_checked(spark, orders):
    with pytest.raises(ValueError):
        keyed_features(orders, "customer_id", "fs_ingestion_timestamp", AS_OF, [])
    with pytest.raises(ValueError):
        keyed_features(
            orders, "customer_id", "fs_ingestion_timestamp", AS_OF,
            [Feature("a", "order_total_amount", Op.SUM, 1), Feature("a", "order_total_amount", Op.MAX, 1)],
        )
    with pytest.raises(ValueError):
        Feature("half", "order_total_amount", Op.SUM, 0)
    assert Feature("m", "v", "mean").op is Op.MEAN


def test_as_of_stamp_writes_the_real_month(spark):
    row = as_of_stamp(spark.range(1), dt.date(2020, 12, 5)).first()
    assert (row.year, row.month, row.day) == (2020, 12, 5)


def test_packed_equals_wide(orders):
    wide = keyed_features(orders, "customer_id", "fs_ingestion_timestamp", AS_OF, _features(False)[:5])
    packed = keyed_features(
        orders, "customer_id", "fs_ingestion_timestamp", AS_OF, _features(False)[:5], map_name="features"
    )
    assert packed.columns == ["customer_id", "year", "month", "day", "features"]
    names = [f.name for f in _features(False)[:5]]
    unpacked = unpack_features(packed, names).select(*wide.columns)
    assert sorted(map(tuple, unpacked.collect())) == sorted(map(tuple, wide.collect()))


def test_pack_rejects_duplicate_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "b")
    with pytest.raises(ValueError):
        pack_features(df, ["a"])


def test_row_order_and_partitioning_do_not_change_features(spark):
    df = spark.read.parquet(f"{tables_dir('sf0.001')}/order_history.parquet")
    a = jobs.order_features(df)
    b = jobs.order_features(df.repartition(7).orderBy(F.rand(3)))
    def key(r):
        return (r.customer_id or "", r.total_amount_3d)

    ra, rb = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x.customer_id == y.customer_id
        assert x.total_amount_3d == pytest.approx(y.total_amount_3d)


ORACLES = [
    (jobs.offline_order_features, jobs.ORDER_FEATURES_SQL),
    (jobs.features_wide, jobs.FEATURES_WIDE_SQL),
    (jobs.trailing_sum, jobs.TRAILING_SUM_SQL),
    (jobs.trailing_avg, jobs.TRAILING_AVG_SQL),
    (jobs.trailing_min, jobs.TRAILING_MIN_SQL),
    (jobs.trailing_max, jobs.TRAILING_MAX_SQL),
    (jobs.trailing_zero_filled, jobs.TRAILING_ZERO_FILLED_SQL),
    (jobs.features_no_period, jobs.FEATURES_NO_PERIOD_SQL),
    (jobs.features_custom, jobs.FEATURES_CUSTOM_SQL),
    (jobs.features_item_count, jobs.FEATURES_ITEM_COUNT_SQL),
    (jobs.offline_features_original_formula, jobs.OFFLINE_FEATURES_ORIGINAL_FORMULA_SQL),
    (jobs.multi_period_features, jobs.MULTI_PERIOD_FEATURES_SQL),
    (jobs.merchant_offline_features, jobs.MERCHANT_OFFLINE_FEATURES_SQL),
    (jobs.chained_aggregation, jobs.CHAINED_AGGREGATION_SQL),
    (jobs.keyed_projection, jobs.KEYED_PROJECTION_SQL),
    (jobs.as_of_stamp, jobs.AS_OF_STAMP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_jobs_match_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    assert_same(job(spark, d).toPandas(), duck(d, sql))


@pytest.mark.parametrize("job,sql", ORACLES[:14], ids=[j.__name__ for j, _ in ORACLES[:14]])
def test_jobs_match_sql_on_odd_rows(spark, job, sql):
    d = tables_dir("odd")
    assert_same(job(spark, d).toPandas(), duck(d, sql))


def test_approximate_distinct_merchants_within_bounds(spark):
    d = tables_dir("sf0.01")
    approx = {r.customer_id: r.merchants_30d for r in jobs.approx_distinct_merchants(spark, d).collect()}
    exact = duck(d, jobs.APPROX_DISTINCT_MERCHANTS_EXACT_SQL)
    assert len(approx) == len(exact)
    for key, n in zip(exact.customer_id, exact.merchants_30d):
        est = approx[None if key is None or key != key else key]
        assert abs(est - n) <= max(1, 0.15 * n)


def test_approximate_quantiles_are_close_in_rank(spark):
    d = tables_dir("sf0.01")
    amounts = duck(
        d,
        "SELECT merchant_id, order_total_amount AS v FROM order_history "
        "WHERE CAST(order_created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-11-21' AND DATE '2025-12-20' "
        "AND order_total_amount IS NOT NULL",
    )
    groups = amounts.groupby(amounts.merchant_id.fillna("<null>")).v.apply(sorted).to_dict()
    for r in jobs.approx_amount_quantiles(spark, d).collect():
        values = groups.get(r.merchant_id if r.merchant_id is not None else "<null>", [])
        if not values:
            assert r.amount_p50 is None
            continue
        n = len(values)
        for q, got in ((0.5, r.amount_p50), (0.9, r.amount_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_one_scan_one_shuffle_and_pushed_filter(spark):
    plan = jobs.features_wide(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    below_exchange = plan.split("Exchange")[1]
    assert "partial_sum" in below_exchange and "partial_avg" in below_exchange
    assert "order_created_at" in plan.split("PushedFilters")[1].split("]")[0]
    assert "Python" not in plan


def test_day_partitions_are_pruned(spark, scratch):
    src = spark.read.parquet(f"{tables_dir('sf0.001')}/order_history.parquet")
    src.write.partitionBy("fs_year", "fs_month", "fs_day").parquet(f"{scratch}/order_history.parquet")
    df = jobs.history_range(spark, scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan.split("PartitionFilters")[1].split("]")[0]
    expected = jobs.history_range(spark, tables_dir("sf0.001"))
    assert df.count() == expected.count()
