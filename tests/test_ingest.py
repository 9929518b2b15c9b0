import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from featureflow.functions.feeds import feed
from featureflow.functions.time import parse_event_time, utc_calendar
from featureflow.operators.ingest import decode_envelope, decode_payload, ingest, order_rejection_reason, payload_struct
from featureflow.plans import ingestion as jobs
from featureflow.sources.topics import ENVELOPE
from tests.conftest import tables_dir

STAMP = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)

# An order invented for the test, with the fields of the order feed.
SAMPLE_ORDER = {
    "order_id": "order-77",
    "customer_id": "customer-5",
    "customer_name": "Invented Name",
    "merchant_id": "merchant-9",
    "order_created_at": "2024-05-02T08:15:30.250Z",
    "order_scheduled": True,
    "order_total_amount": 63.9,
    "loyalty_points": 12,
    "items": json.dumps(
        [
            {"name": "Soup", "quantity": 2.5, "totalValue": {"value": "2150", "currency": "EUR"}},
            {"name": "Bread", "sequence": 4, "customerNote": None, "garnishItems": [{"name": "Butter", "quantity": 3}]},
        ]
    ),
}


def envelopes(spark, values, key="k"):
    rows = [
        (None if key is None else key.encode(), None if v is None else v.encode(), "order-events", 0, i,
         dt.datetime(2020, 1, 1), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_order_sample_conversions(spark):
    row = ingest(envelopes(spark, [json.dumps(SAMPLE_ORDER)]), "order-events", STAMP).first()
    assert (row.order_scheduled, row.order_total_amount) == ("true", 63.9)
    soup, bread = row["items"]
    assert (soup.quantity, soup.sequence, soup.totalValue.value, soup.garnishItems) == ("2.5", None, "2150", None)
    assert (bread.quantity, bread.sequence, bread.customerNote) == (None, "4", None)
    assert [(g.name, g.quantity) for g in bread.garnishItems] == [("Butter", "3")]
    assert (row.fs_year, row.fs_month, row.fs_day, row.fs_hour, row.fs_minute) == (2024, 5, 2, 8, 15)
    assert row.order_created_at == dt.datetime(2024, 5, 2, 8, 15, 30, 250000)
    assert row.fs_ingestion_timestamp.replace(tzinfo=dt.timezone.utc) == STAMP
    assert row.key == "k"


# Deliberately broken messages, made up for the test.
DIRTY = [
    '{"order_id": "bad", ',
    "[1, 2]",
    "",
    None,
    '{"order_id": "q", "order_total_amount": "4.5", "customer_id": "c"}',
    '{"order_id": "m"}',
]


def test_dirty_messages_never_fail(spark):
    rows = decode_payload(envelopes(spark, DIRTY), "order-events").collect()
    assert all(r.order_id is None for r in rows[:4])
    quoted = rows[4]
    assert quoted.order_total_amount is None and quoted.customer_id == "c" and quoted.order_id == "q"
    assert rows[5].order_id == "m" and rows[5].customer_id is None


# Deliberately malformed JSON, made up for the test.
@pytest.mark.parametrize(
    "text", ['{"order_id":"a"} xyz', '{"order_id":"a"} {"order_id":"b"}', '{"order_id":"a"},{"order_id":"b"}', "{'order_id':'a'}",
             '{"order_id":"a"}] xyz', '{"order_id":"a"}}', '{"order_id":"a"},', '[{"order_id":"a"}]']
)
def test_text_that_is_not_one_json_object_is_unreadable(spark, text):
    df = envelopes(spark, [text])
    assert decode_payload(df, "order-events").first().order_id is None
    payload = payload_struct(F.col("value"), feed("order-events"))
    reason = order_rejection_reason(F.col("value").cast("string"), payload, F.lit(None).cast("timestamp"))
    assert df.select(reason.alias("reason")).first().reason == "unreadable"


def test_items_must_be_one_array(spark):
    texts = ['[{"name":"x"}]', '{"name":"x"}', '[{"name":"x"}] more', "[]"]
    rows = ingest(envelopes(spark, [json.dumps({"order_id": "o", "items": t}) for t in texts]), "order-events", STAMP).collect()
    assert [None if r["items"] is None else len(r["items"]) for r in rows] == [1, None, None, 0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-06-09T13:42:07.000Z", dt.datetime(2021, 6, 9, 13, 42, 7)),
        ("2021-06-09T13:42:07.1Z", dt.datetime(2021, 6, 9, 13, 42, 7, 100000)),
        ("2021-06-09T13:42:07.12Z", dt.datetime(2021, 6, 9, 13, 42, 7, 120000)),
        ("2021-06-09T13:42:07Z", None),
        ("2021-06-09T13:42:07.123456Z", None),
        ("2021-06-09T13:42:07.000-03:00", None),
        ("2021-06-09 13:42:07.000Z", None),
        ("1623246127000", None),
        ("", None),
        (None, None),
        ("2021-13-09T13:42:07.000Z", None),
    ],
)
def test_event_time_forms(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("ts")).first()
    assert row.ts == expected


def test_calendar_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2021-06-09T01:42:07.000Z",)], "t string").select(
        parse_event_time(F.col("t")).alias("ts")
    )
    cal = df.select(*[c.alias(n) for n, c in utc_calendar(F.col("ts")).items()])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = cal.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(shifted) == (2021, 6, 9, 1, 42)


def test_unknown_feed_is_an_error():
    with pytest.raises(ValueError):
        feed("order")


def test_decoded_payload_matches_python_json(spark):
    d = tables_dir("sf0.001")
    raw = spark.read.parquet(f"{d}/order_topic.parquet").collect()
    got = jobs.decode_payload(spark, d).collect()
    assert len(got) == len(raw)

    def expected(value):
        if value is None:
            return None
        try:
            obj = json.loads(bytes(value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            return None
        return obj if isinstance(obj, dict) else None

    def fields(obj):
        obj = obj or {}
        amount = obj.get("order_total_amount")
        if isinstance(amount, bool) or not isinstance(amount, (int, float)):
            amount = None
        text = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("order_id", "customer_id")]
        return (text[0], text[1], amount)

    want = sorted((fields(expected(r.value)) for r in raw), key=str)
    have = sorted(((r.order_id, r.customer_id, r.order_total_amount) for r in got), key=str)
    assert have == want


def test_envelope_decoding_keeps_empty_and_null(spark):
    df = envelopes(spark, ["", None], key=None)
    rows = decode_envelope(df).collect()
    assert rows[0].value == "" and rows[1].value is None and rows[0].key is None


def test_validation_puts_every_record_in_exactly_one_place(spark, scratch):
    d = tables_dir("sf0.01")
    quarantine = jobs.validate_order_messages(
        spark, d, table=f"{scratch}/events", quarantine=f"{scratch}/quarantine", fixed_stamp=STAMP
    )
    good = spark.read.parquet(f"{scratch}/events")
    total = spark.read.parquet(f"{d}/order_topic.parquet").count()
    assert good.count() + quarantine.count() == total
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unreadable", "no_time", "no_customer", "no_amount", "no_order"}
    assert good.where("order_created_at IS NULL OR customer_id IS NULL OR order_id IS NULL").count() == 0


def test_ingested_table_round_trips_partitions(spark, scratch):
    d = tables_dir("sf0.001")
    table = jobs.ingest_feed(spark, d, "order-events", table=f"{scratch}/events", fixed_stamp=STAMP)
    batch = ingest(jobs.topic_batch(spark, d, "order-events"), "order-events", STAMP)
    batch = batch.withColumn("items", F.to_json("items", {"ignoreNullFields": "false"}))
    assert table.columns == batch.columns
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0
    dirs = {p.split("/")[-1] for p in glob.glob(f"{scratch}/events/fs_year=*")}
    assert "fs_year=__HIVE_DEFAULT_PARTITION__" in dirs or table.where("fs_year IS NULL").count() == 0


def test_ingestion_stamp_is_one_per_batch(spark):
    d = tables_dir("sf0.001")
    start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=5)
    rows = jobs.ingestion_stamp(spark, d).collect()
    stamps = {r.fs_ingestion_timestamp for r in rows}
    assert len(stamps) == 1 and None not in stamps
    fixed = jobs.ingestion_stamp(spark, d, fixed_stamp=STAMP).collect()
    assert {r.fs_ingestion_timestamp for r in fixed} == {dt.datetime(2026, 1, 2)}
    assert min(stamps) >= start.replace(tzinfo=None)


def test_a_second_writer_on_an_event_table_is_refused(spark, scratch):
    d = tables_dir("sf0.001")
    jobs.ingest_feed(spark, d, "order-events", table=f"{scratch}/events", checkpoint=f"{scratch}/ck1")
    again = jobs.ingest_feed(spark, d, "order-events", table=f"{scratch}/events", checkpoint=f"{scratch}/ck1")
    assert again.count() == spark.read.parquet(f"{d}/order_topic.parquet").count()
    with pytest.raises(RuntimeError):
        jobs.ingest_feed(spark, d, "order-events", table=f"{scratch}/events", checkpoint=f"{scratch}/ck2")
