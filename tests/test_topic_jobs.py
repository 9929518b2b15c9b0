import pytest

from featureflow.plans import ingestion
from tests.conftest import tables_dir
from tests.support import assert_same, duck

ORACLES = [
    (ingestion.decode_envelope, ingestion.DECODE_ENVELOPE_SQL),
    (ingestion.decode_payload, ingestion.DECODE_PAYLOAD_SQL),
    (ingestion.event_time, ingestion.EVENT_TIME_SQL),
    (ingestion.calendar_columns, ingestion.CALENDAR_COLUMNS_SQL),
    (ingestion.validate_order_messages, ingestion.VALIDATE_ORDER_MESSAGES_SQL),
    (ingestion.source_event_stream, ingestion.SOURCE_EVENT_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_topic_jobs_match_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    pdf = job(spark, d).toPandas()
    expected = duck(d, sql)
    if "items" in pdf.columns:
        pdf = pdf.drop(columns=["items"])
        expected = expected.drop(columns=["items"])
    assert_same(pdf, expected)


INGESTS = [
    (ingestion.ingest_orders, ingestion.INGEST_ORDERS_SQL),
    (ingestion.ingest_order_statuses, ingestion.INGEST_ORDER_STATUSES_SQL),
    (ingestion.ingest_restaurants, ingestion.INGEST_RESTAURANTS_SQL),
    (ingestion.ingest_consumers, ingestion.INGEST_CONSUMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", INGESTS, ids=[j.__name__ for j, _ in INGESTS])
def test_ingested_rows_match_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    pdf = job(spark, d).toPandas().drop(columns=["fs_ingestion_timestamp"])
    expected = duck(d, sql)
    if "items" in pdf.columns:
        pdf = pdf.drop(columns=["items"])
        expected = expected.drop(columns=["items"])
    assert_same(pdf, expected)
