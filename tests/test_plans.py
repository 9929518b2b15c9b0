import datetime as dt

import pytest
from featureflow.plans import offline
from tests.conftest import tables_dir


def test_stream_ingestion_is_projection_only(spark):
    from featureflow.operators.ingest import ingest
    from featureflow.plans.ingestion import topic_stream

    rows = ingest(topic_stream(spark, tables_dir("sf0.001"), "order-events"), "order-events")
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan and "Join" not in plan and "Repartition" not in plan


def test_seven_periods_come_from_one_read_and_one_shuffle(spark):
    plan = offline.multi_period_features(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
