"""Changing what is stored: quarantined orders that can be read after all, and erased customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators.ingest import ingest
from featureflow.operators.orders import latest_by_key
from featureflow.operators.repair import repaired_events, reread_orders
from featureflow.plans.common import nested_as_json, output_dir
from featureflow.plans.duck import json_object
from featureflow.plans.feeds import ingest_feeds
from featureflow.plans.ingestion import INGEST_ORDERS_SQL, VALIDATE_ORDER_MESSAGES_SQL, validate_order_messages
from featureflow.plans.orders import CONSUMER_LATEST_STATE_SQL, STATE_ORDER, feed_rows
from featureflow.sinks.erasure import MATCHED, rewrite_matches
from featureflow.sinks.quarantine import RECORD, land_repaired, read_quarantine
from featureflow.sinks.tables import read_batches

# What an order event tells about the person who ordered, beside the notes on its items.
PERSONAL = [
    "key", "customer_id", "cpf", "customer_name", "delivery_address_district", "delivery_address_external_id",
    "delivery_address_latitude", "delivery_address_longitude", "delivery_address_zip_code",
]


def replay_quarantine(spark: SparkSession, quarantine: str, events: str, schema) -> bool:
    """Land the quarantined orders that can be repaired in the event table; False if there are none."""
    return land_repaired(
        spark, events, lambda: repaired_events(reread_orders(read_quarantine(spark, quarantine, events, schema)), RECORD)
    )


def replay_quarantined_orders(
    spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Ingest orders with validation, then repair the quarantine; returns what became of each quarantined record."""
    events, held = output_dir(spark, table, "events-order-events"), output_dir(spark, quarantine, "quarantine-order-events")
    records = validate_order_messages(spark, tables_dir, table=events, quarantine=held)
    replay_quarantine(spark, held, events, records.schema)
    order = [F.col(f"_order.{c}").alias(c) for c in ("order_id", "order_created_at", "order_total_amount")]
    return reread_orders(records).select(*RECORD, "reason", *order, "open_reason")


REPLAY_QUARANTINED_ORDERS_SQL = rf"""
WITH q AS (SELECT *, {json_object("value")} AS j FROM ({VALIDATE_ORDER_MESSAGES_SQL})),
f AS (SELECT *, json_extract_string(j, '$.order_id') AS order_id, json_extract_string(j, '$.customer_id') AS customer_id,
             json_extract_string(j, '$.order_created_at') AS t, json_extract_string(j, '$.order_total_amount') AS a FROM q),
r AS (SELECT *,
        CASE WHEN regexp_full_match(t, '\d{{13}}') THEN epoch_ms(CAST(t AS BIGINT)) AT TIME ZONE 'UTC'
             WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
             THEN TRY_CAST(t AS TIMESTAMPTZ) END AS order_created_at,
        CASE WHEN regexp_full_match(a, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(a AS DOUBLE) END
          AS order_total_amount FROM f)
SELECT partition, "offset", reason, order_id, order_created_at, order_total_amount,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN order_created_at IS NULL THEN 'no_time'
            WHEN customer_id IS NULL THEN 'no_customer' WHEN order_total_amount IS NULL THEN 'no_amount'
            WHEN order_id IS NULL THEN 'no_order' END AS open_reason
FROM r
"""


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> None:
    """Erase ``customers`` (one column of ids) from the event tables that ``ingest_feeds`` keeps under ``root``.

    Their orders stay for statistics, without anything personal; their consumer events go.
    ``customers`` must not be read from these tables, which change meanwhile.
    """
    ids = customers.toDF("id").where("id is not null").distinct()
    schemas = {name: ingest(_no_records(spark), name).schema for name in ("order-events", "consumer-events")}

    def without_person(rows: DataFrame) -> DataFrame:
        notes = F.transform("items", lambda item: item.withField("customerNote", F.lit(None).cast("string")))
        blank = {c: F.lit(None).cast("string") for c in PERSONAL} | {"items": notes}
        return rows.withColumns({c: F.when(F.col(MATCHED), x).otherwise(F.col(c)) for c, x in blank.items()})

    changes = {"order-events": without_person, "consumer-events": lambda rows: rows.where(~F.col(MATCHED))}
    for name, change in changes.items():
        rewrite_matches(spark, f"{root}/{name}", schemas[name], ids, ["key", "customer_id"], change)


def _no_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "key binary, value binary")


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the customers whose latest profile says that they are no longer active."""
    rows = feed_rows(spark, tables_dir, "consumer-events", keep=["offset", "timestamp"])
    latest = latest_by_key(rows, "customer_id", STATE_ORDER, ["customer_id", "active"])
    return latest.where(F.lower(F.trim("active")) == "false").select("customer_id")


def erase_customer_data(
    spark: SparkSession, tables_dir: str, root: str | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Ingest orders and profiles, erase ``customers`` (default: the inactive ones); returns the order events left."""
    root = output_dir(spark, root, "events-erased")
    tables = ingest_feeds(
        spark, tables_dir, root, output_dir(spark, None, "checkpoint-ingest-erased"), ["order-events", "consumer-events"]
    )
    erase_customers(spark, root, inactive_customers(spark, tables_dir) if customers is None else customers)
    return nested_as_json(read_batches(spark, f"{root}/order-events", tables["order-events"].schema))


# Without the items, whose notes are erased too.
ERASE_CUSTOMER_DATA_SQL = f"""
WITH gone AS (SELECT customer_id AS id FROM ({CONSUMER_LATEST_STATE_SQL}) WHERE lower(trim(active)) = 'false'),
o AS (SELECT *, coalesce(key IN (SELECT id FROM gone), false) OR coalesce(customer_id IN (SELECT id FROM gone), false) AS hit
      FROM ({INGEST_ORDERS_SQL}))
SELECT * EXCLUDE (items, hit) REPLACE ({", ".join(f"CASE WHEN NOT hit THEN {c} END AS {c}" for c in PERSONAL)}) FROM o
"""
