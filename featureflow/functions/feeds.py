"""The four event feeds: payload schema, event-time field and embedded JSON columns.

Payload fields are text unless stated; a JSON number or boolean in a text field keeps
its text (``false`` -> "false", ``1.00`` -> "1.0").  The field lists and their order are
those of the feeds' producers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


# Money as the order feed sends it: value in cents as text, and a currency code.
MONEY = T.StructType(_text("value", "currency"))

GARNISH = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("addition", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("quantity", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("unitPrice", MONEY),
        T.StructField("categoryId", T.StringType()),
        T.StructField("externalId", T.StringType()),
        T.StructField("totalValue", MONEY),
        T.StructField("categoryName", T.StringType()),
        T.StructField("integrationId", T.StringType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("addition", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("quantity", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("unitPrice", MONEY),
        T.StructField("externalId", T.StringType()),
        T.StructField("totalValue", MONEY),
        T.StructField("customerNote", T.StringType()),
        T.StructField("garnishItems", T.ArrayType(GARNISH)),
        T.StructField("integrationId", T.StringType()),
        T.StructField("totalAddition", MONEY),
        T.StructField("totalDiscount", MONEY),
    ]
)

ITEMS = T.ArrayType(ITEM)

ORDER = T.StructType(
    _text(
        "customer_id",
        "cpf",
        "customer_name",
        "delivery_address_city",
        "delivery_address_country",
        "delivery_address_district",
        "delivery_address_external_id",
        "delivery_address_latitude",
        "delivery_address_longitude",
        "delivery_address_state",
        "delivery_address_zip_code",
        "items",
        "merchant_id",
        "merchant_latitude",
        "merchant_longitude",
        "merchant_timezone",
        "order_created_at",
        "order_id",
        "order_scheduled",
    )
    + [T.StructField("order_total_amount", T.DoubleType())]
    + _text("origin_platform")
)

ORDER_STATUS = T.StructType(_text("created_at", "order_id", "status_id", "value"))

RESTAURANT = T.StructType(
    _text(
        "average_ticket",
        "created_at",
        "delivery_time",
        "enabled",
        "id",
        "merchant_city",
        "merchant_country",
        "merchant_state",
        "merchant_zip_code",
        "minimum_order_value",
        "price_range",
        "takeout_time",
    )
)

CONSUMER = T.StructType(
    _text(
        "active",
        "created_at",
        "customer_id",
        "customer_name",
        "customer_phone_area",
        "customer_phone_number",
        "language",
    )
)


@dataclass(frozen=True)
class Feed:
    """A topic's payload: its schema, the field holding event time, embedded JSON fields."""

    name: str
    schema: T.StructType
    time_field: str
    nested: dict[str, T.DataType] = field(default_factory=dict)


FEEDS: dict[str, Feed] = {
    "order-events": Feed("order-events", ORDER, "order_created_at", {"items": ITEMS}),
    "order-status-events": Feed("order-status-events", ORDER_STATUS, "created_at"),
    "restaurant-events": Feed("restaurant-events", RESTAURANT, "created_at"),
    "consumer-events": Feed("consumer-events", CONSUMER, "created_at"),
}


def feed(name: str) -> Feed:
    """The feed called ``name``; an unknown name is an error."""
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None
