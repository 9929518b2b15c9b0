import json

import pytest

from featureflow.functions.feeds import GARNISH, ITEM, MONEY
from featureflow.plans import ingestion
from tests.conftest import tables_dir


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def shaped(obj, schema):
    """``obj`` reduced to the fields of ``schema``, as the decoder promises."""
    out = {}
    for field in schema.fields:
        v = obj.get(field.name)
        if field.dataType == MONEY:
            out[field.name] = None if not isinstance(v, dict) else shaped(v, MONEY)
        elif field.name == "garnishItems":
            out[field.name] = None if v is None else [shaped(g, GARNISH) for g in v]
        else:
            out[field.name] = text(v)
    return out


def expected_items(value):
    try:
        payload = json.loads(bytes(value).decode("utf-8"))
    except (TypeError, ValueError):
        return None
    if not isinstance(payload, dict) or not isinstance(payload.get("items"), str):
        return None
    try:
        items = json.loads(payload["items"])
    except ValueError:
        return None
    if not isinstance(items, list):
        return None
    return [shaped(i, ITEM) for i in items]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nested_items_match_python_json(spark, scale):
    d = tables_dir(scale)
    raw = spark.read.parquet(f"{d}/order_topic.parquet").select("offset", "partition", "value").collect()
    got = ingestion.decode_nested_items(spark, d).collect()
    want = sorted(json.dumps(expected_items(r.value), sort_keys=True) for r in raw)
    have = sorted(json.dumps(None if r["items"] is None else json.loads(r["items"]), sort_keys=True) for r in got)
    assert have == want
