"""Schemas found in JSON row images, against plain Python over the same log and on hand-written objects."""

import os
from collections import defaultdict

import pytest

from tests.test_audit_jobs import changes
from tidemark.operators.json_schema import discover_fields, typed
from tidemark.plans import audit_jobs


def kind_of(values):
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if not values or any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in values):
        return "string"
    return "bigint" if all(isinstance(v, int) and -2**63 <= v < 2**63 for v in values) else "double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fields_of_captured_tables(spark, data_root, folder):
    data_dir, values, first, totals, landed = os.path.join(data_root, folder), defaultdict(list), {}, defaultdict(int), defaultdict(int)
    for (topic, *_), e in changes(data_dir):
        landed[topic] += e["op"] != "d" and isinstance(e.get("after"), dict)
        for image in (e.get("before"), e.get("after")):
            if isinstance(image, dict):
                totals[topic] += 1
                for name, value in image.items():
                    values[topic, name].append(value)
                    at = (e["source"]["file"], e["source"]["pos"])
                    first[topic, name] = min(first.get((topic, name), at), at)
    want = {(t, f, kind_of([v for v in vs if v is not None]), len(vs) == totals[t] and None not in vs, len(vs), vs.count(None),
             *first[t, f]) for (t, f), vs in values.items()}
    assert {tuple(r) for r in audit_jobs.landing_schema_discovery(spark, data_dir).collect()} == want != set()
    for topic, n in landed.items():
        table = spark.table(topic.replace(".", "_"))
        assert table.count() == n and len(table.columns) == sum(t == topic for t, _ in values)
    assert dict(spark.table("lakesrc_shop_product").dtypes)["price_cents"] == "bigint"


def test_types_and_names_of_odd_objects(spark):
    texts = ['{"a":1,"A":"x","b":1.0,"c":true,"d":null,"e":9223372036854775808,"it\'s":[1]}', '{"a":2,"b":3,"c":1,"e":1}',
             "[1]", "7", None, "{", "{}"]
    rows = spark.createDataFrame([("t", k, text) for k, text in enumerate(texts)], "g string, n int, image string")
    found = discover_fields(spark, rows, "g", ["n"])
    kinds = {r.field: r.column_type for r in found.collect()}
    assert kinds == {"a": "bigint", "A": "string", "b": "double", "c": "string", "d": "string", "e": "double", "it's": "string"}
    assert not any(r.required for r in found.collect())  # one object has no property at all
    table = typed(rows.where("n < 2"), sorted(kinds.items()))
    assert table.columns == ["A", "a_2", "b", "c", "d", "e", "it's"]
    assert [(r.A, r.a_2, r.b) for r in table.collect()] == [("x", 1, 1.0), (None, 2, 3.0)]
