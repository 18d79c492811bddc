"""Jobs that follow the change log over time: against expected SQL, plain versions and small made-up rows."""

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import diff, duckdb_over, rows_of_spark, rows_of_sql
from tests.test_brute_force import _messages
from tidemark.functions.json_ops import canonical_object, strict_documents
from tidemark.plans import audit_jobs, audit_sql

FOLDERS = ["sf0.001", "odd"]
CASES = [(audit_jobs.purchases_at_order_price, audit_sql.PURCHASES_WITH_PRICE_THEN_AND_NOW),
         (audit_jobs.lake_daily_compaction, audit_sql.DAILY_COMPACTION_EFFECTS)]


def changes(data_dir):
    """(message id, envelope) of every row change."""
    for key, row in _messages(data_dir).items():
        try:
            e = json.loads(row["value"] or "")
        except ValueError:
            continue
        if isinstance(e, dict):
            e = e["payload"] if isinstance(e.get("payload"), dict) else e
            if e.get("op") in ("r", "c", "u", "d") and isinstance(e.get("source"), dict):
                yield key, e


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got, want = rows_of_spark(job(spark, data_dir)), rows_of_sql(duckdb_over(data_dir), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gaps(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    left, want = {}, Counter()
    log = sorted(changes(data_dir), key=lambda c: (c[1]["source"]["file"], c[1]["source"]["pos"]))
    for (topic, _, _), e in log:
        before, after = ({k: v for k, v in i.items() if v is not None} if i is not None else None for i in (e["before"], e["after"]))
        key = (topic, (before if before is not None else after or {}).get("id"))
        if key[1] is None:
            continue
        problem = None
        if key not in left:
            problem = "unseen" if before is not None else None
        elif left[key] is None:
            problem = "deleted" if before is not None else None
        elif before is None:
            problem = "exists"
        elif before != left[key]:
            problem = "differs"
        if problem and e["op"] != "r":
            want[(*key, e["source"]["file"], e["source"]["pos"], e["op"], problem)] += 1
        after = None if e["op"] == "d" else after
        left[key] = after if after and after["id"] == key[1] else None
        if after and after["id"] != key[1]:
            left[topic, after["id"]] = after
    got = rows_of_spark(audit_jobs.changelog_gap_report(spark, data_dir))
    assert want and got == want, diff(got, want)


def test_equal_objects_have_one_text(spark):
    same = ['{"a":1,"b":"x ","c":null}', '{"b":"x ","a":1.0}', '{"a": 10e-1, "b":"x "}']
    other = ['{"a":"1","b":"x "}', '{"a":1,"b":"x"}', '{"a":1}', "{}"]
    rows = spark.createDataFrame([(t,) for t in same + other + ["[1]", "{", None]], "t string").select(canonical_object("t")).collect()
    texts = [r[0] for r in rows]
    assert len(set(texts[:3])) == 1 and len(set(texts[:-3])) == 5 and texts[-3:] == [None] * 3


def test_loose_documents(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    loose = ["{/* made up */ id: 1, name: 'O\\'Neil \"x\"\t'}", '{"id":1,"name":"O\'Neil \\"x\\"\\t"}', "{id: 2}", "{id: 3, name", None]
    rows = strict_documents(spark.createDataFrame([(t,) for t in loose], "t string"), "t", schema).collect()
    assert rows[0] == rows[1] and json.loads(rows[0].body) == {"id": 1, "name": 'O\'Neil "x"\t'}
    assert (rows[2].name, json.loads(rows[2].body)) == (None, {"id": 2, "name": ""})
    assert rows[3].body is None and rows[4].body is None


def expected_audit(data_dir):
    want = Counter()
    for (topic, partition, offset), e in changes(data_dir):
        if topic == "lakesrc.crm.member" and e["op"] != "r":
            before, after = e["before"] or {}, e["after"] or {}
            for field in {*before, *after}:
                old, new = ((v if isinstance(v, str) or v is None else json.dumps(v)) for v in (before.get(field), after.get(field)))
                if old != new:
                    want[partition, offset, field, after.get("id", before.get("id")), old, new] += 1
    return want


def found_audit(table):
    return Counter((r.kafka_partition, r.kafka_offset, r.field, r.member_id, r.old_value, r.new_value) for r in table.collect())
