"""Jobs over histories and published messages, against expected SQL and round trips."""

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

from tests.oracle import diff, duckdb_over, rows_of_spark, rows_of_sql
from tidemark.operators.protobuf import decimal_bytes, decimal_of
from tidemark.plans import history_jobs, history_sql
from tidemark.plans.cdc_jobs import current_members, current_purchases
from tidemark.tables import read_table

CASES = [(history_jobs.product_history, history_sql.PRODUCT_VERSIONS),
         (history_jobs.kv_store_compact, history_sql.STORE_AT_LAST_WRITE),
         (history_jobs.member_store_sync, history_sql.STORE_COMMANDS_FOR_MEMBERS),
         (history_jobs.audience_by_site_hour, history_sql.AUDIENCE_PER_HOUR_SITE_AND_AGE)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got, want = rows_of_spark(job(spark, data_dir)), rows_of_sql(duckdb_over(data_dir), sql)
    assert got == want, diff(got, want)


def test_decimals_as_bytes():
    for text, data in (("0.00", b"\0"), ("1.27", b"\x7f"), ("1.28", b"\0\x80"), ("-1.28", b"\x80"), ("-1.29", b"\xff\x7f"),
                       ("9" * 36 + ".99", (10 ** 38 - 1).to_bytes(16, "big", signed=True))):
        assert decimal_bytes(Decimal(text)) == data
        assert decimal_of(data, 2) == Decimal(text)
    assert decimal_of(b"", 2) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_purchases_read_back_as_they_were(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["id"]: r for r in history_jobs.purchases_proto_publish(spark, data_dir).collect()}
    want = current_purchases(spark, data_dir).collect()
    assert len(got) == len(want)
    for p in want:
        r, at = got[p["id"]], dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=p["created_ms"] or 0)
        assert r["created_date"] == at.date() and r["status"] == (p["status"] or "")
        assert r["created_time"] == (p["created_ms"] or 0) % 86_400_000
        assert r["amount"] == (None if p["amount"] is None else Decimal(p["amount"]))


def test_declared_load_and_name_tokens(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    loaded = history_jobs.impressions_declared_load(spark, data_dir)
    assert loaded.columns == ["id", "user_code", "event_date", "delay_s", "loaded_at"]
    rows = sorted((r["id"], r["event_date"], r["delay_s"]) for r in loaded.collect())
    assert rows == sorted((r["log_id"], r["event_ts"].date(), int((r["arrival_ts"] - r["event_ts"]).total_seconds()))
                          for r in read_table(spark, data_dir, "impressions").collect())
    tokens = history_jobs.member_name_tokens(spark, data_dir).collect()
    names = {r["id"]: r["name"] or "" for r in current_members(spark, data_dir).collect()}
    assert len(tokens) == sum(len(n.split()) for n in names.values())
    sample = history_jobs._name_tokens(pd.DataFrame({"id": [1, 2], "name": ["Zoë  Ångström", None]}))
    assert sample.values.tolist() == [[1, "zoe"], [1, "angstrom"]]
