"""Values fetched by key from an outside store: batch sizes, retries and the final failure."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.lookup import _with_retries, batched_fetch, lookup


def test_keys_are_fetched_in_batches_of_at_most_thirty(spark):
    keys = spark.range(100).selectExpr("concat('k', id) AS k").unionByName(spark.createDataFrame([(None,), ("k1",)], "k string"))
    rows = batched_fetch(keys, "k", lambda ks: {k: str(len(ks)) for k in ks if k != "k7"}).collect()
    assert sorted(r["k"] for r in rows) == sorted(f"k{i}" for i in range(100))
    assert {r["value"] is None for r in rows if r["k"] == "k7"} == {True}
    assert max(int(r["value"]) for r in rows if r["value"]) <= 30


def test_a_failed_fetch_is_tried_three_more_times_and_then_fails():
    calls, waits = [], []

    def fetch(failures):
        calls.append(1)
        if len(calls) <= failures:
            raise ConnectionError("store is away")
        return {"k": "v"}

    assert _with_retries(lambda: fetch(3), 3, waits.append) == {"k": "v"}
    assert (len(calls), waits) == (4, [0.0, 1.0, 2.0])
    calls.clear()
    with pytest.raises(ConnectionError):
        _with_retries(lambda: fetch(4), 3, waits.append)
    assert len(calls) == 4


def test_a_store_that_stays_away_fails_the_job(spark):
    def away(keys):
        raise ConnectionError("store is away")

    with pytest.raises(Exception, match="store is away"):
        batched_fetch(spark.range(3).selectExpr("string(id) AS k"), "k", away, sleep=lambda s: None).collect()


def test_null_keys_of_a_shuffled_lookup_do_not_meet_in_one_task(spark):
    facts = spark.range(4000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN string(id % 50) END AS k")
    dim = spark.createDataFrame([(str(k), k) for k in range(0, 40)] + [(None, -1)], "key string, v int").hint("shuffle_hash")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = lookup(facts, dim, F.col("k"), "key")
        sizes = out.where("k IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in sizes) < 1000 and sum(r["count"] for r in sizes) == 2000
        assert out.where("v IS NOT NULL").count() == sum(1 for i in range(0, 4000, 2) if i % 50 < 40)
        assert out.count() == 4000 and lookup(facts, dim, F.col("k"), "key", "inner").where("v < 0").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
