"""Streaming forms against their batch results, restarts, and TTL reloads."""

import os
import time

from pyspark.sql import functions as F
from tidemark.operators import change_table
from tidemark.session import new_work_dir
from tidemark.streaming.lookup_refresh import DimensionCache, enrich_stream


def _small(data_root):
    return os.path.join(data_root, "sf0.001")


CHANGE = "kind string, kind_rank int, src_file string, src_pos bigint, id bigint, name string"


def _changes(spark, *rows):
    return spark.createDataFrame(list(rows), CHANGE)


def _emitted(spark, out):
    return sorted((r["version"], r["id"], r["name"], r["kind"]) for r in change_table.changes_of(spark, out).collect())


def test_merge_on_read_tables(spark):
    path = new_work_dir(spark, "test-table")
    rows = lambda: sorted((r["id"], r["name"]) for r in change_table.current(spark, path, ["id"]).collect())
    assert change_table.append(spark, _changes(spark), path, 0)
    assert rows() == []
    assert change_table.append(spark, _changes(spark, ("+I", 2, "f", 5, 1, "a"), ("+I", 2, "f", 6, None, "no id")), path, 1)
    assert not change_table.append(spark, _changes(spark, ("+I", 2, "f", 9, 1, "again")), path, 1)
    change_table.compact_when_due(spark, path, ["id"], every=2)
    assert sorted(r["name"] for r in change_table.current(spark, path, ["id"]).collect()) == ["a", "no id"]
    change_table.append(spark, _changes(spark, ("-D", 1, "f", 7, 1, "a"), ("+I", 2, "f", 8, None, "still none")), path, 2)
    change_table.append(spark, _changes(spark, ("+U", 3, "f", 4, 1, "late")), path, 3)
    before = rows()
    assert before == [(None, "still none")]
    change_table.compact(spark, path, ["id"])
    assert rows() == before
    assert change_table.latest(spark, path, ["id"]).count() == 2  # the delete marker stays


def test_dimension_reloads_only_after_ttl(spark):
    work = new_work_dir(spark, "test-refresh")
    facts_dir = f"{work}/facts"
    loads = {"n": 0}

    def load():
        loads["n"] += 1
        return spark.createDataFrame([("k", f"v{loads['n']}")], "key string, val string")

    # Batches run at clock 0, 10 and 100 seconds; the TTL is 60 seconds.
    cache = DimensionCache(load, ttl_seconds=60, clock=iter([0.0, 10.0, 100.0]).__next__)
    results, metrics = {}, []

    def sink(df, batch_id):
        results[batch_id] = sorted(tuple(r) for r in df.select("fkey", "val").collect())

    for i in range(3):
        spark.createDataFrame([("k",), ("missing",)], "key string").coalesce(1).write.parquet(f"{facts_dir}/part={i}")
    stream = spark.readStream.schema("key string, part int").option("maxFilesPerTrigger", 1).parquet(facts_dir)
    enrich_stream(spark, stream.select(F.col("key").alias("fkey")), cache, F.col("fkey"), "key", "val",
                  sink, f"{work}/cp", metrics=metrics)
    assert cache.loads == 2
    assert [results[b] for b in sorted(results)] == [
        [("k", "v1"), ("missing", None)], [("k", "v1"), ("missing", None)], [("k", "v2"), ("missing", None)]]
    assert [m[1:] for m in sorted(metrics)] == [(2, 1), (2, 1), (2, 1)]
