"""Rows found by key: lake tables whose rows change partitions, and a store that grows while a stream looks rows up."""

import datetime as dt
import json
import os

import pytest
from tidemark.operators import keyed_lake, lake
from tidemark.plans import lookup_jobs
from tidemark.session import new_work_dir

FOLDERS = ["sf0.001", "odd"]


CHANGE = "kind string, kind_rank int, src_file string, src_pos bigint, id bigint, place string"


def test_a_key_lies_in_one_partition_and_late_changes_lose(spark):
    path = new_work_dir(spark, "test-keyed")
    batches = [[("+I", 2, "f", 1, 1, "a"), ("+I", 2, "f", 2, 2, "a"), ("+I", 2, "f", 3, None, "b")],
               [("+U", 3, "f", 6, 1, "b"), ("-D", 1, "f", 7, 2, "wrong"), ("+U", 3, "f", 8, None, "a")],
               [("+U", 3, "f", 5, 1, "c"), ("+U", 3, "f", 4, 2, "a")],  # land late
               [("+U", 3, "f", 9, 1, "a")]]
    want = [[(None, "b"), (1, "a"), (2, "a")], [(None, "a"), (1, "b")], [(None, "a"), (1, "b")], [(None, "a"), (1, "a")]]
    for batch_id, (rows, expected) in enumerate(zip(batches, want)):
        for _ in range(2):  # a repeated batch changes nothing
            keyed_lake.upsert(spark, spark.createDataFrame(rows, CHANGE), path, ["id"], ["place"], batch_id)
            got = [(r.id, r.place) for r in lake.read_table(spark, path).collect()]
            assert sorted(got, key=lambda r: r[0] or 0) == expected
    assert not os.path.exists(f"{path.removeprefix('file:')}/data/place=c")


def test_the_greatest_sequence_number_wins_in_a_refreshed_store(spark):
    imps = spark.sql("SELECT 1L log_id, 'u' user_id, timestamp_ntz'2026-03-01 12:30:00' arrival_ts")
    writes = spark.sql("""SELECT * FROM VALUES (0, 'u', 'set', '{"age":"new"}', 2L, timestamp'2026-03-01 08:00:00Z'),
        (0, 'u', 'set', '{"age":"old"}', 1L, timestamp'2026-03-01 10:00:00Z') AS w(db, key, op, value, seq, written_at)""")
    assert lookup_jobs.with_store_profile(imps, writes, 3600).first().profile.age == "new"
