"""Input that fits its declared types only in part, and lake tables with nulls and empty batches. All rows are made up."""

from pyspark.sql import types as T

from tidemark.functions.json_ops import parse_object
from tidemark.operators import cdc, lake
from tidemark.session import new_work_dir

CHANGE = "kind string, day string, id long, v string, src_file string, src_pos long, kind_rank int"


def test_field_of_another_type_is_null_by_itself(spark):
    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("visits", T.IntegerType())])
    rows = spark.createDataFrame([(1, '{"segment":"a","visits":"x"}'), (2, '{"segment":"b","visits":2}'), (3, '{"segment":"c'),
                                  (4, "[1]"), (5, None)], "k int, j string")
    got = {r.k: r.p and tuple(r.p) for r in rows.select("k", parse_object("j", schema).alias("p")).collect()}
    assert got == {1: ("a", None), 2: ("b", 2), 3: None, 4: None, 5: None}


def test_envelope_with_text_payload_or_position_stays(spark):
    values = ['{"op":"c","source":{"db":"d","table":"t","pos":"p"},"ts_ms":5,"after":{"id":1}}',
              '{"op":"c","source":{"db":"d","table":"t"},"payload":"text","after":{"id":2}}',
              '{"op":"u","source":{"db":"d"},"ts_ms":"late"}', '{"op":"c","source":', "7"]
    rows = cdc.parse_envelopes(spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value string"))
    got = {r.k: (r.is_object, r.op, r.wrapped) for r in rows.collect()}
    assert [got[k] for k in range(3)] == [(True, "c", False), (True, "c", False), (True, "u", False)]
    assert not got[3][0] and not got[4][0]


def change(key, value, pos, day=None):
    return ("+I", day, key, value, "f", pos, 0)


def test_upsert_keeps_rows_without_partition_value(spark):
    table = new_work_dir(spark, "lake")
    for batch_id, rows in enumerate([[], [change(1, "a", 1)], [change(2, "b", 2)], [change(1, "c", 3, "x")]]):
        lake.upsert(spark, spark.createDataFrame(rows, CHANGE), table, ["id"], partition_by=["day"], batch_id=batch_id)
    assert {(r.day, r.id, r.v) for r in lake.read_table(spark, table).collect()} == {(None, 1, "a"), (None, 2, "b"), ("x", 1, "c")}


def test_upsert_resumes_from_complete_staging(spark, monkeypatch):
    table = new_work_dir(spark, "lake")
    first, second = (spark.createDataFrame([change(k, "v", k, "x")], CHANGE) for k in (1, 2))
    lake.upsert(spark, first, table, ["id"], partition_by=["day"], batch_id=0)
    monkeypatch.setattr(lake, "_mark_committed", lambda *a: None)  # the run ends before its commit
    lake.upsert(spark, second, table, ["id"], partition_by=["day"], batch_id=1)
    # The swap had removed the partition and not yet put the new one in place.
    spark.createDataFrame([], lake.read_table(spark, table, with_deleted=True).schema).write.mode("overwrite") \
        .parquet(f"{table}/data")
    monkeypatch.undo()
    lake.upsert(spark, second, table, ["id"], partition_by=["day"], batch_id=1)
    assert {r.id for r in lake.read_table(spark, table).collect()} == {1, 2}
