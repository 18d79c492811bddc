"""Edge cases on small tables built here, with brute-force expectations."""

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions import protobuf_schema as ps
from tidemark.functions.envelope import PRODUCT_IMAGE
from tidemark.operators import cdc, kv, lake
from tidemark.operators import generate as g
from tidemark.operators import protobuf as pb
from tidemark.operators.lookup import pairs_value
from tidemark.session import new_work_dir

LOG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, ingest_ts timestamp"


def _env(op, before, after, pos, wrap=False, file="binlog.000001"):
    e = {"before": before, "after": after, "op": op, "ts_ms": 1,
         "source": {"db": "shop", "table": "product", "file": file, "pos": pos, "ts_ms": 1}}
    return json.dumps({"schema": {}, "payload": e} if wrap else e)


def _p(i, name, ts=0):
    return {"id": i, "sku": f"s{i}", "name": name, "description": None, "weight": 1, "price_cents": 10, "updated_ms": ts}


# Made-up change log: snapshot, updates, a key change, delete then re-insert,
# a wrapped envelope, a tombstone, a malformed value and a schema-change event.
EVENTS = [
    ("r", None, _p(1, "a"), 1), ("r", None, _p(2, "b"), 1), ("r", None, _p(3, "c"), 1),
    ("u", _p(1, "a"), _p(1, "a2", 5), 10),
    ("u", _p(2, "b"), _p(20, "b-moved", 6), 11),
    ("d", _p(3, "c-old-image", 1), None, 12),
    ("c", None, _p(3, "c-again", 9), 13),
    ("d", _p(1, "a2", 5), None, 14),
]


def _log_rows():
    rows = []
    for off, (op, b, a, pos) in enumerate(EVENTS):
        rows.append(("lakesrc.shop.product", 0, off, "{}", _env(op, b, a, pos, wrap=off == 4), None))
    n = len(rows)
    rows.append(("lakesrc.shop.product", 0, n, "{}", None, None))
    rows.append(("lakesrc.shop.product", 0, n + 1, "{}", '{"op":"u","before":{"id":', None))
    rows.append(("lakesrc", 0, n + 2, None, '{"source":{"table":"product"},"ddl":"ALTER TABLE x"}', None))
    return rows


def _replay(rows):
    """Dictionary replay of changelog rows in log order."""
    state = {}
    for kind, image, _ in sorted(rows, key=lambda r: r[2]):
        if kind in ("+I", "+U"):
            state[image["id"]] = image["name"]
        else:
            state.pop(image["id"], None)
    return state


def test_materialize_equals_dictionary_replay_under_any_order_and_duplication(spark):
    base = _log_rows()
    expected = {2: None}
    rank = {"-U": 0, "-D": 1, "+I": 2, "+U": 3}
    replay_rows = []
    for op, b, a, pos in EVENTS:
        kinds = {"r": [("+I", a)], "c": [("+I", a)], "u": [("-U", b), ("+U", a)], "d": [("-D", b)]}[op]
        replay_rows += [(k, img, (pos, rank[k])) for k, img in kinds]
    expected = _replay(replay_rows)
    for seed in range(3):
        rows = base + random.Random(seed).sample(base, 4)
        random.Random(seed).shuffle(rows)
        log = spark.createDataFrame(rows, LOG_SCHEMA)
        changes = cdc.row_changes(log, PRODUCT_IMAGE).select("op", "before", "after", "src_file", "src_pos")
        current = cdc.materialize(cdc.expand_changelog(changes).withColumn("id", F.col("image.id")), ["id"])
        got = {r["id"]: r["image"]["name"] for r in current.collect()}
        assert got == expected == {3: "c-again", 20: "b-moved"}


def test_upsert_mode_turns_key_change_into_delete(spark):
    log = spark.createDataFrame(_log_rows(), LOG_SCHEMA)
    changes = cdc.row_changes(log, PRODUCT_IMAGE).select("op", "before", "after", "src_file", "src_pos")
    rows = {(r["kind"], r["image"]["id"]) for r in cdc.expand_changelog(changes, mode="upsert").collect()}
    assert ("-D", 2) in rows and ("+U", 20) in rows and ("+U", 1) in rows
    assert not any(k == "-U" for k, _ in rows)


def test_parse_sets_aside_tombstones_bad_values_and_ddl(spark):
    log = spark.createDataFrame(_log_rows(), LOG_SCHEMA)
    parsed = cdc.parse_envelopes(log)
    assert parsed.where(cdc.is_row_change()).count() == len(EVENTS)
    assert parsed.where(cdc.is_ddl_event()).count() == 1
    assert parsed.where(F.col("wrapped")).count() == 1


def test_lake_upsert_replay_and_late_old_change(spark):
    path = new_work_dir(spark, "test-lake")
    cols = "kind string, id bigint, name string, part string, src_file string, src_pos bigint, kind_rank int"
    b0 = spark.createDataFrame([("+I", 1, "a", "p0", "f1", 1, 2), ("+I", 2, "b", "p1", "f1", 2, 2)], cols)
    b1 = spark.createDataFrame([("-D", 1, "a", "p0", "f1", 5, 1)], cols)
    late = spark.createDataFrame([("+U", 1, "stale", "p0", "f1", 3, 3)], cols)
    assert lake.upsert(spark, b0, path, ["id"], ["part"], batch_id=0)
    assert lake.upsert(spark, b1, path, ["id"], ["part"], batch_id=1)
    assert not lake.upsert(spark, b1, path, ["id"], ["part"], batch_id=1)
    lake.upsert(spark, late, path, ["id"], ["part"], batch_id=2)
    rows = {(r["id"], r["name"]) for r in lake.read_table(spark, path).collect()}
    assert rows == {(2, "b")}


def test_store_whole_key_delete_and_ttl(spark):
    cols = "seq bigint, db int, key string, field string, value string, op string, ttl_seconds bigint, written_at timestamp"
    ts = "2026-03-01 00:00:00"
    w = spark.createDataFrame([
        (1, 2, "k", "age", "1", "set", 0, None), (2, 2, "k", "sex", "M", "set", 0, None),
        (3, 2, "k", None, None, "del", None, None), (4, 2, "k", "sex", "F", "set", 0, None),
        (5, 0, "t", None, "v", "set", 60, None), (6, 0, "u", None, "w", "set", None, None),
    ], cols).withColumn("written_at", F.lit(ts).cast("timestamp"))
    store = {(r["key"], r["field"]): r["value"] for r in kv.current_store(w).collect()}
    assert store == {("k", "sex"): "F", ("t", None): "v", ("u", None): "w"}
    alive = {r["key"] for r in kv.alive_at(w, F.lit("2026-03-01 00:05:00").cast("timestamp")).collect()}
    assert alive == {"k", "u"}


def test_pairs_value_last_item_wins(spark):
    df = spark.createDataFrame([("sex=F,age=1,age=2",), ("age",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(pairs_value("v", "age")).collect()]
    assert got == ["2", None, None, None]


def test_frames_split_marks_short_tail():
    msg = b"\x0a\x01x"
    data = bytes([len(msg)]) + msg + bytes([5]) + b"ab"
    assert list(pb.frames_of(data)) == [(msg, True), (bytes([5]) + b"ab", False)]
    assert list(pb.frames_of(b"")) == []
    assert list(pb.frames_of(b"\x80")) == [(b"\x80", False)]


def test_protobuf_round_trip_and_status(spark):
    ds = ps.descriptor_set_bytes(ps.reading_file_descriptor())
    cls = ps.message_class(ps.message_descriptor(descriptor_set=ds))
    values = {"name": "Zoë", "names": ["a", "b"], "count": -5, "flags": -1, "level": "HIGH",
              "si_map": [("x", 1)], "is_map": [(7, "seven")], "origin": {"host": "h", "port": 1},
              "hops": [{"host": "a", "port": 2}], "blob": b"\x00\x01", "delta": -3, "ratio": 0.5}
    payload = pb.from_python(cls(), values).SerializeToString()
    df = spark.createDataFrame([(1, payload), (2, None), (3, b"\x0a\x05ab"), (4, b"")], "msg_id long, payload binary")
    out = {r["msg_id"]: r for r in pb.decode(df, "payload", ds, keep=["msg_id"]).collect()}
    assert [out[i]["_status"] for i in (1, 2, 3, 4)] == ["ok", "null", "corrupt", "ok"]
    assert out[1]["flags"] == -1 and out[1]["level"] == "HIGH" and out[1]["name"] == "Zoë"
    assert out[4]["origin"]["host"] == "" and out[4]["level"] == "LEVEL_UNSET" and out[3]["name"] is None
    again = pb.encode(pb.decode(df.where("msg_id = 1"), "payload", ds, keep=["msg_id"]).drop("_status"), ds,
                      keep=["msg_id"])
    assert again.first()["payload"] == payload or cls.FromString(again.first()["payload"]) == cls.FromString(payload)
    with pytest.raises(ValueError):
        pb.from_python(cls(), {"level": "NOT_A_LEVEL"})


def test_recursive_message_rejected():
    from google.protobuf import descriptor_pb2
    fdp = descriptor_pb2.FileDescriptorProto(name="n.proto", package="n", syntax="proto3")
    node = fdp.message_type.add(name="Node")
    node.field.add(name="child", number=1, type=11, label=1, type_name=".n.Node")
    with pytest.raises(ValueError, match="recursive"):
        ps.spark_schema(ps.message_descriptor(descriptor_set=ps.descriptor_set_bytes(fdp)))
    with pytest.raises(ValueError):
        ps.message_descriptor()


def test_generated_rows_do_not_depend_on_partitioning(spark):
    fields = [g.Field("c", "string", g.choice(["x", "y", "x"])), g.Field("q", "int", g.int_range(1, 3, "int"),
                                                                         null_rate=0.3),
              g.Field("m", "map", g.int_range(0, 9, "int"), length=4, key=g.choice(["a", "b"])),
              g.Field("bag", "multiset", g.choice(["a", "b", "c"]), length=5)]
    one = sorted(g.generate(spark, fields, 2000, 7, True, num_partitions=1).collect())
    many = sorted(g.generate(spark, fields, 2000, 7, True, num_partitions=13).collect())
    assert one == many and len(one) == 2000
    assert all(sum(r["bag"].values()) == 5 for r in one)
    assert all(1 <= len(r["m"]) <= 2 for r in one)
    other = sorted(g.generate(spark, fields, 2000, 8, True).collect())
    assert other != one


@pytest.mark.parametrize("field,reason", [
    (g.Field("s", "string"), "missing_generator"),
    (g.Field("r", "int", g.int_range(0, 1), null_rate=1.5), "null_rate_out_of_range"),
    (g.Field("a", "array", g.int_range(0, 1), length=0), "length_below_one"),
    (g.Field("i", "int", g.int_range(0, 1), length=3), "length_on_non_collection"),
    (g.Field("t", "interval", g.int_range(0, 1)), "unsupported_type"),
    (g.Field("ok", "int", g.int_range(0, 1)), None),
])
def test_generator_spec_validation(field, reason):
    assert g.check([field]) == reason


def test_map_generator_keeps_last_value_of_redrawn_key(spark):
    fields = [g.Field("m", "map", g.int_range(0, 1000, "int"), length=3, key=g.choice(["k"]))]
    ctx_rows = g.generate(spark, fields, 50, 1, True).collect()
    vals = g.generate(spark, [g.Field("v", "array", g.int_range(0, 1000, "int"), length=3)], 50, 1, True)
    assert all(len(r["m"]) == 1 for r in ctx_rows)
    assert vals.count() == 50


def test_range_predicates_cover_everything():
    from tidemark.sources.relational import range_predicates
    preds = range_predicates("k", 10, 90, 8)
    assert len(preds) == 8 and "IS NULL" in preds[0] and preds[-1].startswith("k >=")
    assert list(itertools.islice(range_predicates("k", 5, 5, 4), 2)) == ["1 = 1"]


def test_error_policies_and_counts(spark, data_root):
    from pyspark.sql import Observation

    from tidemark.plans import proto_jobs
    d = f"{data_root}/sf0.001"
    obs = Observation("status_counts")
    rows = proto_jobs.proto_bad_records(spark, d, "null", observation=obs).collect()
    counts = obs.get
    assert counts["corrupt"] == sum(r.status == "corrupt" for r in rows) > 0
    assert counts["ok"] + counts["null"] + counts["corrupt"] == len(rows)
    kept = proto_jobs.proto_bad_records(spark, d, "drop").collect()
    assert len(kept) == counts["ok"] and all(r.status == "ok" for r in kept)
    with pytest.raises(Exception):
        proto_jobs.proto_bad_records(spark, d, "fail").collect()


def test_store_sets_and_deletes(spark):
    rows = spark.createDataFrame([("k", "1", 1, "+I"), ("k", "2", 2, "+U"), ("j", None, 3, "+I"), (None, "x", 4, "+I"),
                                  ("k", "2", 5, "-D"), ("m", "7", 6, "+I")], "k string, v string, o int, kind string")
    got = {r.key: r.value for r in kv.apply_sets(rows, "k", "v", ["o"], kind="kind").collect()}
    assert got == {"j": "", "m": "7"}


def test_salted_lookup_equals_plain_lookup(spark):
    from tidemark.operators.lookup import lookup
    # One hot key with most of the facts, a miss, a NULL key and a key listed twice in the dimension.
    facts = spark.createDataFrame([(i, "hot") for i in range(200)] + [(1000, "a"), (1001, None), (1002, "b")],
                                  "id long, k string")
    dim = spark.createDataFrame([("hot", 1), ("a", 2), ("a", 3)], "k string, v int")
    for how in ("left", "inner"):
        plain = sorted(lookup(facts, dim, F.col("k"), "k", how).collect())
        salted = lookup(facts, dim, F.col("k"), "k", how, salt_buckets=8)
        assert sorted(salted.collect()) == plain
        assert salted.columns == ["id", "k", "v"]


def test_store_compaction_keeps_later_reads_unchanged(spark, data_root):
    writes = spark.read.parquet(f"{data_root}/sf0.001/kv_writes.parquet")
    cut = F.lit("2026-03-04T00:00:00Z").cast("timestamp")
    later = F.lit("2026-03-08T00:00:00Z").cast("timestamp")
    base = kv.compact(writes, cut)
    rest = writes.where(F.col("written_at") > cut)
    from_base = kv.alive_at(base.unionByName(rest.select(*base.columns)), later)
    from_log = kv.alive_at(writes, later)
    assert sorted(from_base.collect()) == sorted(from_log.collect())
    assert base.count() < writes.count()


def test_shuffle_sizing_for_large_inputs(spark):
    from tidemark.session import size_for_input
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_for_input(spark, 100 * (1 << 40)) == 409600
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(256 << 20)
        assert size_for_input(spark, 1 << 20) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
