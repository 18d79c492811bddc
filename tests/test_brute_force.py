"""Jobs whose results SQL cannot state, checked against plain-Python versions that
read the same Parquet tables and decode everything independently."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from google.protobuf import json_format

from tidemark.functions import protobuf_schema as ps
from tidemark.plans import cdc_jobs, lookup_jobs, proto_jobs

FOLDERS = ["sf0.001", "odd"]


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _messages(data_dir):
    """First landing of every message id, like the jobs define it."""
    first = {}
    for r in _rows(data_dir, "change_events"):
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k not in first or r["ingest_ts"] < first[k]["ingest_ts"]:
            first[k] = r
    return first


def _envelope(value):
    if value is None:
        return None, False
    try:
        obj = json.loads(value)
    except ValueError:
        return None, False
    if not isinstance(obj, dict):
        return None, False
    if isinstance(obj.get("payload"), dict):
        return obj["payload"], True
    return obj, False


def _row_changes(data_dir):
    for k, r in _messages(data_dir).items():
        e, _ = _envelope(r["value"])
        if e is not None and e.get("op") in ("r", "c", "u", "d") and isinstance(e.get("source"), dict):
            yield k, r, e


def _current(data_dir, topic):
    """Dictionary replay of one table's changes in log order."""
    rank = {"-U": 0, "-D": 1, "+I": 2, "+U": 3}
    rows = []
    for k, r, e in _row_changes(data_dir):
        if k[0] != topic:
            continue
        pos = (e["source"].get("file"), e["source"].get("pos"))
        b, a = e.get("before"), e.get("after")
        b = b if isinstance(b, dict) else None
        a = a if isinstance(a, dict) else None
        kinds = {"r": [("+I", a)], "c": [("+I", a)], "u": [("-U", b), ("+U", a)], "d": [("-D", b)]}[e["op"]]
        rows += [(pos + (rank[kind],), kind, img) for kind, img in kinds if img is not None]
    state = {}
    for _, kind, img in sorted(rows, key=lambda x: x[0]):
        if kind in ("+I", "+U"):
            state[img.get("id")] = img
        else:
            state.pop(img.get("id"), None)
    return state


def _json(s):
    return None if s is None else json.loads(s)


def _canon(v):
    """JSON value compared by value: integral floats as integers, keys sorted."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def _key(v):
    return json.dumps(_canon(v), sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ops = {"r": "read", "c": "create", "u": "update", "d": "delete"}
    want = Counter()
    for k, r, e in _row_changes(d):
        data = e.get("before") if e["op"] == "d" else e.get("after")
        parts = k[0].split(".")
        want[k + (ops[e["op"]], json.dumps(data, sort_keys=True), parts[1], parts[2])] += 1
    got = Counter((r.topic, r.kafka_partition, r.kafka_offset, r.operation, json.dumps(_json(r.data), sort_keys=True),
                   r.dbName, r.tbName) for r in cdc_jobs.cdc_flatten(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tagged_envelopes(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {}
    for k, r, e in _row_changes(d):
        if k[0].split(".")[1:2] != ["crm"]:
            continue
        tags = {"dbName": e["source"].get("db"), "tableName": e["source"].get("table")}
        imgs = [dict(i if isinstance(i, dict) else {}, **tags) for i in (e.get("before"), e.get("after"))]
        a, b = e.get("after"), e.get("before")
        rid = a.get("id") if isinstance(a, dict) else (b.get("id") if isinstance(b, dict) else None)
        want[k] = (e["op"], rid, imgs[0], imgs[1])
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.op, r.id, _json(r.before_json), _json(r.after_json))
           for r in cdc_jobs.cdc_tagged_envelopes(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_encode(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    fields = ["id", "user_code", "name", "age_band", "sex", "city"]
    want = {i: {f: m.get(f) for f in fields if m.get(f) not in (None, "")}
            for i, m in _current(d, "lakesrc.crm.member").items()}
    rows = lookup_jobs.json_encode(spark, d).collect()
    assert {r.id: _json(r.json) for r in rows} == want
    assert all(r.jsonp == f"cb({r.json})" for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_extract(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {}
    for k, r in _messages(d).items():
        e, _ = _envelope(r["value"])
        e = e or {}
        src = e.get("source") if isinstance(e.get("source"), dict) else None
        after = e.get("after") if isinstance(e.get("after"), dict) else {}
        want[k] = (e.get("op"), src.get("table") if src else None, after.get("id"), after.get("name"), src)
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.op, r.tbl, r.after_id, r.after_name, _json(r.source_obj))
           for r in lookup_jobs.json_extract(spark, d).collect()}
    assert got == want


def _landing(d, before=None, after=None):
    rows = set()
    for k, r, e in _row_changes(d):
        ts = r["ingest_ts"]
        if (before and ts >= before) or (after and ts < after):
            continue
        if e["op"] == "d" or not isinstance(e.get("after"), dict):
            continue
        parts = k[0].split(".")
        rows.add((parts[1], parts[2], _key(e["after"])))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_percentiles_within_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for k, r, e in _row_changes(d):
        if e["op"] == "r":
            continue
        ts_ms = e["source"].get("ts_ms")
        ingest_ms = int(r["ingest_ts"].timestamp() * 1000 // 1) if r["ingest_ts"].microsecond % 1000 == 0 else \
            (int(r["ingest_ts"].timestamp() * 1_000_000) // 1000)
        hour = dt.datetime.fromtimestamp(ts_ms // 3_600_000 * 3600, dt.timezone.utc).replace(tzinfo=None)
        groups[(e["source"].get("db"), e["source"].get("table"), hour)].append(ingest_ms - ts_ms)
    got = {(r.db, r.tbl, r.hour): r for r in cdc_jobs.change_latency_by_table_hour(spark, d).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        lags.sort()
        r, n = got[key], len(lags)
        assert r.messages == n and r.max_ms == lags[-1]
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= tol + 1


def _store_at(writes, key, t):
    best = None
    for w in writes:
        if w["db"] == 0 and w["key"] == key and w["written_at"] <= t and (best is None or w["seq"] > best["seq"]):
            best = w
    if best is None or best["op"] != "set":
        return None, None
    try:
        v = json.loads(best["value"]) if best["value"] else None
    except ValueError:
        v = None
    if not isinstance(v, dict):
        return None, None
    return _as_text(v.get("age")), _as_text(v.get("sex"))


def _as_text(x):
    """A JSON value as a string column holds it: strings unquoted, others as JSON text."""
    return None if x is None else (x if isinstance(x, str) else json.dumps(x))


def test_refresh_lookup_sees_a_store_state_within_the_ttl(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    writes = _rows(d, "kv_writes")
    imps = {r["log_id"]: r for r in _rows(d, "impressions")}
    ttl = dt.timedelta(seconds=3600)
    instants = sorted({w["written_at"] for w in writes})
    for r in lookup_jobs.lookup_refresh(spark, d).collect():
        arrival = imps[r.log_id]["arrival_ts"].replace(tzinfo=dt.timezone.utc)
        candidates = [arrival - ttl, arrival] + [t for t in instants if arrival - ttl <= t <= arrival]
        states = {_store_at(writes, r.user_id, t) for t in candidates}
        assert (r.age, r.sex) in states


# ---- Protobuf ----

def _reading_class():
    ds = ps.descriptor_set_bytes(ps.reading_file_descriptor())
    return ps.message_class(ps.message_descriptor(descriptor_set=ds))


def _decode(cls, data):
    if data is None:
        return "null", None
    m = cls()
    try:
        m.ParseFromString(data)
    except Exception:
        return "corrupt", None
    return "ok", m


@pytest.mark.parametrize("folder", FOLDERS)
def test_proto_scalars_status_and_logical_types(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cls = _reading_class()
    msgs = {r["msg_id"]: _decode(cls, r["payload"]) for r in _rows(d, "proto_messages")}
    status = {r.msg_id: r.status for r in proto_jobs.proto_bad_records(spark, d).collect()}
    assert status == {k: s for k, (s, _) in msgs.items()}
    for r in proto_jobs.proto_decode(spark, d).collect():
        s, m = msgs[r.msg_id]
        if m is None:
            assert r.name is None and r["count"] is None
            continue
        flags = m.flags - (1 << 32) if m.flags >= 1 << 31 else m.flags
        assert (r.name, r["count"], r.score, r.active, r.flags, r.delta) == (m.name, m.count, m.score, m.active, flags,
                                                                            m.delta)
        assert math.isclose(r.ratio, m.ratio, rel_tol=1e-6, abs_tol=1e-30)
    for r in proto_jobs.proto_logical_types(spark, data_root and d).collect():
        s, m = msgs[r.msg_id]
        if m is None:
            assert r.day is None
            continue
        assert r.day_raw == m.day and r.at_ms_raw == m.at_ms
        assert (r.day - dt.date(1970, 1, 1)).days == m.day
        assert round(r.at_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == m.at_ms


@pytest.mark.parametrize("folder", FOLDERS)
def test_proto_nested_and_json(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cls = _reading_class()
    msgs = {r["msg_id"]: _decode(cls, r["payload"])[1] for r in _rows(d, "proto_messages")}
    names = dict(enumerate(["LEVEL_UNSET", "LOW", "MEDIUM", "HIGH", "CRITICAL"]))
    for r in proto_jobs.proto_decode_nested(spark, d).collect():
        m = msgs[r.msg_id]
        if m is None:
            assert r.names is None
            continue
        assert list(r.names) == list(m.names)
        assert r.level == names.get(m.level, f"UNKNOWN_ENUM_VALUE_Level_{m.level}")
        assert dict(r.si_map) == dict(m.si_map) and dict(r.is_map) == dict(m.is_map)
        assert (r.origin.host, r.origin.port) == (m.origin.host, m.origin.port)
        assert [(h.host, h.port) for h in r.hops] == [(h.host, h.port) for h in m.hops]
        assert bytes(r.blob) == m.blob
    for r in proto_jobs.proto_to_json(spark, d).collect():
        m = msgs[r.msg_id]
        if m is None:
            assert r.json is None
            continue
        got = json.loads(r.json)
        want = json_format.MessageToDict(m, preserving_proto_field_name=True, always_print_fields_with_no_presence=True)
        for f in ("count", "at_ms"):
            want[f] = int(want[f])
        if want["flags"] >= 1 << 31:
            want["flags"] -= 1 << 32
        if want["level"] not in names.values():
            want["level"] = f"UNKNOWN_ENUM_VALUE_Level_{m.level}"
        want["is_map"] = {str(k): v for k, v in want["is_map"].items()}
        want["origin"] = {"host": m.origin.host, "port": m.origin.port}
        want["hops"] = [{"host": h.host, "port": h.port} for h in m.hops]
        for f in ("score", "ratio"):
            assert math.isclose(float(got.pop(f)), float(want.pop(f)), rel_tol=1e-6, abs_tol=1e-30)
        assert got == want


def _frames(data):
    out, pos = [], 0
    while pos < len(data):
        start, n, shift = pos, 0, 0
        ok = False
        while pos < len(data):
            b = data[pos]
            pos += 1
            n |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                ok = True
                break
        if not ok or pos + n > len(data):
            out.append((data[start:], False))
            break
        out.append((data[pos:pos + n], True))
        pos += n
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_frames_split_and_decode(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {}
    for r in _rows(d, "proto_blobs"):
        for i, (f, ok) in enumerate(_frames(r["data"] or b"")):
            want[(r["blob_id"], i)] = (f, ok)
    got = {(r.blob_id, r.frame_no): (bytes(r.frame), r.complete) for r in proto_jobs.binary_frame_split(spark, d).collect()}
    assert got == want
    basic = ps.message_class(ps.message_descriptor(
        descriptor_set=ps.descriptor_set_bytes(ps.basic_reading_file_descriptor())))
    decoded = {}
    for k, (f, ok) in want.items():
        s, m = _decode(basic, f) if ok else ("short", None)
        if m is not None:
            decoded[k] = (m.name, list(m.names), dict(m.si_map))
    got = {(r.blob_id, r.frame_no): (r.name, list(r.names), dict(r.si_map))
           for r in proto_jobs.proto_frames_decode(spark, d).collect()}
    assert got == decoded


@pytest.mark.parametrize("folder", FOLDERS)
def test_proto_encode_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cls = _reading_class()
    msgs = {r["msg_id"]: _decode(cls, r["payload"])[1] for r in _rows(d, "proto_messages")}
    out = proto_jobs.proto_encode(spark, d).collect()
    expected_ids = {k for k, m in msgs.items() if m is not None and m.level in range(5)}
    assert {r.msg_id for r in out} == expected_ids
    for r in out:
        again, original = cls.FromString(bytes(r.payload)), msgs[r.msg_id]
        # Decoded values must match; an unset message field decodes like an empty one.
        for f in cls.DESCRIPTOR.fields:
            assert getattr(again, f.name) == getattr(original, f.name), f.name


@pytest.mark.parametrize("folder", FOLDERS)
def test_changelog_job_sets_aside_unusable_product_messages(spark, data_root, folder):
    from tidemark.functions.envelope import PRODUCT_IMAGE, PRODUCT_TOPIC
    from tidemark.operators import cdc
    d = os.path.join(data_root, folder)
    want = Counter()
    for k, r in _messages(d).items():
        if k[0] != PRODUCT_TOPIC or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want[k + ("not_json",)] += 1
            continue
        e = obj["payload"] if isinstance(obj.get("payload"), dict) else obj
        ok = isinstance(e.get("ddl"), str) or (e.get("op") in ("r", "c", "u", "d") and isinstance(e.get("source"), dict))
        if not ok:
            want[k + ("bad_envelope",)] += 1
    msgs = cdc.first_landing(cdc.with_row_identity(spark.read.parquet(f"{d}/change_events.parquet"))
                             .where(f"topic = '{PRODUCT_TOPIC}'"))
    out = cdc.changelog_and_quarantine(cdc.parse_envelopes(msgs, PRODUCT_IMAGE)).where("sink = 'quarantine'")
    got = Counter((r.topic, r.kafka_partition, r.kafka_offset, r.reason) for r in out.collect())
    assert got == want
