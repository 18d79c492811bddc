"""A table's snapshot in chunks joined with its log, whenever each row was read, and after a stop."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_work_dir
from tidemark.streaming import chunked_snapshot as snapshot

IMAGE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
STARTS, ENDS = {0: ("f", 10), 1: ("f", 20)}, {0: ("f", 30), 1: ("f", 35)}


def history(seed):
    """Made-up changes of ids 0 to 5 at positions 1 to 50: creates, updates, moves to another id, deletes."""
    pick, table, changes = random.Random(seed), {}, []
    for pos in range(1, 51):
        i, image = pick.randrange(6), {"name": f"v{pos}"}
        before = table.pop(i, None)
        free = [j for j in range(6) if j not in table]
        if before and pick.random() < 0.3:
            changes.append((pos, "d", before, None))
            continue
        i = pick.choice(free) if before and pick.random() < 0.3 else i
        table[i] = image | {"id": i}
        changes.append((pos, "u" if before else "c", before, table[i]))
    return changes


def state(changes, until):
    rows = {}
    for pos, _, before, after in changes:
        if pos < until:
            if before:
                rows.pop(before["id"])
            if after:
                rows[after["id"]] = (after["name"], pos)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_the_moment_of_reading_does_not_matter(spark, seed):
    changes, pick, work = history(seed), random.Random(seed), new_work_dir(spark, "test-chunks")
    log = [("t", 0, pos, None, json.dumps({"op": op, "before": b, "after": a, "source": {"file": "f", "pos": pos}}),
            dt.datetime(2026, 3, 1)) for pos, op, b, a in changes]
    spark.createDataFrame(log + log[::9], "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, "
                          "ingest_ts timestamp").repartition(3).write.parquet(f"{work}/log")
    reads = []

    def read(chunk):
        reads.append(chunk)
        if reads == [0, 1]:
            raise ConnectionError("lost while reading")
        found = {i: state(changes, pick.randint(STARTS[chunk][1], ENDS[chunk][1])).get(i) for i in range(chunk, 6, 2)}
        return spark.createDataFrame([(i, r[0], "f", r[1]) for i, r in found.items() if r],
                                     "id long, name string, src_file string, src_pos long")

    def log_end(chunk):
        return ENDS[chunk] if reads and reads[-1] == chunk else STARTS[chunk]

    with pytest.raises(ConnectionError):
        snapshot.read_chunks(spark, [0, 1], read, log_end, f"{work}/t", parallel=1)
    snapshot.follow_log(spark, f"{work}/log", "t", IMAGE, f"{work}/t", f"{work}/cp", 1, stop_after_batches=1)
    reads.append(None)
    snapshot.read_chunks(spark, [0, 1], read, log_end, f"{work}/t", parallel=1)
    snapshot.follow_log(spark, f"{work}/log", "t", IMAGE, f"{work}/t", f"{work}/cp", 1)
    assert reads == [0, 1, None, 1]  # the chunk that was complete is not read again

    want = [(i, pos, "r", name) for c in (0, 1) for i, (name, pos) in state(changes, ENDS[c][1]).items() if i % 2 == c]
    for pos, op, before, after in changes:
        moved = before and after and before["id"] != after["id"]
        rows = [(before["id"], "d", None)] if before and (moved or not after) else []
        rows += [(after["id"], "c" if moved else op, after["name"])] if after else []
        want += [(i, pos, o, name) for i, o, name in rows if pos >= ENDS[i % 2][1]]
    got = snapshot.snapshot_then_changes(spark, f"{work}/t", F.pmod("id", F.lit(2))).collect()
    assert sorted((r.id, r.src_pos, r.op, r.name if r.op != "d" else None) for r in got) == sorted(want, key=lambda r: r[:3])
