"""Removal of passages that an earlier document already holds, by suffix arrays.

Texts are cut into overlapping segments where the smallest hash of short byte strings in a
window changes. Which segment holds a string depends on the string alone, so all copies of
any string of ``length`` bytes meet under one anchor, in whatever documents they stand:

1. Equal segments are matched as a whole: all but the earliest document's go.
2. Where different segments share an anchor, parts of them may still match. The earliest
   copy of each such segment goes to a shard with all others of its anchor; every shard's
   suffix array, sorted by induction, and its common prefixes show which strings repeat.
3. The matched ranges of each document are joined and cut out.

Segments that share their anchor with no other can't match and go no further. An anchor with
too many segments for one task, such as a phrase that a third of all texts hold in different
surroundings, is settled string by string instead, by an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.common import row_key, stored, write_table
from tidemark.llm.fingerprints import STARTS_AT_ONCE, smallest_hashes
from tidemark.llm.suffix_array import shares_prefix, suffix_array
from tidemark.session import ship_package

GRAM = 20  # long enough that unrelated texts seldom share one
SHARD_BYTES = 1 << 20
SEGMENTS_AT_ONCE = 1 << 17
LARGE_ANCHOR_BYTES = 4 << 20
# ``place`` holds a segment's first start and, in its last bits, how many strings start in it.
SEGMENT = ["anchor", "segment", "doc", "version", "place"]
SEGMENT_SQL = "anchor long, segment long, doc long, version long, place long"
COUNT_BITS = 21


def _segments(data: bytes, length: int) -> Iterator[tuple[np.ndarray, list[int], np.ndarray, np.ndarray]]:
    """Runs of strings that share an anchor: anchors, hashes of the bytes, first starts, numbers of strings."""
    import xxhash
    for begin in range(0, len(data) - length + 1, STARTS_AT_ONCE):
        part = data[begin:begin + STARTS_AT_ONCE + length - 1]
        anchors = np.maximum(smallest_hashes(part, length, GRAM), np.uint64(1))  # 0, as of a run of NULs, marks settled rows
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        ends = np.append(starts[1:], len(anchors))
        hashes = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(starts.tolist(), (ends + length - 1).tolist())]
        yield anchors[starts], hashes, starts + begin, ends - starts


def _segment_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=SEGMENT)


def _first_in_batch(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows sorted by anchor, segment and document; is each in the first document of its segment?"""
    order = np.lexsort((rows[2], rows[1], rows[0]))
    rows = [c[order] for c in rows]
    new = np.concatenate([[True], (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return rows, rows[2] == rows[2][first]


def _cut_documents(length: int):
    """Documents to segments. Within a batch, a segment seen in a smaller document is settled
    here: it is passed on with anchor and segment 0, so a passage that very many documents share
    reaches the shuffle once per batch."""
    def run(batches):
        for batch in batches:
            docs, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found, size = [], 0
            for k in range(batch.num_rows):
                data = batch.column(2)[k].as_py()
                for anchors, hashes, starts, counts in _segments(data, length):
                    n = len(starts)
                    found.append([anchors.view(np.int64), np.array(hashes, np.uint64).view(np.int64),
                                  np.full(n, docs[k]), np.full(n, versions[k]), (starts << COUNT_BITS) + counts])
                    size += n
                if found and (size >= SEGMENTS_AT_ONCE or k == batch.num_rows - 1):
                    rows, first = _first_in_batch([np.concatenate(c) for c in zip(*found)])
                    rows[0] = np.where(first, rows[0], 0)
                    # Settled rows are spread by a hash of their document.
                    rows[1] = np.where(first, rows[1], 0)
                    yield _segment_batch(rows)
                    found, size = [], 0
            if found:
                rows, first = _first_in_batch([np.concatenate(c) for c in zip(*found)])
                rows[0], rows[1] = np.where(first, rows[0], 0), np.where(first, rows[1], 0)
                yield _segment_batch(rows)
    return run


class _Matcher:
    """Goes through segments sorted by anchor, segment and document, batch after batch.

    Settles those also held by an earlier document (anchor 0 in the result) and passes on
    the earliest of each segment if its anchor has another segment. Keeps only the last
    anchor's state: whether it had several segments, and if not, the rows that wait for one.
    """

    def __init__(self):
        self.anchor = self.segment = self.first = None
        self.several, self.waiting = False, None

    def match(self, rows: np.ndarray) -> np.ndarray:
        settled = rows[:, rows[0] == 0]
        rows = rows[:, rows[0] != 0]
        if not rows.shape[1]:
            return settled
        anchor, segment, doc = rows[:3]
        new_anchor = np.concatenate([[anchor[0] != self.anchor], np.diff(anchor) != 0])
        new_segment = new_anchor | np.concatenate([[segment[0] != self.segment], np.diff(segment) != 0])
        places = np.arange(len(anchor))
        at = np.maximum.accumulate(np.where(new_segment, places, -1))
        first = np.where(at >= 0, doc[at], self.first if self.first is not None else 0)
        early = doc == first

        group = np.cumsum(new_anchor)  # 0: goes on from the batch before
        segments = np.bincount(group, weights=new_segment)
        if self.anchor is not None:
            segments[0] += 2 if self.several else 1
        out = [settled, np.concatenate([np.zeros((2, (~early).sum()), np.int64), rows[2:, ~early]]),
               rows[:, early & (segments[group] > 1)]]
        if self.waiting is not None and segments[0] > 1 and not new_anchor[0]:
            out.append(self.waiting)
        last = group[-1]
        waits = rows[:, early & (group == last)]
        if last == 0 and self.waiting is not None:
            waits = np.concatenate([self.waiting, waits], axis=1)
        self.several = bool(segments[last] > 1)
        self.waiting = None if self.several else waits
        self.anchor, self.segment, self.first = anchor[-1], segment[-1], first[-1]
        return np.concatenate(out, axis=1)


def _match_segments(batches):
    matcher = _Matcher()
    for batch in batches:
        if batch.num_rows:
            yield _segment_batch(list(matcher.match(np.array([c.to_numpy() for c in batch.columns]))))


def _repeats_in_shard(parts: list[tuple], length: int) -> list[tuple[int, int, int, int]]:
    """(doc, version, start, n) of strings that an earlier document of the shard holds."""
    text = np.frombuffer(b"".join(p[4] for p in parts), np.uint8)
    sizes, counts = np.array([len(p[4]) for p in parts]), np.array([p[3] for p in parts])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(text)) - begins[owner]
    order = suffix_array(text, length)
    order = order[(inside < counts[owner])[order]]
    shared = shares_prefix(text, order, length)
    docs = np.array([p[0] for p in parts])[owner[order]]
    runs = np.flatnonzero(~shared)
    earliest = np.minimum.reduceat(docs, runs)[np.cumsum(~shared) - 1]
    hits = np.sort(order[docs > earliest])
    if not len(hits):
        return []
    edges = np.flatnonzero((np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)) + 1
    firsts, lasts = hits[np.concatenate([[0], edges])], hits[np.append(edges, len(hits)) - 1]
    return [(*parts[owner[a]][:2], int(parts[owner[a]][2] + inside[a]), int(b - a + 1))
            for a, b in zip(firsts.tolist(), lasts.tolist())]


def _search_shards(length: int):
    """Segments sorted by anchor to ranges; whole anchors are gathered up to a shard's size."""
    def run(batches):
        parts, size, anchor = [], 0, None

        def found():
            columns = list(zip(*_repeats_in_shard(parts, length))) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              names=["doc", "version", "start", "n"])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != anchor:
                    yield found()
                    parts, size = [], 0
                anchor = row[0]
                parts.append(row[1:])
                size += len(row[5])
        if parts:
            yield found()
    return run


def _repeats_by_string(parts: DataFrame, length: int) -> DataFrame:
    """(doc, version, start, n) of strings that an earlier document holds, each string told by its
    anchor and its own hash. The earliest document of a string is found by a partial aggregate, so
    it doesn't matter how many texts share one."""
    strings = parts.select("anchor", "doc", "version", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("n").cast("int")), lambda i: F.xxhash64(F.substring(F.col("bytes"), i, F.lit(length)))
    )).alias("place", "string"))
    first = strings.groupBy("anchor", "string").agg(F.min("doc").alias("first"), F.max("doc").alias("last")) \
        .where("first < last").drop("last")
    return strings.join(first, ["anchor", "string"]).where("doc > first") \
        .select("doc", "version", (F.col("start") + F.col("place")).alias("start"), F.lit(1).cast("long").alias("n"))


def _cut_out(length: int):
    """Remove the bytes of each document that its ranges cover."""
    def run(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for data, starts, counts in zip(*(batch.column(k) for k in (2, 3, 4))):
                data = data.as_py()
                if not starts.is_valid:
                    kept.append(data)
                    removed.append(0)
                    spans.append([])
                    continue
                starts, counts = starts.values.to_numpy(), counts.values.to_numpy()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + length - 1, -1)
                gone = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                kept.append(np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes())
                removed.append(int(gone.sum()))
                spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            more = []
            if batch.num_columns > 5:
                more = [batch.column(5), pa.array([b.decode("utf-8", "ignore") for b in kept], pa.string())]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, span), *more],
                names=["row_key", "doc_id", "kept", "n_removed", "spans", *["source", "text"][:len(more)]])
    return run


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = 50,
                             id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``length`` UTF-8 bytes that also starts in a
    document with a smaller id.

    Returns one row per document: row_key, doc_id, kept (the remaining bytes), n_removed,
    spans (start and end of each removed run of bytes), and with ``keep_row`` the document's
    other columns as the struct ``source`` and ``text``, what is left without cut characters. All strings are judged on the input.
    A null text counts as empty; a null id as larger than any other; rows with one id keep
    what only they share; an empty table gives no rows.
    """
    ship_package(spark)
    docs = stored(spark, docs)
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    # Rows with one id but different texts are told apart by the text's checksum.
    rows = docs.select(row_key(docs).alias("row_key"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       F.crc32(data).alias("version"), data.alias("data"),
                       *([F.struct(*(docs[c] for c in docs.columns if c != text_col)).alias("source")] if keep_row else []))
    long_enough = rows.where(F.octet_length("data") >= length)

    segments = long_enough.select("doc", "version", "data").mapInArrow(_cut_documents(length), SEGMENT_SQL)
    spread = F.when(F.col("anchor") == 0, F.xxhash64("doc", "place")).otherwise(F.col("anchor"))
    segments = segments.repartition(spread).sortWithinPartitions("anchor", "segment", "doc")
    matched = write_table(spark, segments.mapInArrow(_match_segments, SEGMENT_SQL), "segments").select(
        "anchor", "doc", "version", F.shiftright("place", COUNT_BITS).alias("start"),
        F.col("place").bitwiseAND((1 << COUNT_BITS) - 1).alias("n"))

    open_ = matched.where("anchor <> 0").groupBy("doc", "version") \
        .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("open"))
    parts = long_enough.join(open_, ["doc", "version"]).select("doc", "version", F.inline(F.transform(
        "open", lambda s: F.struct(s.anchor.alias("anchor"), s.start.alias("start"), s.n.alias("n"), F.substring(
            F.col("data"), (s.start + 1).cast("int"), (s.n + length - 1).cast("int")).alias("bytes")))))
    large = write_table(spark, matched.where("anchor <> 0").groupBy("anchor").agg(F.sum(F.col("n") + length - 1).alias("size"))
                        .where(F.col("size") > LARGE_ANCHOR_BYTES).select("anchor"), "large-anchors")
    by_string = not large.isEmpty()
    in_shards = parts.join(large, "anchor", "left_anti") if by_string else parts
    repeats = in_shards.select("anchor", "doc", "version", "start", "n", "bytes").repartition("anchor") \
        .sortWithinPartitions("anchor").mapInArrow(_search_shards(length), "doc long, version long, start long, n long")
    repeats = write_table(spark, repeats, "repeats")
    if by_string:
        repeats = repeats.unionByName(write_table(
            spark, _repeats_by_string(parts.join(large, "anchor", "left_semi"), length), "repeated-strings"))

    ranges = matched.where("anchor = 0").select("doc", "version", "start", "n").unionByName(repeats) \
        .groupBy("doc", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    schema = (f"row_key struct<file:bigint,row:bigint>, doc_id {dict(docs.dtypes)[id_col]}, kept binary, "
              "n_removed long, spans array<struct<start:bigint,end:bigint>>")
    result = rows.limit(0).mapInArrow(_cut_out(length), schema).schema
    if keep_row:
        result = result.add(rows.schema["source"]).add("text", StringType())
    return rows.join(ranges, ["doc", "version"], "left") \
        .select("row_key", "doc_id", "data", "starts", "counts", *(["source"] if keep_row else [])) \
        .mapInArrow(_cut_out(length), result)
