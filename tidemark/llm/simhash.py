"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the document's word shingles. Every bit
position gets a random vector of ``radius`` + 1 bits, and every non-zero vector v of that
length gives a mask: the positions whose vector is not orthogonal to v. Any ``radius``
positions leave some v orthogonal to them all, whose mask leaves them out. So two fingerprints
that differ in at most ``radius`` bits agree under at least one of the 2^(radius+1) - 1 masks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Rows, row_key, stored, write_table
from tidemark.llm.components import connected_components
from tidemark.session import ship_package

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
LARGE_BUCKET = 4096
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str, words: int) -> int:
    """The SimHash of the text's shingles of ``words`` words, A-Z in lower case; no words give 0."""
    import xxhash
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(tokens)) - 1
    starts, ends = starts[:len(tokens) - span].tolist(), ends[span:].tolist()
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                  for a, b in zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """Masks of 64 bits of which any two fingerprints within ``radius`` bits agree under one."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 1 << radius + 1) for _ in range(64)]
    return [sum(1 << k for k, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, 1 << radius + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links_of(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what lies within ``radius`` bits in one bucket: a spanning forest, one
    link for each value reached, not all pairs."""
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= radius
            for other in left[near]:
                yield at, other
                queue.append(other)
            left = left[~near]


def _link_buckets(radius: int):
    """A function over batches of (mask, bucket, fingerprint), sorted, that yields links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(LINKS)
        rest = np.empty((3, 0), np.int64)

        def link(rows: np.ndarray) -> None:
            edge = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            starts = np.concatenate([[0], edge])
            sizes = np.diff(np.concatenate([starts, [rows.shape[1]]]))
            prints = np.ascontiguousarray(rows[2]).view(np.uint64)
            pairs = starts[sizes == 2]
            near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius
            for a, b in zip(prints[pairs[near]].tolist(), prints[pairs[near] + 1].tolist()):
                out.add(_signed(a), _signed(b))
            for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for x, y in _links_of(prints[a:a + n], radius):
                    out.add(_signed(int(x)), _signed(int(y)))

        for batch in batches:
            rows = np.concatenate([rest, np.array([c.to_numpy() for c in batch.columns], np.int64)], axis=1)
            if not rows.shape[1]:
                continue
            # The last bucket may go on in the next batch.
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            if last.all():
                rest = rows
                continue
            link(rows[:, ~last])
            rest = rows[:, last]
            yield out.take()
        if rest.shape[1]:
            link(rest)
        yield out.take()
    return run


def _bucketed(prints: DataFrame, masks: list[int], *more: str) -> DataFrame:
    """Every fingerprint under every mask: mask, bucket (the masked bits) and the fingerprint."""
    table = F.explode(F.array(*(F.struct(F.lit(k).cast("long").alias("mask"), F.lit(_signed(m)).alias("bits"))
                                for k, m in enumerate(masks)))).alias("m")
    return prints.select("print", *more, table).select(
        *more, F.col("m.mask").alias("mask"), F.col("print").bitwiseAND(F.col("m.bits")).alias("bucket"), "print")


def near_links(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    A bucket with many fingerprints is dealt out again under a second family of masks, which
    fixes more bits and again misses no pair, so no task compares a large bucket with itself.
    """
    first = _bucketed(prints, covering_masks(radius))
    large = write_table(spark, first.groupBy("mask", "bucket").count().where(F.col("count") > LARGE_BUCKET)
                        .select("mask", "bucket"), "large-buckets")
    if large.isEmpty():
        dealt = first
    else:
        again = covering_masks(radius, seed=2)
        split = first.join(large, ["mask", "bucket"], "left_semi").withColumnsRenamed({"mask": "over", "bucket": "outer"})
        split = _bucketed(split, again, "over", "outer").select(
            ((F.col("over") + 1) * (len(again) + 1) + F.col("mask")).alias("mask"),
            F.xxhash64("outer", "bucket").alias("bucket"), "print")
        dealt = first.join(large, ["mask", "bucket"], "left_anti").unionByName(split)
    return dealt.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket") \
        .mapInArrow(_link_buckets(radius), "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per document: row_key, doc_id, fingerprint (16 hex digits), component_id
    (the smallest id in the group), kept (one row of each group: the one with that id). A
    text without words, or a null one, has fingerprint 0 and is linked like any other. Null
    ids count only where a group has no other; repeated rows share a group; other columns
    are ignored; an empty table gives no rows.
    """
    ship_package(spark)
    docs = stored(spark, docs)

    def prints(batches):
        for batch in batches:
            column = batch.column(1)
            values = [_signed(fingerprint(column[k].as_py() or "", words)) for k in range(len(column))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values, pa.int64())],
                                             names=["doc_id", "row_key", "print"])

    key_type = "struct<file:bigint,row:bigint>"
    found = write_table(spark, docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col),
                                           row_key(docs).alias("row_key"))
                        .mapInArrow(prints, f"doc_id long, row_key {key_type}, print long"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    classes = write_table(spark, found.groupBy("print").agg(first), "classes")
    roots = connected_components(spark, near_links(spark, classes.select("print"), radius))
    placed = classes.join(roots.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first").alias("best"))
    of_print = placed.join(groups, "root").select("print", "best")
    return found.join(of_print, "print").select(
        "row_key", "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"), (F.col("row_key") == F.col("best.row_key")).alias("kept"))
