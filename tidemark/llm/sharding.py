"""Shards of near equal size: minimax partition of an ordered list of groups.

Documents with equal texts share a hash and so always a group. Groups are ranges of that
hash, a fixed number whatever the corpus, so their sizes fit the driver. A group larger than
an even share gets a shard of its own. For the others, a binary search finds the smallest
capacity at which a greedy pass fills no more than the shards that remain; within that
capacity they are cut as evenly as the groups allow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import write_table

RANGE_BITS = 16


def cut_points(sizes: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """The first group of every shard when each takes groups up to ``capacity``; None if they don't suffice."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    starts, at = [], 0
    while at < len(sizes):
        if len(starts) == shards:
            return None
        starts.append(at)
        at = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
    return starts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts of the ordered groups into at most ``shards`` runs whose largest sum is smallest."""
    if not len(sizes):
        return []
    low, high = int(max(sizes.max(), -(-sizes.sum() // shards))), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if cut_points(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return cut_points(sizes, low, shards)


def even_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts whose largest sum is as small as with ``minimax_cuts``, and that leave no shard empty
    while there are groups: each shard ends where it comes closest to an even share of the rest."""
    n, shards = len(sizes), min(shards, len(sizes))
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(sizes)])
    capacity = int(np.diff(before[[*minimax_cuts(sizes, shards), n]]).max())
    # earliest[k]: where the last k shards can begin at the earliest
    earliest = [n - at for at in cut_points(sizes[::-1], capacity, shards)]
    earliest += [0] * (shards - len(earliest))
    starts = [0]
    for left in range(shards - 1, 0, -1):
        at = starts[-1]
        share = before[at] + (before[-1] - before[at]) / (left + 1)
        end = int(np.searchsorted(before, share))
        end -= share - before[end - 1] < before[end] - share
        last = min(int(np.searchsorted(before, before[at] + capacity, side="right")) - 1, n - left)
        starts.append(min(max(end, earliest[left], at + 1), last))
    return starts


def deal_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group. One larger than an even share of what is left has a shard to itself."""
    alone = np.zeros(len(sizes), bool)
    while (large := ~alone & (sizes * (shards - alone.sum()) > sizes[~alone].sum())).any():
        alone |= large
    shard = np.zeros(len(sizes), np.int64)
    others = np.flatnonzero(~alone)
    starts = even_cuts(sizes[others], shards - int(alone.sum()))
    shard[others] = np.searchsorted(starts, np.arange(len(others)), side="right") - 1
    shard[alone] = len(starts) + np.arange(alone.sum())
    # Of few coarse groups, cuts through all of them in order can make a smaller largest shard.
    in_order = np.searchsorted(even_cuts(sizes, shards), np.arange(len(sizes)), side="right") - 1
    return min(shard, in_order, key=lambda s: np.bincount(s, sizes).max(initial=0))


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int, overhead: int = 16,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into shards 0 to ``shards`` - 1 of near equal size, equal texts together.

    A document's size is its text's UTF-8 bytes plus ``overhead``. Returns doc_id, size,
    text_crc32, shard, slot (a gapless number within the shard). A null text counts as
    empty; repeated rows and null ids get a slot each; other columns are ignored; an empty
    table gives no rows. A group of copies larger than an even share makes only its own shard
    that large; the others share the rest evenly.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = write_table(spark, docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int").alias("group"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "shard-rows")

    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()  # at most 2^RANGE_BITS
    homes = deal_groups(np.array([g["size"] for g in groups], np.int64), shards)
    table = spark.createDataFrame([(g["group"], s) for g, s in zip(groups, homes.tolist())], "group int, shard int")
    placed = rows.join(F.broadcast(table), "group")

    # Slots: count per shard and input partition, add the counts before, number within. No
    # step holds a whole shard, and none depends on how often a text or id repeats.
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "part").orderBy("place")
    return placed.join(bases, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.row_number().over(within) - 1).alias("slot"))
