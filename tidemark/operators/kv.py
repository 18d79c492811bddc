"""Key-value store state derived from its write log.

The write log has ``seq`` (write order), ``db``, ``key``, ``field`` (NULL
outside hashes), ``value``, ``op`` (``set`` or ``del``), ``ttl_seconds`` and
``written_at``. Every state here is a pre-aggregation per entry, so a key
rewritten millions of times is folded inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ("db", "key", "field")


def last_write_per_entry(writes: DataFrame, entry=ENTRY) -> DataFrame:
    """The write with the greatest ``seq`` per entry (a ``del`` included)."""
    other = [c for c in writes.columns if c not in entry]
    return (writes.groupBy(*entry)
            .agg(F.max_by(F.struct(*other), F.col("seq")).alias("_w"))
            .select(*entry, "_w.*"))


def final_entries(writes: DataFrame, entry=ENTRY) -> DataFrame:
    """Entries whose last write is a ``set``; the store as a lookup sees it, TTL not applied."""
    return last_write_per_entry(writes, entry).where(F.col("op") == "set")


def current_store(writes: DataFrame) -> DataFrame:
    """Store contents after applying the whole log in ``seq`` order.

    ``set`` stores a value; ``del`` with a field removes that field; ``del``
    without a field removes every entry of that db and key. The whole-key delete
    is found by a window over the already aggregated entries of a key, which
    holds one row per field, never the key's history.
    """
    per_entry = writes.groupBy(*ENTRY).agg(
        F.max_by(F.struct("value", "seq", "written_at", "ttl_seconds"),
                 F.when(F.col("op") == "set", F.col("seq"))).alias("last_set"),
        F.max(F.when(F.col("op") == "del", F.col("seq"))).alias("last_del"))
    key_del = F.max(F.when(F.col("field").isNull(), F.col("last_del"))).over(Window.partitionBy("db", "key"))
    alive = (F.col("last_set").isNotNull()
             & (F.col("last_set.seq") > F.coalesce(F.col("last_del"), F.lit(-1)))
             & (F.col("last_set.seq") > F.coalesce(key_del, F.lit(-1))))
    return (per_entry.withColumn("_alive", alive).where("_alive")
            .select(*ENTRY, "last_set.value", "last_set.seq", "last_set.written_at", "last_set.ttl_seconds"))


def alive_at(writes: DataFrame, now: Column) -> DataFrame:
    """Entries alive at instant ``now``: the store from writes up to ``now``, without
    entries whose setting write had ``ttl_seconds > 0`` and has expired. Adds
    ``expires_at`` (NULL when the entry never expires)."""
    store = current_store(writes.where(F.col("written_at") <= now))
    expires = F.when(F.col("ttl_seconds") > 0,
                     F.timestamp_micros(F.unix_micros("written_at") + F.col("ttl_seconds") * 1_000_000))
    return (store.withColumn("expires_at", expires)
            .where(F.col("expires_at").isNull() | (F.col("expires_at") > now)))


def compact(writes: DataFrame, now: Column) -> DataFrame:
    """A new base for the store: its contents at ``now`` with expired entries dropped,
    one row per live entry carrying the write that set it. Writes after ``now``
    applied to this base give the same store as the whole log."""
    return alive_at(writes, now).select(
        *ENTRY, "value", "seq", "written_at", "ttl_seconds", F.lit("set").alias("op"))


def apply_sets(rows: DataFrame, key: str, value: str, order: list[str], kind: str | None = None) -> DataFrame:
    """Final store after writing rows in ``order``: each row SETs ``value`` under ``key``
    (as strings; a NULL value is stored as ''), except rows whose ``kind`` is ``-D``,
    which DEL the key. A NULL key is rejected and writes nothing."""
    is_del = F.col(kind).isin("-D") if kind else F.lit(False)
    w = rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("key"),
        F.struct(is_del.alias("deleted"), F.coalesce(F.col(value).cast("string"), F.lit("")).alias("value"))
        .alias("w"),
        F.struct(*order).alias("_order"))
    last = w.groupBy("key").agg(F.max_by("w", "_order").alias("w"))
    return last.where(~F.col("w.deleted")).select("key", "w.value")
