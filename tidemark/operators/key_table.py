"""A key-value store as a table that is read by key.

The table is bucketed and sorted by key, and partitioned by database. A lookup shuffles the keys it
wants to the buckets; the store itself stays where it is. The store's name is a view over its newest
base, so readers move to a new base at once, and only when it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import kv
from tidemark.operators.lookup import lookup
from tidemark.session import new_work_dir


def new_store(label: str) -> str:
    """A table name that no other store has."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def replace_base(spark: SparkSession, entries: DataFrame, store: str, buckets: int | None = None) -> None:
    """Write ``entries`` (db, key, field, value, seq, written_at, ...) to a new place, and then let ``store``
    name them. ``buckets`` is the number of shuffle partitions by default; a bucket should fit a task."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = f"{store}_{uuid.uuid4().hex[:12]}"
    (entries.repartition(buckets, "key").write.partitionBy("db").bucketBy(buckets, "key").sortBy("key")
     .option("path", new_work_dir(spark, base)).saveAsTable(base))
    spark.sql(f"CREATE OR REPLACE VIEW {store} AS SELECT * FROM {base}")


def load(spark: SparkSession, writes: DataFrame, store: str, buckets: int | None = None) -> str:
    """Make a store from its write log; lifetimes aren't applied. Returns its name."""
    replace_base(spark, kv.current_store(writes), store, buckets)
    return store


def apply_writes(spark: SparkSession, writes: DataFrame, store: str, buckets: int | None = None) -> None:
    """Apply later writes (db, key, field, value, op, ttl_seconds) to the store, as one step after all it has seen."""
    held = spark.table(store)
    last = held.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last"))
    new = writes.withColumn("written_at", F.current_timestamp()).join(F.broadcast(last)).withColumn("seq", F.col("last") + 1)
    columns = ["db", "key", "field", "value", "op", "ttl_seconds", "seq", "written_at"]
    log = held.withColumn("op", F.lit("set")).select(columns).unionByName(new.select(columns))
    replace_base(spark, kv.current_store(log), store, buckets)


def get(spark: SparkSession, store: str, db: int, keys: Sequence[str]) -> DataFrame:
    """The entries of a few given keys; only their buckets are read."""
    return spark.table(store).where((F.col("db") == db) & F.col("key").isin(*keys))


def get_all(spark: SparkSession, store: str, db: int, keys: DataFrame) -> DataFrame:
    """The entries of many keys, the only column of ``keys``. Each is asked for once, however often it
    occurs, and NULL is no key."""
    wanted = keys.toDF("_wanted").where(F.col("_wanted").isNotNull()).distinct()
    held = spark.table(store).where(F.col("db") == db)
    return wanted.join(held.hint("merge"), F.col("_wanted") == F.col("key")).drop("_wanted")


def enrich(spark: SparkSession, facts: DataFrame, fact_key: Column, store: str, db: int, value: Column) -> DataFrame:
    """Each fact with ``found``, the ``value`` computed from its key's entry in the store (NULL if it has none)."""
    found = get_all(spark, store, db, facts.select(fact_key)).select("key", value.alias("found"))
    return lookup(facts, found, fact_key, "key")
