"""Keyed and partitioned lake tables on plain Parquet.

A keyed table is a Parquet dataset partitioned by its partition columns. It
holds one row per record key (partition columns plus key columns), with the
log-order columns of the change that set it and a ``_deleted`` flag: deletes
stay as markers, so a late, older change can never revive a key.

``upsert`` applies one batch of changes. It pre-aggregates the batch per key,
reads only the partitions the batch touches, merges by log order, writes the
merged partitions to a staging folder and swaps them in with a dynamic
partition overwrite, so the job never overwrites a path it is reading. Each
batch id leaves a commit marker; a replayed batch is skipped, and applying it
again would give the same table anyway, because the merge is idempotent.

One writer per table is assumed; concurrent writers need a table format with
transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import DELETE, UPDATE_BEFORE, latest_by_key
from tidemark.session import work_root

DELETED = "_deleted"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _mark_committed(spark: SparkSession, path: str, batch_id: int) -> None:
    fs, p = file_system(spark, f"{path}/_commits/{batch_id}")
    fs.create(p, True).close()


def is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{path}/_commits/{batch_id}")


def by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt out by their partition values before a partitioned write, so that a partition
    gets few files. Adaptive execution splits partitions too large for one task."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def upsert(spark: SparkSession, changes: DataFrame, path: str, keys: Sequence[str],
           partition_by: Sequence[str] = (), order: Sequence[str] = ("src_file", "src_pos", "kind_rank"),
           batch_id: int = 0) -> bool:
    """Apply a batch of changelog rows (``kind`` plus columns) to the table at ``path``.

    Rows of kind ``-D`` (or a lone ``-U``) become delete markers; every other row
    upserts. A batch without partition columns rewrites the whole table; streams keep such
    tables as ``change_table`` instead. Returns False when the batch id was already committed.
    """
    if is_committed(spark, path, batch_id):
        return False
    parts = list(partition_by)
    batch = changes.withColumn(DELETED, F.col("kind").isin(DELETE, UPDATE_BEFORE))
    record = parts + list(keys)
    batch = latest_by_key(batch, record, order)
    data = f"{path}/data"
    if path_exists(spark, data):
        staging = f"{path}/_staging/{batch_id}"
        # A complete staging copy is left by a run that ended while it was being swapped in:
        # the table may lack partitions then, and the copy has them.
        if not path_exists(spark, f"{staging}/_SUCCESS"):
            # The schema is given, as a first batch without rows leaves no file to infer it from.
            stored = spark.read.schema(batch.schema).parquet(data)
            touched = batch.select(*parts).distinct()
            same = [stored[p].eqNullSafe(touched[p]) for p in parts]
            existing = stored.join(touched, same, "left_semi") if parts else stored
            merged = latest_by_key(existing.unionByName(batch), record, order)
            # The merge reads the partitions it replaces: stage it first, then swap it in.
            merged.write.mode("overwrite").parquet(staging)
        merged = spark.read.schema(batch.schema).parquet(staging)
    else:
        merged = batch
    writer = by_partition(merged, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(data)
    _mark_committed(spark, path, batch_id)
    return True


def read_table(spark: SparkSession, path: str, with_deleted: bool = False) -> DataFrame:
    """The table's rows; delete markers and internal columns only when asked."""
    df = spark.read.parquet(f"{path}/data")
    return df if with_deleted else df.where(~F.col(DELETED)).drop(DELETED)


def append_distinct(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a partitioned table whose record key is the whole row: rows
    already stored, or repeated in the batch, add nothing (NULLs compare equal)."""
    new = rows.distinct()
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*rows.columns)
        cond = [new[c].eqNullSafe(stored[c]) for c in rows.columns]
        new = new.join(stored, cond, "left_anti")
    by_partition(new, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(batch: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions present in ``batch``; other partitions keep their rows."""
    (by_partition(batch, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def register(spark: SparkSession, path: str, database: str, table: str, schema_ddl: str,
             partition_by: Sequence[str]) -> str:
    """Create a table by name over existing files and discover its partitions. A new
    database is placed in the shared work folder, not the driver's working directory."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_root(spark)}/{database}.db'")
    name = f"{database}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return name
