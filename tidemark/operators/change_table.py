"""Merge-on-read tables: change rows appended version by version, folded into a base when due.

``changes/version=<n>`` holds the change rows of one commit or micro-batch, ``bases/version=<n>``
the last row per key up to that version, delete markers included. A version counts once its file
``commits/<n>`` is there, a base once its write is complete. So nobody reads half a write, and a
new base takes over at one instant. Versions ascend, and a table has one writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import DELETE, UPDATE_BEFORE, latest_by_key
from tidemark.operators.lake import by_partition, file_system, path_exists

ORDER = ("src_file", "src_pos", "kind_rank")


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The version numbers that a folder's entries are named for, ascending."""
    fs, path = file_system(spark, folder)
    names = [s.getPath().getName().removeprefix("version=") for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit())


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions, ascending."""
    return _numbers(spark, f"{path}/commits")


def _commit(spark: SparkSession, path: str, version: int) -> None:
    """Name a version as committed, by a rename, so that the file never shows without its content."""
    fs, pending = file_system(spark, f"{path}/commits/_{version}")
    out = fs.create(pending, True)
    out.writeBytes(f"{version}\n")
    out.close()
    fs.rename(pending, file_system(spark, f"{path}/commits/{version}")[1])


def append(spark: SparkSession, changes: DataFrame, path: str, version: int) -> bool:
    """Add the change rows of one version. A committed version is not written again; False then."""
    if path_exists(spark, f"{path}/commits/{version}"):
        return False
    changes.write.mode("overwrite").parquet(f"{path}/changes/version={version}")
    _commit(spark, path, version)
    return True


def append_versions(spark: SparkSession, changes: DataFrame, path: str) -> None:
    """Add several versions in one job, told apart by the column ``version`` (0 or more)."""
    # A file without rows keeps the schema readable when there is no change at all.
    if not path_exists(spark, f"{path}/changes/version=-1/_SUCCESS"):
        changes.drop("version").limit(0).write.mode("overwrite").parquet(f"{path}/changes/version=-1")
    (by_partition(changes, ["version"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(f"{path}/changes"))
    known = set(versions(spark, path))
    for version in _numbers(spark, f"{path}/changes"):
        if version not in known:
            _commit(spark, path, version)


def changes_of(spark: SparkSession, path: str) -> DataFrame:
    """All change rows of the table with their ``version``."""
    return spark.read.parquet(f"{path}/changes").withColumn("version", F.col("version").cast("long"))


def base(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The base that a compaction of ``version`` wrote, delete markers included."""
    return spark.read.parquet(f"{path}/bases/version={version}")


def latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ORDER,
           upto: int | None = None) -> DataFrame:
    """The last change row per key, delete markers included, after version ``upto`` (or the newest):
    the newest base up to it, merged with the changes committed since."""
    if upto is None:
        upto = max(versions(spark, path), default=-1)
    base = max((v for v in _numbers(spark, f"{path}/bases")
                if v <= upto and path_exists(spark, f"{path}/bases/version={v}/_SUCCESS")), default=None)
    rows = changes_of(spark, path).where(F.col("version") <= upto)
    if base is None:
        return latest_by_key(rows.drop("version"), keys, order)
    rows = rows.where(F.col("version") > base).drop("version")
    return latest_by_key(spark.read.parquet(f"{path}/bases/version={base}").unionByName(rows), keys, order)


def current(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """The table's present rows: the last change per key, without deleted keys."""
    return latest(spark, path, keys, order).where(~F.col("kind").isin(DELETE, UPDATE_BEFORE))


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ORDER,
            upto: int | None = None, keep: Column | None = None) -> None:
    """Fold the last base and the changes since into a new base. ``keep`` says which of its rows
    stay, for example to purge old delete markers. Readers go on with the old base until the
    write is complete."""
    if upto is None:
        upto = max(versions(spark, path), default=-1)
    target = f"{path}/bases/version={upto}"
    if upto >= 0 and not path_exists(spark, f"{target}/_SUCCESS"):
        rows = latest(spark, path, keys, order, upto)
        (rows if keep is None else rows.where(keep)).write.mode("overwrite").parquet(target)


def compact_when_due(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ORDER,
                     every: int = 20) -> None:
    """Compact once ``every`` versions have been committed since the last base."""
    newest = max(_numbers(spark, f"{path}/bases"), default=-1)
    if sum(v > newest for v in versions(spark, path)) >= every:
        compact(spark, path, keys, order)
