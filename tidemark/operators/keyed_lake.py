"""Upserts into a partitioned lake table whose rows are found by key, in whichever partition they lie.

An index beside the table, itself a merge-on-read table, holds the partition and the last change
of every key, deleted ones included. A batch looks up its own keys there, so only the partitions
that gain, change or lose a row are rewritten, and older changes that land late never win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import change_table, lake
from tidemark.operators.cdc import DELETE, UPDATE_BEFORE, latest_by_key
from tidemark.session import written


def upsert(spark: SparkSession, changes: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str],
           batch_id: int, order: Sequence[str] = change_table.ORDER) -> None:
    """Apply a batch of changelog rows to the table at ``path``, one row per key over all partitions.

    Batch ids ascend. A repeated batch changes nothing, whichever part of its work was done before.
    """
    own = latest_by_key(changes, keys, order)
    index = f"{path}/index"
    if any(v < batch_id for v in change_table.versions(spark, index)):
        wanted = own.select(*[F.col(k).alias(f"_{k}") for k in keys])
        known = change_table.latest(spark, index, keys, order, upto=batch_id - 1)
        known = known.join(wanted, [known[k].eqNullSafe(wanted[f"_{k}"]) for k in keys], "left_semi")
        known = known.select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*order).alias("_last"),
                             F.when(~F.col("kind").isin(DELETE, UPDATE_BEFORE), F.struct(*partition_by)).alias("_place"))
        own = own.join(known, [own[k].eqNullSafe(known[f"_{k}"]) for k in keys], "left").drop(*[f"_{k}" for k in keys])
        own = own.where(F.col("_last").isNull() | (F.struct(*order) > F.col("_last"))).drop("_last")
    else:
        own = own.withColumn("_place", F.lit(None).cast(changes.select(F.struct(*partition_by)).schema[0].dataType))
    own = written(spark, own, "indexed-changes")
    gone = F.col("kind").isin(DELETE, UPDATE_BEFORE)
    stays = own.where(~gone).drop("_place")
    leaves = own.where(F.col("_place").isNotNull() & (gone | ~F.struct(*partition_by).eqNullSafe(F.col("_place"))))
    leaves = leaves.withColumns({"kind": F.lit(DELETE)} | {p: F.col(f"_place.{p}") for p in partition_by}).drop("_place")
    lake.upsert(spark, stays.unionByName(leaves), path, keys, partition_by, order, batch_id)
    change_table.append(spark, own.select(*keys, "kind", *order, *partition_by), index, batch_id)
    change_table.compact_when_due(spark, index, keys, order)
