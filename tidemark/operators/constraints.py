"""Checks of declared but unenforced constraints before a keyed write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(rows: DataFrame, row_id: str, key: Sequence[str], not_null: Sequence[str]) -> DataFrame:
    """One row per violation: ``(row_id, 'duplicate_key', key columns)`` for rows whose
    key value occurs more than once, ``(row_id, 'null', column)`` per NULL in a
    declared not-null column. Key counts are aggregated first, then joined back,
    so a frequent key is counted with a map-side partial aggregate."""
    key = list(key)
    dup_keys = rows.groupBy(*key).count().where(F.col("count") > 1).drop("count")
    dups = rows.join(dup_keys, key, "left_semi").select(
        F.col(row_id), F.lit("duplicate_key").alias("violation"), F.lit(",".join(key)).alias("column_name"))
    nulls = rows.select(F.col(row_id), F.explode(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in not_null])).alias("column_name")) \
        .where(F.col("column_name").isNotNull()) \
        .select(row_id, F.lit("null").alias("violation"), "column_name")
    return dups.unionByName(nulls)
