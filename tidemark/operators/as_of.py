"""The last event of a key before an instant, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def last_event(asked: DataFrame, events: DataFrame, keys: Sequence[str], at: str, period: int = HOUR) -> DataFrame:
    """``asked`` with ``found``: the greatest ``event`` of the row's key among those not after the row.

    Both tables have the key columns and the instant ``at`` in microseconds; ``event`` is a struct that
    starts with its instant, so the latest one is the greatest. Rows are compared within one period of
    time, and earlier periods count by their last event only, so a key that holds a large share of
    all rows is spread over many tasks. NULL keys match nothing; rows with a NULL instant find nothing.
    """
    rows = asked.select(*keys, at, F.struct(*asked.columns).alias("_asked")).unionByName(
        events.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).select(*keys, at, "event"), allowMissingColumns=True)
    rows = rows.withColumn("_period", F.floor(F.col(at) / period))
    place = [*keys, "_period"]
    periods = rows.groupBy(*place).agg(F.max("event").alias("_last"))
    earlier = periods.select(*(F.col(c).alias(f"_{c}_") for c in place), F.max("_last").over(
        Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    near = F.max("event").over(Window.partitionBy(*place).orderBy(at))  # takes in events of the same instant
    return rows.withColumn("_near", near).where(F.col("_asked").isNotNull()).join(
        earlier, [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in place]).select("_asked.*", F.greatest("_near", "_earlier").alias("found"))
