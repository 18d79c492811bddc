"""Gapless row numbers in a global order, without a single-partition step."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import written

PARTITION_BITS = 33  # where monotonically_increasing_id keeps the partition


def numbered(spark: SparkSession, rows: DataFrame, order: Sequence[Column | str], column: str = "row_number",
             write: Callable[[SparkSession, DataFrame, str], DataFrame] = written) -> DataFrame:
    """``rows`` with numbers from 0 in the given order; rows that are equal in it are numbered in any order.

    Every range partition is sorted and written with its rows' places in it; the partitions' row
    counts, summed up from the first on, are what lies before each. Rows with equal ``order`` values
    share a partition, so add a column that tells them apart where they can be very many.
    """
    places = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(column, F.monotonically_increasing_id()))
    placed = write(spark, places, "numbered")
    counts = dict(placed.groupBy(F.shiftright(column, PARTITION_BITS)).count().collect())  # a row per partition
    before = zip(sorted(counts), accumulate((counts[p] for p in sorted(counts)), initial=0))
    bases = spark.createDataFrame(list(before), "_partition long, _base long")
    place = F.col(column).bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    return (placed.join(F.broadcast(bases), F.shiftright(column, PARTITION_BITS) == F.col("_partition"))
            .withColumn(column, F.col("_base") + place).select(*placed.columns))
