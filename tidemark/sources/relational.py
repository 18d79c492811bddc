"""Relational tables read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """``num_partitions`` SQL predicates splitting ``[lower, upper]`` into ranges; the
    first and last are open-ended, so rows outside the bounds are not lost, and a
    NULL key goes with the first range."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    stride = (upper - lower) // num_partitions or 1
    cuts = [lower + stride * i for i in range(1, num_partitions)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read a table over JDBC as parallel key ranges between its minimum and maximum key."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, num_partitions),
                           properties=props)


def read_in_key_ranges(table: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """An exported copy of the table, read once and dealt into partitions by ranges of its key."""
    return table.repartitionByRange(num_partitions, column)
