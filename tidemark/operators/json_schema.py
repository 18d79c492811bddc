"""Columns and types of JSON objects whose schema nobody declared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def discover_fields(spark: SparkSession, objects: DataFrame, group: str, order: Sequence[str], column: str = "image") -> DataFrame:
    """One row per group and top-level property of the JSON texts in ``column``.

    ``column_type`` fits all values of the property, NULLs aside: boolean, bigint, double or string.
    ``required`` says whether every object of the group has it and never as NULL; ``first`` is the least
    ``order`` among objects that have it. Names keep their case. Texts that are no objects are ignored.
    """
    parsed = objects.select(group, F.struct(*order).alias("at"), F.try_parse_json(column).alias("_object")).where(
        F.schema_of_variant("_object").startswith("OBJECT"))
    found = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_object").outer())).select(
        group, "at", F.col("key").alias("field"), F.schema_of_variant("value").alias("kind"))
    kind = F.col("kind")
    counted = found.groupBy(group, "field").agg(
        F.count("*").alias("images"), F.count_if(kind == "VOID").alias("nulls"), F.count_if(kind == "BOOLEAN").alias("booleans"),
        F.count_if(kind == "BIGINT").alias("integers"), F.count_if(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")).alias("numbers"),
        F.min("at").alias("first"))
    values = F.col("images") - F.col("nulls")
    column_type = (F.when(values == 0, "string").when(F.col("booleans") == values, "boolean")
                   .when(F.col("integers") == values, "bigint").when(F.col("numbers") == values, "double").otherwise("string"))
    totals = parsed.groupBy(group).agg(F.count("*").alias("total"))
    return counted.join(totals, group).select(
        group, "field", column_type.alias("column_type"),
        ((F.col("images") == F.col("total")) & (F.col("nulls") == 0)).alias("required"), "images", "nulls", "first")


def typed(objects: DataFrame, fields: Sequence[tuple[str, str]], column: str = "image") -> DataFrame:
    """The JSON texts in ``column`` as columns of the given (name, type). Of names that differ in case
    only, the later ones get a number, as a table's columns must differ in more."""
    names, taken = [], set()
    for name, _ in fields:
        unique, n = name, 2
        while unique.lower() in taken:
            unique, n = f"{name}_{n}", n + 1
        taken.add(unique.lower())
        names.append(unique)
    # A map takes any name, while a path can't hold one with both kinds of quotes.
    return objects.select(F.try_parse_json(column).cast("map<string,variant>").alias("_object")).select(*(
        F.try_variant_get(F.try_element_at("_object", F.lit(name)), "$", kind).alias(unique)
        for (name, kind), unique in zip(fields, names)))
