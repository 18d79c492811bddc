"""User-code entry points: SQL and vectorized functions, table functions, row
mapping, computed columns, named views and positional or named inserts."""

import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_millis_text, processing_time, text_to_int, to_millis, wall_time


def test_column_helpers(spark):
    df = spark.createDataFrame([(" 7", 1772323200999)], "s string, ms long").withColumn(
        "t", F.lit("2026-03-01 00:00:00.123456").cast("timestamp"))
    r = df.select(text_to_int("s").alias("i"), text_to_int(F.lit("１２")).alias("fw"),
                  epoch_millis_text("ms").alias("txt"), to_millis("t").alias("m"),
                  wall_time("t", "Asia/Shanghai").alias("w"), processing_time("t").alias("p")).first()
    assert r.i == 7 and r.fw is None and r.txt == "2026-03-01 00:00:00"
    assert r.m.microsecond == 123000 and r.w.hour == 8 and r.p == r.m
