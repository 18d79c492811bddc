"""Statistical and structural laws of the generated-table jobs, at their own sizes."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import gen_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _names(spark, d, col, table, distinct=True):
    v = spark.read.parquet(f"{d}/{table}.parquet").select(col)
    return [r[0] for r in (v.distinct() if distinct else v).collect()]


def test_characters_scan_laws(spark, small):
    df = gen_jobs.generated_characters_scan(spark, small)
    n = 1_000_000
    names, powers = set(_names(spark, small, "n_name", "nation")), set(_names(spark, small, "r_name", "region"))
    agg = df.agg(F.count("*"), F.count("power"), F.min("age"), F.max("age"), F.count("name"), F.count("age")).first()
    assert agg[0] == n and agg[4] == n and agg[5] == n and 0 <= agg[2] and agg[3] <= 1000
    nulls = n - agg[1]
    assert abs(nulls - 0.05 * n) <= 5 * math.sqrt(n * 0.05 * 0.95)
    counts = {r[0]: r[1] for r in df.groupBy("name").count().collect()}
    assert set(counts) == names
    e = n / len(names)
    assert all(abs(c - e) <= 5 * math.sqrt(e) for c in counts.values())
    assert {r[0] for r in df.select("power").distinct().collect()} - {None} <= powers


def test_same_rows_whatever_the_partitioning(spark, small):
    base = gen_jobs.gen_table(spark, small, n=20_000)
    again = base.repartition(17)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
    other = gen_jobs.gen_table(spark, small, n=20_000, seed=4)
    assert other.exceptAll(base).count() > 0


def test_gen_table_domains(spark, small):
    df = gen_jobs.gen_table(spark, small)
    a = df.agg(F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id"), F.min("qty"), F.max("qty"),
               F.min("price"), F.max("price"), F.count("code")).first()
    n = 10_000_000
    assert tuple(a) [:4] == (n, n, 0, n - 1) and 1 <= a[4] and a[5] <= 100 and 0 <= a[6] and a[7] < 500 and a[8] == n


def test_typed_columns(spark, small):
    df = gen_jobs.gen_typed(spark, small)
    a = df.agg(*[F.count(c) for c in df.columns], F.min("c_tiny"), F.max("c_tiny"), F.min("c_small"),
               F.max("c_small"), F.min("c_big"), F.max("c_big"), F.min("c_dec"), F.max("c_dec"),
               F.min("c_date"), F.max("c_date"), F.min("c_ts"), F.max("c_ts")).first()
    n = 100_000
    assert all(x == n for x in a[:len(df.columns)])
    r = a[len(df.columns):]
    assert -5 <= r[0] and r[1] <= 5 and -300 <= r[2] and r[3] <= 300 and -10 ** 12 <= r[4] and r[5] <= 10 ** 12
    assert 0 <= r[6] and float(r[7]) <= 99999.99
    assert str(r[8]) >= "2026-02-06" and str(r[9]) < "2026-03-08"
    assert dict(df.dtypes)["c_dec"] == "decimal(8,2)" and dict(df.dtypes)["c_tiny"] == "tinyint"


def test_range_and_fixed_strings(spark, small):
    df = gen_jobs.gen_range(spark, small)
    n = 1_000_000
    keys = _names(spark, small, "n_nationkey", "nation")
    k = max(keys) - min(keys) + 1
    counts = {r[0]: r[1] for r in df.groupBy("num").count().collect()}
    assert set(counts) == set(range(min(keys), max(keys) + 1))
    assert all(abs(c - n / k) <= 5 * math.sqrt(n / k) for c in counts.values())
    letters = df.select(F.explode(F.split("tag", "")).alias("c")).groupBy("c").count().collect()
    total = sum(r[1] for r in letters)
    assert total == 6 * n and len(letters) == 26 and all(abs(r[1] / total - 1 / 26) <= 0.002 for r in letters)


def test_choice_weights_repeated_entries(spark, small):
    df = gen_jobs.gen_choice(spark, small)
    n = 1_000_000
    vocab = _names(spark, small, "n_name", "nation", distinct=False)
    counts = {r[0]: r[1] for r in df.groupBy("pick").count().collect()}
    for v in set(vocab):
        e = n * vocab.count(v) / len(vocab)
        assert abs(counts[v] - e) <= 5 * math.sqrt(e)


def test_null_rates(spark, small):
    a = gen_jobs.gen_null_rate(spark, small).agg(F.count("*"), F.count("v0"), F.count("v05"), F.count("v1")).first()
    n = 1_000_000
    assert a[0] == n and a[1] == n and a[3] == 0
    assert abs((n - a[2]) - 0.05 * n) <= 5 * math.sqrt(n * 0.05 * 0.95)


def test_collections(spark, small):
    regions = set(_names(spark, small, "r_name", "region"))
    arr = gen_jobs.gen_array(spark, small).agg(F.min(F.size("tags")), F.max(F.size("tags")),
                                               F.min(F.size("scores")), F.max(F.size("scores"))).first()
    assert tuple(arr) == (4, 4, 1, 1)
    m = gen_jobs.gen_map(spark, small).select(F.map_keys("attrs").alias("k"), F.map_values("attrs").alias("v"))
    a = m.agg(F.min(F.size("k")), F.max(F.size("k")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    assert 1 <= a[0] and a[1] <= 5 and 0 <= a[2] and a[3] <= 99
    assert {r[0] for r in m.select(F.explode("k")).distinct().collect()} <= regions
    bags = gen_jobs.gen_multiset(spark, small).select(
        F.aggregate(F.map_values("bag"), F.lit(0), lambda acc, x: acc + x).alias("total"),
        F.array_min(F.map_values("bag")).alias("least"))
    b = bags.agg(F.min("total"), F.max("total"), F.min("least")).first()
    assert tuple(b) == (6, 6, 1)
    s = gen_jobs.gen_struct(spark, small)
    assert s.schema.simpleString() == "struct<owner:struct<name:string,level:int,home:struct<city:string,zip:string>>>"
    z = s.agg(F.count("owner.home.zip"), F.min(F.length("owner.home.zip")), F.max(F.length("owner.home.zip")),
              F.min("owner.level"), F.max("owner.level")).first()
    assert tuple(z) == (200_000, 5, 5, 1, 3)


def test_lookup_join_echoes_keys(spark, small):
    df = gen_jobs.generated_lookup_join(spark, small)
    a = df.agg(F.count("*"), F.min("character_id"), F.max("character_id")).first()
    assert tuple(a) == (500_000, 0, 100)
    assert df.groupBy("character_id").agg(F.countDistinct("name").alias("k")).where("k > 1").count() == 0
