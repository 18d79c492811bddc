"""Generated-table jobs. Vocabularies and bounds are read from the dimension
tables ``nation`` and ``region``; row counts and seeds are job parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import processing_time
from tidemark.operators import generate as g
from tidemark.operators.generate import Field
from tidemark.operators.kv import final_entries
from tidemark.operators.lookup import json_profile, lookup
from tidemark.streaming.jobs import generated_stream
from tidemark.tables import read_table


def _names(spark: SparkSession, data_dir: str) -> list:
    return g.vocabulary(read_table(spark, data_dir, "nation"), "n_name")


def _regions(spark: SparkSession, data_dir: str) -> list:
    return g.vocabulary(read_table(spark, data_dir, "region"), "r_name")


def generated_characters_scan(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Characters with nation-name names, region-name powers (5% NULL) and ages 0 to 1000."""
    fields = [Field("name", "string", g.choice(_names(spark, data_dir))),
              Field("power", "string", g.choice(_regions(spark, data_dir)), null_rate=0.05),
              Field("age", "int", g.int_range(0, 1000, "int"))]
    return g.generate(spark, fields, n, seed)


def generated_lookup_join(spark: SparkSession, data_dir: str, n: int = 500_000, seed: int = 11) -> DataFrame:
    """Generated probes joined to a generated lookup table that echoes the key.

    The lookup side's name is a function of seed and key alone, so the join is a
    column expression over the probe rows: no shuffle and never a miss.
    """
    probe = g.generate(spark, [Field("character_id", "int", g.int_range(0, 100, "int")),
                               Field("location", "string", g.choice(_regions(spark, data_dir)))], n, seed)
    name = g.choice(_names(spark, data_dir))(g.Ctx(seed, F.col("character_id").cast("bigint"), "lookup.name"))
    return probe.select("character_id", "location", name.alias("name"))


GEN_TABLE_SEED = 3


def gen_table_fields(spark: SparkSession, data_dir: str) -> list[Field]:
    return [Field("code", "string", g.choice(_names(spark, data_dir))),
            Field("qty", "int", g.int_range(1, 100, "int")),
            Field("price", "double", g.uniform_double(0.0, 500.0))]


def gen_table(spark: SparkSession, data_dir: str, n: int = 10_000_000, seed: int = GEN_TABLE_SEED) -> DataFrame:
    """Exactly n rows with row_id 0..n-1 of (code, qty, price), the same under any partitioning."""
    return g.generate(spark, gen_table_fields(spark, data_dir), n, seed, with_row_id=True)


def gen_typed(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 9) -> DataFrame:
    """One column per scalar type, each within its declared range."""
    start_ms = 1772928000000 - 30 * 86_400_000  # 30 days before 2026-03-08 00:00 UTC
    fields = [Field("c_bool", "boolean", g.boolean()),
              Field("c_tiny", "tinyint", g.int_range(-5, 5, "tinyint")),
              Field("c_small", "smallint", g.int_range(-300, 300, "smallint")),
              Field("c_int", "int", g.int_range(0, 10 ** 6, "int")),
              Field("c_big", "bigint", g.int_range(-10 ** 12, 10 ** 12)),
              Field("c_float", "float", g.uniform_double(0.0, 1.0, "float")),
              Field("c_double", "double", g.uniform_double(0.0, 1.0)),
              Field("c_dec", "decimal(8,2)", g.decimal_range("0", "99999.99", 8, 2)),
              Field("c_text", "string", g.choice(_regions(spark, data_dir))),
              Field("c_date", "date", g.date_range("2026-02-06", 30)),
              Field("c_ts", "timestamp", g.timestamp_range(start_ms, 30 * 86_400_000))]
    return g.generate(spark, fields, n, seed)


def gen_range(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 4) -> DataFrame:
    """Integers between the least and greatest nation key, and 6-letter strings."""
    b = read_table(spark, data_dir, "nation").agg(F.min("n_nationkey"), F.max("n_nationkey")).first()
    fields = [Field("num", "int", g.int_range(int(b[0]), int(b[1]), "int")),
              Field("tag", "string", g.fixed_string(6, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))]
    return g.generate(spark, fields, n, seed)


def gen_choice(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 6) -> DataFrame:
    """Uniform picks from every nation row's name; a name listed twice is twice as likely."""
    return g.picks(read_table(spark, data_dir, "nation"), "n_name", n, seed)


def gen_null_rate(spark: SparkSession, data_dir: str, n: int = 1_000_000, seed: int = 8) -> DataFrame:
    """Nation keys with NULL rates 0, 0.05 and 1."""
    keys = g.choice(g.vocabulary(read_table(spark, data_dir, "nation"), "n_nationkey", distinct=False))
    fields = [Field("v0", "int", keys, null_rate=0.0), Field("v05", "int", keys, null_rate=0.05),
              Field("v1", "int", keys, null_rate=1.0)]
    return g.generate(spark, fields, n, seed).select(*[F.col(c).cast("int") for c in ("v0", "v05", "v1")])


def gen_array(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = 2) -> DataFrame:
    """Arrays of 4 region names and of 1 digit."""
    fields = [Field("tags", "array", g.choice(_regions(spark, data_dir)), length=4),
              Field("scores", "array", g.int_range(0, 9, "int"), length=1)]
    return g.generate(spark, fields, n, seed)


def gen_map(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = 12) -> DataFrame:
    """Maps from 5 drawn region-name keys to integers 0 to 99; a redrawn key keeps its last value."""
    fields = [Field("attrs", "map", g.int_range(0, 99, "int"), length=5, key=g.choice(_regions(spark, data_dir)))]
    return g.generate(spark, fields, n, seed)


def gen_multiset(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = 13) -> DataFrame:
    """Multisets of 6 region names as element-to-count maps."""
    return g.generate(spark, [Field("bag", "multiset", g.choice(_regions(spark, data_dir)), length=6)], n, seed)


def gen_struct(spark: SparkSession, data_dir: str, n: int = 200_000, seed: int = 14) -> DataFrame:
    """Nested owner structs: name, level and a home struct of city and zip."""
    home = Field("home", "struct", members=[Field("city", "string", g.choice(_regions(spark, data_dir))),
                                            Field("zip", "string", g.fixed_string(5, "0123456789"))])
    owner = Field("owner", "struct", members=[Field("name", "string", g.choice(_names(spark, data_dir))),
                                              Field("level", "int", g.int_range(1, 3, "int")), home])
    return g.generate(spark, [owner], n, seed)


def gen_spec_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of six generator specifications are rejected, and why."""
    b = read_table(spark, data_dir, "region").agg(F.min("r_regionkey"), F.max("r_regionkey")).first()
    rng = g.int_range(int(b[0]), int(b[1]), "int")
    specs = {
        "s_ok": [Field("r_regionkey", "int", rng)],
        "s_missing": [Field("r_name", "string", None)],
        "s_rate": [Field("r_regionkey", "int", rng, null_rate=1.5)],
        "s_len0": [Field("r_tags", "array", rng, length=0)],
        "s_len_scalar": [Field("r_regionkey", "int", rng, length=3)],
        "s_type": [Field("r_span", "interval", rng)],
    }
    rows = [(name, g.check(fields) is None, g.check(fields)) for name, fields in specs.items()]
    return spark.createDataFrame(rows, "spec string, accepted boolean, reason string")


PROBE_SEED = 5


def probe_fields() -> list[Field]:
    return [Field("log_id", "bigint", g.int_range(1, 10)), Field("user_no", "int", g.int_range(1000, 1099, "int"))]


def profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final JSON profiles of the key-value store (db 0): age and sex per user code."""
    writes = read_table(spark, data_dir, "kv_writes").where(F.col("db") == 0)
    return final_entries(writes.select("key", "field", "value", "op", "seq"), ("key",)) \
        .select("key", json_profile("value", [("age", "string"), ("sex", "string")]).alias("p"))


def generated_probe_stream(spark: SparkSession, data_dir: str, n: int | None = None,
                           rows_per_second: int = 10) -> DataFrame:
    """The probe rows as a live stream of at most ``rows_per_second`` rows per second,
    ``event_time`` being the processing instant of each micro-batch, enriched by a
    stream-static left join with the profile store."""
    rows = generated_stream(spark, probe_fields(), PROBE_SEED, rows_per_second, n, num_partitions=1)
    probes = rows.select("row_id", "log_id", F.concat(F.lit("u"), F.col("user_no").cast("string")).alias("user_id"),
                         processing_time().alias("event_time"))
    out = lookup(probes, profile_store(spark, data_dir), F.col("user_id"), "key")
    return out.select("row_id", "log_id", "user_id", "event_time", F.col("p.age").alias("age"),
                      F.col("p.sex").alias("sex"))


def generated_probe_kv_lookup(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = PROBE_SEED,
                              rows_per_second: int = 10) -> DataFrame:
    """Generated probes enriched from the JSON profile store (db 0, final state).

    In batch form ``event_time`` is each row's scheduled emission instant under
    the rate limit: the job start plus ``row_id / rows_per_second`` seconds.
    The streaming form is ``generated_probe_stream``.
    """
    rows = g.generate(spark, probe_fields(), n, seed, with_row_id=True)
    start = F.date_trunc("millisecond", F.current_timestamp())
    probes = rows.select("log_id", F.concat(F.lit("u"), F.col("user_no").cast("string")).alias("user_id"),
                         F.timestamp_micros(F.unix_micros(start)
                                            + (F.col("row_id") * 1_000_000 / rows_per_second).cast("bigint"))
                         .alias("event_time"))
    out = lookup(probes, profile_store(spark, data_dir), F.col("user_id"), "key")
    return out.select("log_id", "user_id", "event_time", F.col("p.age").alias("age"), F.col("p.sex").alias("sex"))
