"""Lookup, key-value store, relational and JSON jobs.

Inputs: ``impressions`` (probe stream), ``member_dim`` (relational member table),
``kv_writes`` (write log of a key-value store with databases 0 JSON profiles,
1 ``name=value`` pairs, 2 hashes, 3 composite keys), the change log for current
members, ``access_log``/``sites``, ``students``/``exam_scores`` and
``json_payloads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import epoch_millis_text, ntz_as_utc_micros, text_to_int, utc_instant
from tidemark.functions.json_ops import encode_without_empty, json_object_to_text_map, jsonp, parse_object
from tidemark.operators import cdc, key_table, kv
from tidemark.operators.constraints import key_violations
from tidemark.operators.lookup import json_profile, lookup, pairs_value
from tidemark.operators.udf import PAIR_ITEMS_TYPE, PairItems, as_view, register_sql_function, register_table_function
from tidemark.plans.cdc_jobs import current_members, current_purchases
from tidemark.session import new_work_dir, ship_package, written
from tidemark.sources.relational import read_in_key_ranges
from tidemark.tables import read_table

PROFILE_FIELDS = [("age", "string"), ("sex", "string")]


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def kv_final(spark: SparkSession, data_dir: str, db: int, by_field: bool = False) -> DataFrame:
    """Final state of one store database: last write per key (or key and field), sets only."""
    writes = read_table(spark, data_dir, "kv_writes").where(F.col("db") == db)
    entry = ("key", "field") if by_field else ("key",)
    return kv.final_entries(writes.select("key", "field", "value", "op", "seq"), entry)


def json_store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = kv_final(spark, data_dir, 0)
    return store.select("key", json_profile("value", PROFILE_FIELDS).alias("profile"))


def impressions_enrich_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left lookup of impressions on the relational member table by user code, written to a table."""
    return written(spark, _with_relational_profile(spark, data_dir), "enriched-jdbc")


def _with_relational_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "member_dim").select(
        "user_code", F.col("age_band").alias("age"), "sex")
    out = lookup(_impressions(spark, data_dir), members, F.col("user_id"), "user_code", "left")
    return out.select("log_id", "event_ts", "user_id", "age", "sex")


def lookup_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner lookup of impressions on the member table: impressions without a profile drop."""
    members = read_table(spark, data_dir, "member_dim").select("user_code", "age_band", "sex", "city")
    out = lookup(_impressions(spark, data_dir), members, F.col("user_id"), "user_code", "inner")
    return out.select("log_id", "user_id", "site_id", "age_band", "sex", "city")


def impressions_enrich_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with age and sex from the store's JSON profiles by user code, written to a table.

    The store is loaded from its write log once, as a table bucketed by key. The impressions then ask it
    for their keys, each once. A store that answers requests is read with
    ``tidemark.operators.lookup.batched_fetch`` instead."""
    store = key_table.load(spark, read_table(spark, data_dir, "kv_writes").where("db = 0"), key_table.new_store("profiles"))
    return written(spark, enriched_from_store(spark, _impressions(spark, data_dir), store), "enriched-kv")


def enriched_from_store(spark: SparkSession, impressions: DataFrame, store: str) -> DataFrame:
    """Impressions with the age and sex that the store's database 0 has for their user."""
    out = key_table.enrich(spark, impressions, F.col("user_id"), store, 0, json_profile("value", PROFILE_FIELDS))
    return out.select("log_id", "user_id", "event_ts", F.col("found.age").alias("age"), F.col("found.sex").alias("sex"))


def impressions_enrich_kv_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with age and sex from hash fields of the store."""
    fields = kv_final(spark, data_dir, 2, by_field=True).where(F.col("field").isin("age", "sex"))
    wide = fields.groupBy("key").agg(
        F.max(F.when(F.col("field") == "age", F.col("value"))).alias("age"),
        F.max(F.when(F.col("field") == "sex", F.col("value"))).alias("sex"))
    out = lookup(_impressions(spark, data_dir), wide, F.col("user_id"), "key")
    return out.select("log_id", "user_id", "age", "sex")


def impressions_enrich_kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with age and sex from ``name=value`` pair values of the store."""
    store = kv_final(spark, data_dir, 1).select(
        "key", pairs_value("value", "age").alias("age"), pairs_value("value", "sex").alias("sex"))
    out = lookup(_impressions(spark, data_dir), store, F.col("user_id"), "key")
    return out.select("log_id", "user_id", "age", "sex")


def lookup_kv_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions looked up by ``user_id:site_id`` in the store's composite-key database."""
    store = kv_final(spark, data_dir, 3).select(
        "key", json_profile("value", [("segment", "string"), ("visits", "int")]).alias("p"))
    key = F.concat(F.col("user_id"), F.lit(":"), F.col("site_id"))
    out = lookup(_impressions(spark, data_dir), store, key, "key")
    return out.select("log_id", "user_id", "site_id", F.col("p.segment").alias("segment"),
                      F.col("p.visits").alias("visits"))


def lookup_kv_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with one fixed hash field, ``city``, fetched per user code."""
    city = kv_final(spark, data_dir, 2, by_field=True).where(F.col("field") == "city") \
        .select("key", F.col("value").alias("city"))
    out = lookup(_impressions(spark, data_dir), city, F.col("user_id"), "key")
    return out.select("log_id", "user_id", "city")


def with_store_profile(impressions: DataFrame, writes: DataFrame, ttl_seconds: int) -> DataFrame:
    """Impressions with the ``profile`` that the store held at ``_reload``, the last multiple of the TTL
    before they arrived.

    The store at an instant has, per key, the write with the greatest ``seq`` until then. Writes are
    pre-aggregated per key and period, so the window holds at most two rows per key and period.
    """
    if ttl_seconds < 0:
        raise ValueError("ttl_seconds must not be negative")
    ttl_us = max(1, ttl_seconds * 1_000_000)  # without a TTL every instant is a reload
    imps = impressions.withColumn("_reload", F.floor(ntz_as_utc_micros("arrival_ts") / ttl_us).cast("bigint"))
    # A write is visible from the first reload at or after it.
    per_period = (writes.where(F.col("db") == 0)
                  .withColumn("_reload", F.ceil(F.unix_micros("written_at") / ttl_us).cast("bigint"))
                  .groupBy("key", "_reload").agg(F.max(F.struct("seq", "op", "value")).alias("w")))
    needed = imps.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("key"), "_reload").distinct()
    events = (per_period.select("key", "_reload", F.lit(0).alias("_side"), "w")
              .unionByName(needed.select("key", "_reload", F.lit(1).alias("_side"),
                                         F.lit(None).cast(per_period.schema["w"].dataType).alias("w"))))
    newest = F.max("w").over(
        Window.partitionBy("key").orderBy("_reload", "_side").rowsBetween(Window.unboundedPreceding, 0))
    state = (events.withColumn("_state", newest).where(F.col("_side") == 1)
             .select("key", F.col("_reload").alias("_period"),
                     F.when(F.col("_state.op") == "set",
                            json_profile(F.col("_state.value"), PROFILE_FIELDS)).alias("profile")))
    return imps.join(state, (imps.user_id == state.key) & (imps._reload == state._period), "left").drop("key", "_period")


def lookup_refresh(spark: SparkSession, data_dir: str, ttl_seconds: int = 3600) -> DataFrame:
    """Impressions enriched from a store that changes while they arrive; each impression
    sees the store as it was when its cached copy was loaded, at most ``ttl_seconds`` old.

    The cache is reloaded at every multiple of the TTL.
    """
    out = with_store_profile(_impressions(spark, data_dir), read_table(spark, data_dir, "kv_writes"), ttl_seconds)
    rows = written(spark, out.select("_reload", "log_id", "user_id",
                                     F.col("profile.age").alias("age"), F.col("profile.sex").alias("sex"),
                                     F.col("profile").isNotNull().alias("_hit")), "refresh-lookup")
    # Lookups and hits per reload period: what each cache generation served.
    (rows.groupBy(F.timestamp_seconds(F.col("_reload") * ttl_seconds).alias("reloaded_at"))
     .agg(F.count("*").alias("lookups"), F.count_if("_hit").alias("hits"),
          F.count_if(~F.col("_hit")).alias("misses"))
     .write.parquet(new_work_dir(spark, "refresh-lookup-report")))
    return rows.select("log_id", "user_id", "age", "sex")


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits, misses and NULL keys of the JSON profile lookup."""
    out = lookup(_impressions(spark, data_dir), json_store(spark, data_dir), F.col("user_id"), "key")
    return out.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count("*").alias("lookups"),
        F.count("profile").alias("hits"),
        (F.count("*") - F.count("profile")).alias("misses"),
        F.count_if(F.col("user_id").isNull()).alias("null_keys"))


def impressions_enrich_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions enriched from the member table kept current by its change log."""
    members = current_members(spark, data_dir).select(
        "user_code", F.col("id").alias("member_id"), "age_band", "sex", "city")
    out = lookup(_impressions(spark, data_dir), members, F.col("user_id"), "user_code")
    return out.select("log_id", "user_id", "event_ts", "member_id", "age_band", "sex", "city")


def kv_sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final store after SETting user_id to site_id for every impression in arrival order."""
    return kv.apply_sets(_impressions(spark, data_dir), "user_id", "site_id", ["arrival_ts", "log_id"])


def kv_current_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store contents after the whole write log."""
    return kv.current_store(read_table(spark, data_dir, "kv_writes")).select(
        "db", "key", "field", "value", "seq", "written_at")


def kv_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries alive at 2026-03-08 00:00 UTC under each setting write's time-to-live."""
    now = utc_instant("2026-03-08 00:00:00")
    return kv.alive_at(read_table(spark, data_dir, "kv_writes"), now).select(
        "db", "key", "field", "value", "expires_at")


def kv_write_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members as store entries: one pair string per key, or one hash field per column."""
    members = current_members(spark, data_dir).where(F.col("user_code").isNotNull())
    pairs = members.select(
        F.lit("pairs").alias("mode"), F.col("user_code").alias("key"), F.lit(None).cast("string").alias("field"),
        F.concat_ws(",", F.concat(F.lit("age="), "age_band"), F.concat(F.lit("sex="), "sex")).alias("value"))
    hashed = members.select(
        F.lit("hash").alias("mode"), F.col("user_code").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                            for c in ("age_band", "sex", "city")])).alias("e")) \
        .where(F.col("e.value").isNotNull()).select("mode", "key", "e.field", "e.value")
    return pairs.unionByName(hashed)


def json_decode_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current JSON profile values as string-to-string maps."""
    return kv_final(spark, data_dir, 0).select("key", json_object_to_text_map("value").alias("attrs"))


def json_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members patched by cached JSON profiles: present properties overwrite."""
    patches = kv_final(spark, data_dir, 0).select(
        "key", parse_object("value", T.StructType([T.StructField("age", T.StringType()),
                                                    T.StructField("sex", T.StringType())])).alias("p"),
        F.json_object_keys("value").alias("props"))
    members = current_members(spark, data_dir).select("id", "user_code", "age_band", "sex")
    j = lookup(members, patches, F.col("user_code"), "key")
    ok = F.col("p").isNotNull()

    def patched(col: str, prop: str):
        return F.when(ok & F.array_contains("props", prop), F.col(f"p.{prop}")).otherwise(F.col(col))
    return j.select("id", "user_code", patched("age_band", "age").alias("age_band"),
                    patched("sex", "sex").alias("sex"), F.coalesce(ok, F.lit(False)).alias("patched"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members as JSON without NULL or empty properties, and as JSONP."""
    members = current_members(spark, data_dir)
    fields = ["id", "user_code", "name", "age_band", "sex", "city"]
    js = encode_without_empty(F.struct(*fields), fields)
    return members.select("id", js.alias("json")).withColumn("jsonp", jsonp(F.col("json"), "cb"))


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values by path from each change message; missing paths give NULL."""
    inner = T.StructType([T.StructField("op", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("after", T.StructType([T.StructField("id", T.LongType()),
                                                               T.StructField("name", T.StringType())]))])
    schema = T.StructType(list(inner.fields) + [T.StructField("payload", inner)])
    log = cdc.first_landing(cdc.with_row_identity(read_table(spark, data_dir, "change_events"))
                                   .select(*cdc.MESSAGE_ID, "value", "ingest_ts", cdc.ROW_FILE, cdc.ROW_INDEX))
    e = parse_object("value", schema)
    env = F.when(e["payload"].isNotNull(), e["payload"]).otherwise(e.dropFields("payload"))
    out = log.select(*cdc.MESSAGE_ID, env.alias("e"))
    return out.select(*cdc.MESSAGE_ID, F.col("e.op").alias("op"),
                      F.get_json_object("e.source", "$.table").alias("tbl"),
                      F.col("e.after.id").alias("after_id"), F.col("e.after.name").alias("after_name"),
                      F.col("e.source").alias("source_obj"))


def metric_series_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data point of JSON metric series arrays."""
    schema = "struct<metric:string,dps:map<string,double>>"
    p = read_table(spark, data_dir, "json_payloads").where(F.col("kind") == "series")
    series = p.where(F.json_array_length("body").isNotNull()).select(
        "payload_id", F.posexplode(F.filter(F.from_json("body", "array<string>"), lambda x: F.ltrim(x).startswith("{")))
        .alias("series_no", "series")).withColumn("s", F.from_json("series", schema))
    points = series.select("payload_id", "series_no", F.col("s.metric").alias("metric"),
                           F.explode("s.dps").alias("k", "value"))
    return points.where(F.col("k").rlike(r"^-?[0-9]+$")).select(
        "payload_id", F.col("series_no").cast("int"), "metric", F.col("k").try_cast("bigint").alias("ts"), "value") \
        .where(F.col("ts").isNotNull())


def tree_nodes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of JSON tree-node arrays; unknown properties ignored, absent ones NULL."""
    schema = "array<struct<id:int,pId:int,name:string,open:boolean>>"
    p = read_table(spark, data_dir, "json_payloads").where(F.col("kind") == "tree")
    nodes = p.where(F.json_array_length("body").isNotNull()).select(
        "payload_id", F.posexplode(F.from_json("body", schema)).alias("node_no", "n"))
    return nodes.where(F.col("n").isNotNull()).select(
        "payload_id", F.col("node_no").cast("int"), "n.id", "n.pId", "n.name", "n.open")


def key_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the member table's declared key and not-null columns."""
    return key_violations(read_table(spark, data_dir, "member_dim"), "row_id", ["user_code"],
                          ["user_code", "age_band", "sex"])


def jdbc_dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table in 8 ranges of its numeric key."""
    return read_in_key_ranges(read_table(spark, data_dir, "member_dim"), "row_id", 8)


def access_log_site_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access log rows of users above 7 with site names looked up by an integer site id."""
    log = read_table(spark, data_dir, "access_log").where(F.col("userId") > 7)
    sites = read_table(spark, data_dir, "sites").select("main_site_id", F.col("site_name").alias("siteName"))
    out = lookup(log, sites, text_to_int("siteId"), "main_site_id")
    tss = epoch_millis_text("ts", "yyyy-MM-dd HH:mm:ss")
    return out.select(tss.alias("tss"), "userId", "eventType", "siteId", "siteName")


def student_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student under 20, the sum of 0.7 * score1 + 0.3 * score2 over exams with score1 above 60."""
    students = read_table(spark, data_dir, "students").where(F.col("age") < 20)
    scores = read_table(spark, data_dir, "exam_scores").where(F.col("score1") > 60)
    j = students.join(scores, students.id == scores.student_id, "inner")
    term = F.col("score1").cast("double") * 0.7 + F.col("score2").cast("double") * 0.3
    return j.groupBy("id", "name").agg(F.sum(term).alias("total_score"))


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched impressions rendered as labelled lines, written as text files in parallel."""
    rows = _with_relational_profile(spark, data_dir)
    parts = [F.col("log_id").cast("string"), F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
             F.col("user_id"), F.col("age"), F.col("sex")]
    line = F.concat(F.lit("joined> +I["), F.concat_ws(", ", *[F.coalesce(p, F.lit("null")) for p in parts]),
                    F.lit("]"))
    path = new_work_dir(spark, "text-sink")
    rows.select(line.alias("value")).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def kv_pairs_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``name=value`` item of the store's current pair values (db 1) as a row,
    through a lateral table function joined in SQL."""
    ship_package(spark)
    register_table_function(spark, "pair_items", PairItems, PAIR_ITEMS_TYPE)
    kv_final(spark, data_dir, 1).select("key", "value").createOrReplaceTempView("kv_pairs_current")
    return spark.sql("SELECT p.key, p.pos, p.name, p.value FROM kv_pairs_current c, "
                     "LATERAL pair_items(c.key, c.value) p")


def purchase_value_by_status_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases per status and their value in cents, in SQL over a named view
    with a registered SQL function for the decimal-to-cents conversion."""
    register_sql_function(spark, "to_cents", "amount STRING", "BIGINT",
                          "CAST(TRY_CAST(amount AS DECIMAL(24, 6)) * 100 AS BIGINT)")
    cur = current_purchases(spark, data_dir).select("id", "status", "amount")
    as_view(cur, ["purchase_id", "status", "amount"], "current_purchases")
    return spark.sql("SELECT status, count(*) AS purchases, sum(to_cents(amount)) AS amount_cents "
                     "FROM current_purchases GROUP BY status")
