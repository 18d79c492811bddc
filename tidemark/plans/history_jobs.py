"""Jobs over the history of captured tables and of the key-value store: versions, compaction,
synchronisation, published messages and loads into declared tables."""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import protobuf_schema as ps
from tidemark.functions.columns import ntz_as_utc_micros, processing_time, utc_wall_time_of_seconds
from tidemark.functions.json_ops import parse_object
from tidemark.operators import change_table, key_table, kv
from tidemark.operators import protobuf as pb
from tidemark.operators.lookup import lookup
from tidemark.operators.udf import insert_by_position, map_rows, with_computed
from tidemark.plans.cdc_jobs import current_members, current_purchases, product_changes
from tidemark.plans.lookup_jobs import PROFILE_FIELDS, json_store
from tidemark.session import new_work_dir, ship_package, work_root, written
from tidemark.streaming import jobs
from tidemark.tables import read_table, table_path


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product with the time span in which it was valid.

    A version ends at the id's next change. That is looked for within one log file first, and
    then among the first changes of the id's later files, so no task holds the whole history
    of an id that changes all the time.
    """
    events = product_changes(spark, data_dir)
    step = F.struct("src_pos", "kind_rank", "src_ts_ms")
    in_file = Window.partitionBy("id", "src_file").orderBy("src_pos", "kind_rank")
    files = events.groupBy("id", "src_file").agg(F.min(step).alias("first"))
    later = files.select("id", "src_file", F.lead("first").over(Window.partitionBy("id").orderBy("src_file")).alias("later"))
    both = events.withColumn("next", F.lead(step).over(in_file)).alias("e").join(
        later.alias("l"), F.col("e.id").eqNullSafe(F.col("l.id")) & F.col("e.src_file").eqNullSafe(F.col("l.src_file")))
    end = F.coalesce("next", "later")
    return both.where(F.col("kind").isin("+I", "+U")).select(
        "e.id", "name", "price_cents", F.when(F.col("op") != "r", F.timestamp_millis("src_ts_ms")).alias("valid_from"),
        F.timestamp_millis(end["src_ts_ms"]).alias("valid_to"), end.isNull().alias("is_current"), "e.src_file", "src_pos")


def kv_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's contents at its last write, without expired entries, as the new base that lookups
    read: later writes applied to it give the same store as the whole write log."""
    writes, store = read_table(spark, data_dir, "kv_writes"), key_table.new_store("compacted")
    last = writes.agg(F.max(F.unix_micros("written_at"))).first()[0]
    key_table.replace_base(spark, kv.alive_at(writes, F.timestamp_micros(F.lit(last).cast("long"))), store)
    return spark.table(store).select("db", "key", "field", "value", "seq", "written_at", "expires_at")


def member_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commands that bring the store's JSON profiles in line with the current members, applied to
    the store. After that nothing is left to do."""
    return sync_members(spark, data_dir, key_table.load(
        spark, read_table(spark, data_dir, "kv_writes").where("db = 0"), key_table.new_store("members")))


def sync_members(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Apply to ``store`` what its database 0 lacks of the current members; returns these commands."""
    wanted = current_members(spark, data_dir).where(F.col("user_code").isNotNull()).groupBy("user_code").agg(
        F.max_by(F.struct(F.col("age_band").alias("age"), "sex"), "id").alias("want"))
    held = parse_object("value", T.StructType([T.StructField(n, T.StringType()) for n, _ in PROFILE_FIELDS]))
    present = spark.table(store).where("db = 0").select("key", held.alias("held"))
    both = wanted.join(present, F.col("user_code") == F.col("key"), "full")
    is_set = F.col("want").isNotNull()
    differs = F.col("held").isNull() | ~(F.col("held.age").eqNullSafe(F.col("want.age"))
                                         & F.col("held.sex").eqNullSafe(F.col("want.sex")))
    commands = written(spark, both.where(~is_set | differs).select(
        F.when(is_set, "set").otherwise("del").alias("op"), F.coalesce("user_code", "key").alias("key"),
        "want.age", "want.sex", F.to_json("want").alias("value")), "store-commands")
    key_table.apply_writes(spark, commands.select(
        F.lit(0).alias("db"), "key", F.lit(None).cast("string").alias("field"), "value", "op",
        F.lit(None).cast("long").alias("ttl_seconds")), store)
    return commands


def audience_by_site_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and distinct users per hour, site and age group. The impressions are loaded as a
    stream; each counts once, as first delivered, in the hour of its event, however late it comes."""
    work = new_work_dir(spark, "audience")
    stream = jobs.read_files(spark, table_path(data_dir, "impressions"), jobs.IMPRESSION_SCHEMA)
    jobs.run_query(stream.writeStream.foreachBatch(
        lambda batch, n: change_table.append(spark, batch, f"{work}/impressions", n) and None)
        .option("checkpointLocation", f"{work}/checkpoint").start())
    row = F.struct("user_id", "site_id", "event_ts")
    once = change_table.changes_of(spark, f"{work}/impressions").groupBy("log_id").agg(
        F.min_by(row, F.struct("arrival_ts", row)).alias("row")).select("row.*")
    hour = utc_wall_time_of_seconds(F.floor(ntz_as_utc_micros("event_ts") / 3_600_000_000) * 3600)
    seen = lookup(once, json_store(spark, data_dir), F.col("user_id"), "key")
    return seen.groupBy(hour.alias("hour_start"), "site_id", F.col("profile.age").alias("age")).agg(
        F.count("*").alias("impressions"), F.count_distinct("user_id").alias("users"))


PURCHASE_MESSAGE = ps.descriptor_set_bytes(ps.flat_message("Purchase", [
    ("id", "int64"), ("amount", "bytes"), ("day", "int32"), ("time", "int32"), ("at", "int64"), ("status", "string")]))
DAY_MS = 86_400_000


def purchases_proto_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases published as Protobuf messages with decimal, date, time and timestamp
    fields, and read back from them. An amount that isn't a number of at most two decimals is
    left out."""
    ship_package(spark)
    amount = F.when(F.col("amount").rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"), F.col("amount").try_cast("decimal(38,2)"))
    rows = current_purchases(spark, data_dir).select(
        "id", amount.alias("amount"), F.floor(F.col("created_ms") / DAY_MS).cast("int").alias("day"),
        F.pmod("created_ms", F.lit(DAY_MS)).cast("int").alias("time"), F.col("created_ms").alias("at"), "status")
    sent = written(spark, pb.encode(rows, PURCHASE_MESSAGE, keep=["id"]), "purchase-messages")
    read = pb.decode(sent, "payload", PURCHASE_MESSAGE, keep=["id", "payload"],
                     fields=["amount", "day", "time", "at", "status"], decimals={"amount": 2})
    return read.select("id", "payload", "amount", F.date_from_unix_date("day").alias("created_date"),
                       F.col("time").alias("created_time"), F.timestamp_millis("at").alias("created_at"), "status")


def impressions_declared_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions inserted by column position into a declared table, with the computed columns
    event_date and delay_s and the time of loading."""
    name = f"impressions_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, user_code STRING, event_date DATE, delay_s BIGINT, loaded_at TIMESTAMP) "
              f"USING parquet LOCATION '{work_root(spark)}/{name}'")
    rows = with_computed(read_table(spark, data_dir, "impressions"), {
        "event_date": "CAST(event_ts AS DATE)", "delay_s": "timestampdiff(SECOND, event_ts, arrival_ts)"})
    insert_by_position(rows.select("log_id", "user_id", "event_date", "delay_s", processing_time()), name)
    return spark.table(name)


def _name_tokens(members: pd.DataFrame) -> pd.DataFrame:
    """One row per word of a name, in lower case and without accents."""
    plain = members["name"].fillna("").map(
        lambda n: "".join(c for c in unicodedata.normalize("NFKD", n) if not unicodedata.combining(c)).casefold().split())
    return members.assign(token=plain)[["id", "token"]].explode("token").dropna()


def member_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of current members' names as a search index holds them. Spark has no function
    that strips accents, so a Python function maps whole batches of rows."""
    ship_package(spark)
    return map_rows(current_members(spark, data_dir).select("id", "name"), _name_tokens, "id long, token string")
