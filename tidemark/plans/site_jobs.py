"""Jobs over page impressions: counts per hour as they become final, visits, and the site before a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_as_utc_micros, utc_wall_time_of_seconds
from tidemark.operators.as_of import last_event
from tidemark.operators import change_table
from tidemark.plans.cdc_jobs import current_members, current_purchases
from tidemark.session import new_work_dir, written
from tidemark.streaming import hours, jobs
from tidemark.tables import read_table, table_path


def site_hours_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's impressions per hour, published when the hour is over, and those that came later."""
    work = new_work_dir(spark, "site-hours")
    hours.publish_hours(spark, table_path(data_dir, "impressions"), f"{work}/table", f"{work}/checkpoint")
    return hours.hour_counts(spark, f"{work}/table").select(
        utc_wall_time_of_seconds(F.col("hour") * 3600).alias("hour_start"), "site_id", "closed_at", "on_time", "late")


def purchase_last_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current purchase with the impression that its buyer saw last before buying, however long before."""
    codes = current_members(spark, data_dir).select(F.col("id").alias("member_id"), "user_code")
    asked = current_purchases(spark, data_dir).select("id", "member_id", "created_ms").join(codes, "member_id", "left").select(
        "id", "member_id", "created_ms", "user_code", (F.col("created_ms") * 1000).alias("at"))
    seen = ntz_as_utc_micros("event_ts")
    events = read_table(spark, data_dir, "impressions").select(
        F.col("user_id").alias("user_code"), seen.alias("at"), F.struct(seen.alias("at"), "log_id", "site_id", "event_ts").alias("event"))
    return last_event(written(spark, asked, "buyers"), events, ["user_code"], "at").select(
        "id", "member_id", F.timestamp_millis("created_ms").alias("created_at"), "found.log_id", "found.site_id",
        F.col("found.event_ts").alias("seen_at"))


VISIT_GAP = 30 * 60_000_000


def visits(impressions: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Group each user's impressions into visits: one that comes more than ``gap`` microseconds after the
    one before begins a new visit. Repeated rows count once, rows without a user not at all.

    The impression before, and then the visit's start, are looked for within an hour first and then
    among one row per earlier hour, so no task holds all impressions of one user.
    """
    at = ntz_as_utc_micros("event_ts")
    rows = impressions.where(F.col("user_id").isNotNull()).dropDuplicates(["log_id"]).select(
        "log_id", "user_id", "site_id", "event_ts", at.alias("at"))
    instants = rows.select("user_id", "at").distinct()
    before = last_event(instants.select("user_id", (F.col("at") - 1).alias("just_before"), "at").withColumnsRenamed(
        {"at": "own", "just_before": "at"}), instants.withColumn("event", F.struct("at")), ["user_id"], "at")
    starts = before.where(F.col("found").isNull() | (F.col("own") - F.col("found.at") > gap)).select(
        "user_id", F.col("own").alias("at"), F.struct(F.col("own").alias("at")).alias("event"))
    starts = written(impressions.sparkSession, starts, "visit-starts")
    placed = last_event(rows, starts, ["user_id"], "at").withColumn("visit", F.col("found.at"))
    # Sites are counted from one row per visit and site, so that a long visit is spread over tasks as well.
    sites = placed.groupBy("user_id", "visit", "site_id").agg(
        F.count("*").alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        F.min(F.struct("event_ts", "log_id")).alias("entry"))
    return sites.groupBy("user_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("impressions"),
        F.count("site_id").alias("sites"), F.min_by("site_id", "entry").alias("entry_site")).drop("visit")


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits over all impressions, which are loaded as a stream; late ones extend or join visits."""
    work = new_work_dir(spark, "visits")
    stream = jobs.read_files(spark, table_path(data_dir, "impressions"), jobs.IMPRESSION_SCHEMA)
    jobs.run_query(stream.writeStream.foreachBatch(
        lambda batch, n: change_table.append(spark, batch, f"{work}/impressions", n) and None)
        .option("checkpointLocation", f"{work}/checkpoint").start())
    return visits(change_table.changes_of(spark, f"{work}/impressions"))
