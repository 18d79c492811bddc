"""Counts per hour of a stream, published once when the hour is over; what comes later is kept apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_as_utc_micros
from tidemark.operators import change_table
from tidemark.streaming.jobs import IMPRESSION_SCHEMA, read_files, run_query, start_stateful

HOUR = 3_600_000_000
GROUP = "hour long, site_id string"
LATE = IMPRESSION_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", hour long"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a table that grows by one version per trigger."""
    return spark.read.schema(f"{schema}, version long").parquet(f"{path}/changes")


def closing_times(spark: SparkSession, path: str) -> DataFrame:
    """Per hour seen so far, when it was over (``closed_at``, NULL if it is still open), and the latest
    arrival of all. There is one row per hour, however much arrives, so one task orders them."""
    seen = _table(spark, f"{path}/hours", "hour long, first_after timestamp_ntz, last timestamp_ntz")
    hours = seen.groupBy("hour").agg(F.min("first_after").alias("first_after"), F.max("last").alias("last"))
    return hours.select("hour", F.min("first_after").over(Window.orderBy(F.desc("hour"))).alias("closed_at"),
                        F.max("last").over(Window.partitionBy()).alias("seen_until"))


def publish_hours(spark: SparkSession, source: str, path: str, checkpoint: str, delay_minutes: int = 10,
                  max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Count impressions per hour of their event and site, each ``log_id`` once.

    An hour is over when the first impression arrives whose event is ``delay_minutes`` past its end.
    Its counts go to ``path/published`` then, once. Impressions that arrive after that go to
    ``path/late``. Files are taken to land in the order of arrival; their rows may have any order. A row
    whose file lands out of order, after its hour was published, is late too, so nothing is lost.
    """
    stream = read_files(spark, source, IMPRESSION_SCHEMA, max_files_per_trigger).dropDuplicates(["log_id"])
    event = ntz_as_utc_micros("event_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        def add(rows: DataFrame, name: str) -> None:
            change_table.append(spark, rows, f"{path}/{name}", batch_id)

        rows = batch.withColumn("hour", F.floor(event / HOUR)).persist()
        try:
            # An event closes the last hour that ended at least the delay before it, and all earlier ones.
            closes = F.floor((event - delay_minutes * 60_000_000) / HOUR) - 1
            nothing = F.lit(None).cast("timestamp_ntz")
            add(rows.select("arrival_ts", F.inline(F.array(
                F.struct(F.col("hour"), nothing.alias("after")), F.struct(closes.alias("hour"), F.col("arrival_ts").alias("after")))))
                .groupBy("hour").agg(F.min("after").alias("first_after"), F.max("arrival_ts").alias("last")), "hours")
            closing = closing_times(spark, path)
            done = published(spark, path).where(F.col("version") < batch_id).select("hour").distinct() \
                if change_table.versions(spark, f"{path}/published") else spark.createDataFrame([], "hour long")
            known = rows.join(closing, "hour").join(done.withColumn("done", F.lit(True)), "hour", "left")
            late = F.coalesce(F.col("arrival_ts") > F.col("closed_at"), F.lit(False)) | F.col("done").isNotNull()
            add(known.where(late).select(*IMPRESSION_SCHEMA.names, "hour"), "late")
            add(known.where(~late).groupBy("hour", "site_id").agg(F.count("*").alias("on_time")), "counted")
            over = closing.where(F.col("closed_at") < F.col("seen_until")).join(done, "hour", "left_anti")
            add(counted(spark, path).join(over, "hour").groupBy("hour", "site_id", "closed_at").agg(
                F.sum("on_time").alias("on_time")), "published")
        finally:
            rows.unpersist()

    run_query(start_stateful(spark, stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)),
              stop_after_batches)


def counted(spark: SparkSession, path: str) -> DataFrame:
    """Impressions on time per trigger, hour and site."""
    return _table(spark, f"{path}/counted", f"{GROUP}, on_time long")


def published(spark: SparkSession, path: str) -> DataFrame:
    """The counts of hours that are over, by the trigger that published them."""
    return _table(spark, f"{path}/published", f"{GROUP}, closed_at timestamp_ntz, on_time long")


def late_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Impressions that arrived after their hour was over."""
    return _table(spark, f"{path}/late", LATE)


def hour_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per hour and site: the published count, or the count so far of an hour that isn't over, and the
    number of late impressions. Together they are all impressions."""
    out = published(spark, path).select("hour", "site_id", "on_time", F.lit(0).alias("late"))
    still_open = counted(spark, path).join(out.select("hour").distinct(), "hour", "left_anti")
    late = late_impressions(spark, path).select("hour", "site_id", F.lit(0).alias("on_time"), F.lit(1).alias("late"))
    rows = out.unionByName(still_open.select("hour", "site_id", "on_time", F.lit(0).alias("late"))).unionByName(late)
    return rows.groupBy("hour", "site_id").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")).join(
        closing_times(spark, path), "hour").drop("seen_until")
