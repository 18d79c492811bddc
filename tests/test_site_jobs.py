"""Jobs over impressions against expected SQL, and hours published from files that land one by one."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff, duckdb_over, rows_of_spark, rows_of_sql
from tidemark.operators.as_of import last_event
from tidemark.plans import site_jobs, site_sql
from tidemark.session import new_work_dir
from tidemark.streaming import hours

CASES = [(site_jobs.site_hours_published, site_sql.SITE_HOURS_ON_TIME_AND_LATE),
         (site_jobs.purchase_last_site, site_sql.PURCHASES_WITH_LAST_IMPRESSION),
         (site_jobs.site_visits, site_sql.VISITS_OF_USERS)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_expected_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got, want = rows_of_spark(job(spark, data_dir)), rows_of_sql(duckdb_over(data_dir), sql)
    assert got == want != {}, diff(got, want)


def test_hours_are_published_once_over_several_landings(spark, data_root):
    data_dir, work = os.path.join(data_root, "odd"), new_work_dir(spark, "test-hours")
    table = spark.read.parquet(f"{data_dir}/impressions.parquet")
    days = [r[0] for r in table.select(F.to_date("arrival_ts").alias("d")).distinct().sort("d").collect()]
    for day in days:
        table.where(F.to_date("arrival_ts") == day).coalesce(1).write.mode("append").parquet(f"{work}/in")
        time.sleep(0.05)
    for stop_after in (2, None):  # stopped after two triggers, then resumed
        hours.publish_hours(spark, f"{work}/in", f"{work}/t", f"{work}/cp", max_files_per_trigger=1, stop_after_batches=stop_after)
    done = hours.published(spark, f"{work}/t").select("version", "hour", "site_id").collect()
    assert len({r.version for r in done}) > 2
    assert max(Counter((r.hour, r.site_id) for r in done).values()) == 1
    want = rows_of_sql(duckdb_over(data_dir), site_sql.SITE_HOURS_ON_TIME_AND_LATE)
    got = rows_of_spark(hours.hour_counts(spark, f"{work}/t").select(
        F.timestamp_seconds(F.col("hour") * 3600), "site_id", "closed_at", "on_time", "late"))
    assert got == want, diff(got, want)


def test_last_event_with_null_keys_and_instants(spark):
    asked = spark.createDataFrame([(1, "a", 10), (2, "a", 4), (3, None, 10), (4, "a", None), (5, "b", 10), (6, "a", 99)],
                                  "id int, k string, at long")
    events = spark.createDataFrame([("a", 5, 1), ("a", 10, 2), ("a", 10, 3), ("a", 31, 4), (None, 1, 5)], "k string, at long, n int")
    got = last_event(asked, events.select("k", "at", F.struct("at", "n").alias("event")), ["k"], "at", period=10)
    assert {r.id: r.found and r.found.n for r in got.collect()} == {1: 3, 2: None, 3: None, 4: None, 5: None, 6: 4}
