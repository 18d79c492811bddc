"""A store read by key: what its plans read, how it is written to, and when readers see a new base."""

import os

from pyspark.sql import functions as F

from tidemark.operators import key_table
from tidemark.plans import history_jobs, lookup_jobs
from tidemark.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_leave_the_store_in_its_buckets(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    store = key_table.load(spark, read_table(spark, data_dir, "kv_writes"), key_table.new_store("test_store"))
    plan = _plan(key_table.get_all(spark, store, 0, read_table(spark, data_dir, "impressions").select("user_id")))
    side = plan[plan.index("SortMergeJoin"):].split("FileScan parquet")
    assert "kv_writes" not in plan and plan.count("Exchange") == 1  # of the distinct keys; their repeats are gone before
    assert any("Bucketed: true" in part for part in side)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan then names the buckets
    try:
        few = key_table.get(spark, store, 0, ["u1007"])
        assert "SelectedBucketsCount: 1 out of 8" in _plan(few) and few.count() <= 1
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "kv_writes" not in _plan(lookup_jobs.enriched_from_store(spark, read_table(spark, data_dir, "impressions"), store))


def test_members_in_the_store_are_in_line_after_one_run(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    store = key_table.load(spark, read_table(spark, data_dir, "kv_writes"), key_table.new_store("test_sync"))
    others = spark.table(store).where("db <> 0").count()
    assert history_jobs.sync_members(spark, data_dir, store).count() > 0
    assert history_jobs.sync_members(spark, data_dir, store).count() == 0
    assert spark.table(store).where("db <> 0").count() == others > 0


def test_a_failed_base_leaves_the_old_one_in_use(spark):
    row = "SELECT 0 db, 'k' key, CAST(NULL AS STRING) field, '{}' value, 1L seq, current_timestamp() written_at, 0L ttl_seconds"
    store = key_table.new_store("test_switch")
    key_table.replace_base(spark, spark.sql(row.format("old")), store)
    try:
        key_table.replace_base(spark, spark.sql(row.format("new")).withColumn("value", F.raise_error(F.lit("lost")).cast("string")), store)
    except Exception as error:
        assert "lost" in str(error)
    assert [r.value for r in spark.table(store).collect()] == ["old"]
    key_table.replace_base(spark, spark.sql(row.format("new")), store)
    assert [r.value for r in spark.table(store).collect()] == ["new"]
