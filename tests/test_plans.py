"""Physical plan properties: filters reach the scan, no Python in CDC or generator
plans, and materialization aggregates partially instead of windowing per key."""

import os

from tidemark.plans import cdc_jobs, gen_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, data_root):
    plan = _plan(cdc_jobs.product_changelog(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lakesrc.shop.product)]" in plan


def test_cdc_and_generator_plans_stay_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (cdc_jobs.changelog_materialize(spark, d), cdc_jobs.cdc_to_changelog(spark, d),
               gen_jobs.gen_table(spark, d, n=1000)):
        plan = _plan(df)
        assert "Python" not in plan and "Arrow" not in plan


def test_materialization_is_a_partial_aggregate_not_a_window(spark, data_root):
    plan = _plan(cdc_jobs.changelog_materialize(spark, os.path.join(data_root, "sf0.001")))
    # The only window is the copy de-duplication over the message id, never one over the record key.
    windows = plan.split("windowspecdefinition(")[1:]
    assert all(w.startswith("topic") for w in windows)
    assert plan.count("Aggregate") >= 2


def test_envelope_is_parsed_once_per_row(spark, data_root):
    plan = _plan(cdc_jobs.cdc_parse(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("from_json(") == 1
