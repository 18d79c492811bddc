"""Jobs that check the change log and follow what it did to tables over time: gaps in it, prices
as of an instant, and what each daily compaction changed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import utc_date
from tidemark.functions.envelope import KEY_IMAGE
from tidemark.functions.json_ops import canonical_object
from tidemark.operators import cdc, change_table
from tidemark.operators.json_schema import discover_fields, typed
from tidemark.plans.cdc_jobs import current_purchases, first_landed_messages, product_changes
from tidemark.session import new_work_dir, written

HOUR_MS = 3_600_000
ID_IMAGE = T.StructType([KEY_IMAGE["id"]])


def changelog_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose before image doesn't fit what the row's previous change left: a sign of lost
    or conflicting messages.

    ``problem`` is 'unseen' (a before image but no previous change), 'deleted' (a before image but
    no row left), 'exists' (no before image but a row left) or 'differs'. Snapshot reads are never
    reported, nor changes without an id. Images travel as digests.
    """
    changes = cdc.row_changes(first_landed_messages(spark, data_dir)).select(
        "topic", "src_file", "src_pos", "op", *(F.struct(
            F.get_json_object(image, "$.id").try_cast("bigint").alias("id"),
            F.sha2(canonical_object(image), 256).alias("digest")).alias(image) for image in ("before", "after")))
    had, has = F.col("before.digest").isNotNull(), F.col("after.digest").isNotNull() & (F.col("op") != "d")
    moved = had & has & ~F.col("before.id").eqNullSafe(F.col("after.id"))
    own = F.struct(F.when(had, F.col("before.id")).otherwise(F.col("after.id")).alias("id"),
                   (F.col("op") != "r").alias("checked"), F.col("before.digest").alias("expected"),
                   F.struct(F.when(has & ~moved, F.col("after.digest")).alias("digest")).alias("left"))
    # A change of the id also leaves a row at the new one, where nothing is compared.
    arrival = F.struct(F.col("after.id").alias("id"), F.lit(False).alias("checked"), F.lit(None).cast("string").alias("expected"),
                       F.struct(F.col("after.digest").alias("digest")).alias("left"))
    steps = changes.select("topic", "src_file", "src_pos", "op", F.inline(
        F.when(moved, F.array(own, arrival)).otherwise(F.array(own)))).where(F.col("id").isNotNull())
    found, expected = F.col("previous.digest"), F.col("expected")
    problem = (F.when(F.col("previous").isNull(), F.when(expected.isNotNull(), "unseen"))
               .when(found.isNull(), F.when(expected.isNotNull(), "deleted"))
               .when(expected.isNull(), "exists").when(expected != found, "differs"))
    return cdc.with_previous(steps, ["topic", "id"], "left").where("checked").withColumn("problem", problem) \
        .where(F.col("problem").isNotNull()).select("topic", "id", "src_file", "src_pos", "op", "problem")


def purchases_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current purchase with its product's price when the purchase was made, and the price now.

    The price then comes from the last change in log order among those made by that time. Changes
    are looked up within the purchase's hour, and earlier hours count by their last change only, so
    a product that changes all the time is spread over many tasks.
    """
    step = F.struct("src_file", "src_pos", "kind_rank", F.when(F.col("kind").isin(cdc.INSERT, cdc.UPDATE_AFTER),
                                                               F.col("price_cents")).alias("price"))
    changes = product_changes(spark, data_dir).where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"), F.coalesce("src_ts_ms", F.lit(2**63 - 1)).alias("at"), step.alias("step"))
    purchases = current_purchases(spark, data_dir).select(
        "product_id", F.col("created_ms").alias("at"), F.struct("id", "qty").alias("purchase"))
    rows = changes.unionByName(purchases, allowMissingColumns=True).withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    rows = written(spark, rows, "prices-and-purchases")

    hours = rows.groupBy("product_id", "hour").agg(F.max("step").alias("last"))
    by_product = Window.partitionBy("product_id")
    hours = hours.select(
        F.col("product_id").alias("p"), F.col("hour").alias("h"), F.max("last").over(by_product).alias("now"),
        F.max("last").over(by_product.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = Window.partitionBy("product_id", "hour").orderBy("at")  # its range takes in changes of the same instant
    asked = rows.withColumn("within", F.max("step").over(within)).where(F.col("purchase").isNotNull())
    then = F.when(F.col("at").isNotNull(), F.greatest("within", "before"))
    return asked.join(hours, F.col("product_id").eqNullSafe(F.col("p")) & F.col("hour").eqNullSafe(F.col("h"))).select(
        "purchase.id", "product_id", "purchase.qty", F.timestamp_millis("at").alias("created_at"),
        then["price"].alias("price_then_cents"), F.col("now.price").alias("price_now_cents"))


def lake_daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-on-read tables of all topics compacted once per landing day, each time from the last base
    and the changes since, and what each compaction did: rows inserted, updated, deleted and alive.

    The tables share one store keyed by topic and id. Delete markers stay in the bases, so that a
    late older change never revives a row.
    """
    work = new_work_dir(spark, "daily-compaction")
    changes = written(spark, cdc.row_changes(first_landed_messages(spark, data_dir), ID_IMAGE).select(
        "topic", F.date_format(utc_date("ingest_ts"), "yyyyMMdd").cast("long").alias("version"), "op",
        "before", "after", "src_file", "src_pos"), "landed-changes")
    rows = cdc.expand_changelog(changes, mode="upsert").select(
        "topic", "version", F.col("image.id").alias("id"), "kind", "kind_rank", "src_file", "src_pos").where("id is not null")
    table, key = f"{work}/table", ["topic", "id"]
    change_table.append_versions(spark, rows, table)

    previous = None
    for version in change_table.versions(spark, table):
        if version < 0:
            continue
        change_table.compact(spark, table, key, upto=version)
        compaction_effect(spark, table, key, previous, version).write.parquet(f"{work}/report/version={version}")
        previous = version
    schema = "topic string, inserted long, updated long, deleted long, live_rows long, version long"
    effects = spark.read.schema(schema).parquet(f"{work}/report") if previous else spark.createDataFrame([], schema)
    counts = changes.groupBy("topic", "version").agg(F.count("*").alias("changes"))
    return counts.join(effects, ["topic", "version"], "left").select(
        "topic", F.to_date(F.col("version").cast("string"), "yyyyMMdd").alias("commit_date"), "changes",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "deleted", "live_rows")))


def compaction_effect(spark: SparkSession, table: str, key: list[str], previous: int | None, version: int) -> DataFrame:
    """Per topic, how the base of ``version`` differs from the one before it."""
    def states(v: int, name: str) -> DataFrame:
        alive = F.col("kind").isin(cdc.INSERT, cdc.UPDATE_AFTER)
        return change_table.base(spark, table, v).select(*key, F.when(alive, F.struct("src_file", "src_pos")).alias(name))
    after = states(version, "after")
    both = after.join(states(previous, "before"), key, "left") if previous is not None else \
        after.withColumn("before", F.lit(None).cast(after.schema["after"].dataType))
    was, is_ = F.col("before").isNotNull(), F.col("after").isNotNull()
    return both.groupBy("topic").agg(
        F.count_if(is_ & ~was).alias("inserted"), F.count_if(is_ & was & (F.col("before") != F.col("after"))).alias("updated"),
        F.count_if(was & ~is_).alias("deleted"), F.count_if(is_).alias("live_rows"))


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of every captured table with their types, found in its row images. Each table's landed
    rows are readable by name then, as a view ``<server>_<database>_<table>`` with these columns."""
    changes = cdc.row_changes(first_landed_messages(spark, data_dir))
    images = written(spark, changes.select("topic", "op", "src_file", "src_pos", F.posexplode(F.array("before", "after")).alias(
        "is_after", "image")).where(F.col("image").isNotNull()), "row-images")
    fields = written(spark, discover_fields(spark, images, "topic", ["src_file", "src_pos"]), "row-fields")
    tables: dict[str, list[tuple[str, str]]] = {}
    for topic, field, kind in fields.select("topic", "field", "column_type").orderBy("topic", "first", "field").collect():
        tables.setdefault(topic, []).append((field, kind))  # the schemas themselves, a row per column
    for topic, columns in tables.items():
        landed = images.where((F.col("topic") == topic) & (F.col("is_after") == 1) & (F.col("op") != "d"))
        typed(landed, columns).createOrReplaceTempView(re.sub(r"\W", "_", topic))
    return fields.select("topic", "field", "column_type", "required", "images", "nulls",
                         F.col("first.src_file").alias("first_file"), F.col("first.src_pos").alias("first_pos"))
