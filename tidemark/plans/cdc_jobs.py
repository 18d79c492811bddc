"""Change-data-capture jobs over a message log table ``change_events``.

The log has one row per delivered message: ``topic, kafka_partition,
kafka_offset, msg_key, value, ingest_ts``. ``(topic, kafka_partition,
kafka_offset)`` names a message; redelivered copies share key and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (KEY_IMAGE, MEMBER_IMAGE, MEMBER_TOPIC, PRODUCT_IMAGE, PRODUCT_TOPIC,
                                         PURCHASE_IMAGE, PURCHASE_TOPIC)
from tidemark.functions.columns import utc_hour, wall_time
from tidemark.functions.json_ops import tag_image
from tidemark.operators import cdc
from tidemark.sources import messages as msg
from tidemark.session import new_work_dir, written
from tidemark.tables import read_table

PRODUCT_COLUMNS = ["id", "sku", "name", "description", "weight", "price_cents", "updated_ms"]
MEMBER_COLUMNS = ["id", "user_code", "name", "age_band", "sex", "city", "updated_ms"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message log, every delivered copy."""
    return read_table(spark, data_dir, "change_events")


def first_landed_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """One row per message (its first landing), optionally of one topic. Jobs that
    treat redelivered copies as one message parse this instead of the raw log."""
    log = _log(spark, data_dir)
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    return cdc.first_landing(cdc.with_row_identity(log).select(
        *cdc.MESSAGE_ID, "value", "ingest_ts", cdc.ROW_FILE, cdc.ROW_INDEX))


def table_changelog(spark: SparkSession, data_dir: str, topic: str, image: T.StructType,
                    mode: str = "changelog") -> DataFrame:
    """Typed changelog of one captured table: ``kind``, the image's columns, ``src_file``,
    ``src_pos``, ``kind_rank`` and source metadata, one expansion per message."""
    changes = (cdc.row_changes(first_landed_messages(spark, data_dir, topic), image)
               .select("op", "before", "after", "src_file", "src_pos", "db", "tbl",
                       F.col("source.ts_ms").alias("src_ts_ms")))
    rows = cdc.expand_changelog(changes, mode=mode)
    return rows.select("kind", *[F.col(f"image.{f.name}").alias(f.name) for f in image.fields],
                       "src_file", "src_pos", "kind_rank", "db", "tbl", "src_ts_ms")


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to each product id, in upsert form: op, kind, id, name, price_cents and log order."""
    changes = cdc.row_changes(first_landed_messages(spark, data_dir, PRODUCT_TOPIC), PRODUCT_IMAGE).select(
        "op", "before", "after", "src_file", "src_pos", F.col("source.ts_ms").alias("src_ts_ms"))
    return cdc.expand_changelog(changes, mode="upsert").select(
        "op", "kind", "image.id", "image.name", "image.price_cents", "src_file", "src_pos", "kind_rank", "src_ts_ms")


def product_changelog(spark: SparkSession, data_dir: str, mode: str = "changelog") -> DataFrame:
    return table_changelog(spark, data_dir, PRODUCT_TOPIC, PRODUCT_IMAGE, mode)


def current_table(spark: SparkSession, data_dir: str, topic: str, image: T.StructType) -> DataFrame:
    """Current rows of one captured table keyed by ``id``: the last change per id in log order."""
    changes = (cdc.row_changes(first_landed_messages(spark, data_dir, topic), image)
               .select("op", "before", "after", "src_file", "src_pos", "db", "tbl",
                       F.col("source.ts_ms").alias("src_ts_ms")))
    rows = cdc.expand_changelog(changes)
    rows = rows.select("kind", "kind_rank", F.col("image.id").alias("id"), "image", "src_file", "src_pos",
                       "db", "tbl", "src_ts_ms")
    return cdc.materialize(rows, ["id"]).select("image.*", "src_file", "src_pos", "db", "tbl", "src_ts_ms")


def current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, MEMBER_TOPIC, MEMBER_IMAGE)


def current_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, PURCHASE_TOPIC, PURCHASE_IMAGE)


def changelog_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changelog rows of the product topic, one per row image, written to a
    changelog table; unusable messages of the topic go to a quarantine table beside
    it instead of failing the job. One parse and one write job feed both tables."""
    work = new_work_dir(spark, "product-changelog")
    parsed = cdc.parse_envelopes(first_landed_messages(spark, data_dir, PRODUCT_TOPIC), PRODUCT_IMAGE)
    cdc.changelog_and_quarantine(parsed).write.partitionBy("sink").parquet(work)
    stored = spark.read.parquet(work)
    # The quarantine rows stay in sink=quarantine; the job returns the changelog.
    return stored.where(F.col("sink") == "changelog").select(
        "kind", *[F.col(f"image.{c}").alias(c) for c in PRODUCT_COLUMNS], "src_file", "src_pos")


def cdc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row-change message as typed envelope columns, one row per message."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE)
    out = parsed.select(
        "topic", "kafka_partition", "kafka_offset", "op", "db", "tbl",
        F.when(F.col("after").isNotNull(), F.col("after.id")).otherwise(F.col("before.id")).alias("record_id"),
        F.col("source.ts_ms").alias("src_ts_ms"), F.col("source.snapshot").alias("snapshot"),
        "src_file", "src_pos", "env_ts_ms", "wrapped",
        F.col("before").isNotNull().alias("has_before"), F.col("after").isNotNull().alias("has_after"))
    return out


def cdc_to_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog rows of all captured tables, with the image's id and change time."""
    changes = (cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE)
               .select(*cdc.MESSAGE_ID, "op", "before", "after", "db", "tbl", "src_file", "src_pos"))
    rows = cdc.expand_changelog(changes)
    image_ms = F.when(F.col("tbl") == "purchase", F.col("image.created_ms")).otherwise(F.col("image.updated_ms"))
    return rows.select("kind", "db", "tbl", F.col("image.id").alias("id"), "src_file", "src_pos",
                       image_ms.alias("image_ms"))


def changelog_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product table: last change per id in log order; deleted ids vanish."""
    return current_table(spark, data_dir, PRODUCT_TOPIC, PRODUCT_IMAGE).select(
        *PRODUCT_COLUMNS, "src_file", "src_pos")


def changelog_to_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stream of the product changelog: no update-before rows; lone ones become deletes."""
    return product_changelog(spark, data_dir, mode="upsert").select(
        "kind", *PRODUCT_COLUMNS, "src_file", "src_pos")


def changelog_to_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract stream of the product changelog: (is_add, row) pairs."""
    return cdc.to_retract(product_changelog(spark, data_dir)).select(
        "is_add", *PRODUCT_COLUMNS, "src_file", "src_pos")


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation name, data image as JSON and database/table names from the topic."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir))
    db, tb = cdc.topic_parts()
    data = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    out = parsed.select("topic", "kafka_partition", "kafka_offset", cdc.flatten_operation().alias("operation"),
                        data.alias("data"), db.alias("dbName"), tb.alias("tbName"))
    return out


def cdc_tagged_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the crm database with dbName and tableName written into both images."""
    db, _ = cdc.topic_parts()
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir).where(db == "crm"))
    rid = F.when(F.col("after").isNotNull(), F.get_json_object("after", "$.id")) \
        .otherwise(F.get_json_object("before", "$.id")).cast("bigint")
    out = parsed.select(
        "topic", "kafka_partition", "kafka_offset", "op", rid.alias("id"), "src_file", "src_pos",
        tag_image("before", F.col("db"), F.col("tbl")).alias("before_json"),
        tag_image("after", F.col("db"), F.col("tbl")).alias("after_json"))
    return written(spark, out, "tagged-envelopes")


def cdc_startup_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages kept under each startup mode: initial, earliest and a log position."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE)
    base = parsed.select(*cdc.MESSAGE_ID, "db", "tbl", cdc.record_id().alias("id"), "op", "src_file", "src_pos")
    modes = {"initial": None, "earliest": None, "position": ("binlog.000150", 0)}
    seen = F.array_compact(F.array(*[F.when(msg.seen_from(m, at), F.lit(m)) for m, at in modes.items()]))
    return base.select(F.explode(seen).alias("mode"), "topic", "kafka_partition", "kafka_offset", "db", "tbl", "id", "op",
                      "src_file", "src_pos")


def cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of database ``shop`` whose ``db.table`` matches ``shop\\.p[a-z]*``, unchanged."""
    return msg.captured_tables(_log(spark, data_dir), databases=["shop"], table_pattern=r"shop\.p[a-z]*")


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route non-delete changes by lower-case ``db_table`` to named outputs, the rest to 'side'."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE).where(F.col("op") != "d")
    db, tb = cdc.topic_parts()
    routed = msg.route(parsed.withColumn("dbName", db).withColumn("tbName", tb), "dbName", "tbName",
                       {"shop_product": "product", "crm_member": "member"}, default="side")
    out = routed.select(F.col("route").alias("output"), "dbName", "tbName", F.col("after.id").alias("id"),
                        F.col("after.name").alias("name"), "src_file", "src_pos", *cdc.MESSAGE_ID)
    return out.drop("topic")


def cdc_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-change events of the log, kept apart from data events."""
    parsed = cdc.parse_envelopes(first_landed_messages(spark, data_dir)).where(cdc.is_ddl_event())
    out = parsed.select(*cdc.MESSAGE_ID, F.col("database_name").alias("database"),
                        F.col("source.table").alias("tbl"), "ddl", F.col("source.file").alias("src_file"),
                        F.col("source.pos").alias("src_pos"), F.col("source.ts_ms").alias("src_ts_ms"))
    return out.drop(*cdc.MESSAGE_ID)


def cdc_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message with its first landing time."""
    return cdc.first_landing(cdc.with_row_identity(_log(spark, data_dir)))


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are neither row changes, DDL events nor tombstones, with a reason,
    written to their own table; good messages continue untouched."""
    _, bad = msg.split_quarantine(_log(spark, data_dir))
    path = new_work_dir(spark, "quarantine")
    bad.select("topic", "kafka_partition", "kafka_offset", "ingest_ts", "value", "reason").write.parquet(path)
    return spark.read.parquet(path)


def topic_offset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase topic read from per-partition start offsets."""
    return msg.topic_from_offsets(_log(spark, data_dir), PURCHASE_TOPIC,
                                  {0: 20000000000000, 1: 60000000000000, 2: 110000000000000})


def fn_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change's operation instant, and its wall time in Asia/Shanghai."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE)
    op_ts = F.timestamp_millis(F.col("source.ts_ms"))
    out = parsed.select(*cdc.MESSAGE_ID, op_ts.alias("op_ts"), wall_time(op_ts, "Asia/Shanghai").alias("op_local"))
    return out


def change_latency_by_table_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag per table and hour: count, approximate median and 99th percentile, maximum."""
    parsed = cdc.row_changes(first_landed_messages(spark, data_dir), KEY_IMAGE).where(F.col("op") != "r")
    lag = F.unix_millis("ingest_ts") - F.col("source.ts_ms")
    rows = parsed.select("db", "tbl", utc_hour(F.timestamp_millis("source.ts_ms")).alias("hour"),
                         lag.alias("lag_ms"))
    return rows.groupBy("db", "tbl", "hour").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("lag_ms", 0.5, 10000).cast("bigint").alias("p50_ms"),
        F.percentile_approx("lag_ms", 0.99, 10000).cast("bigint").alias("p99_ms"),
        F.max("lag_ms").alias("max_ms"))


def current_purchase_value_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchase count and exact value in cents per member age band.

    Purchases and members are materialized from one read and one parse of the change
    log (the shared steps run once; Spark reuses their exchange), then each current
    purchase looks up its member (left join, so purchases of unknown members fall into
    the NULL band) and the result is grouped by band.
    """
    both = current_tables(spark, data_dir, [PURCHASE_TOPIC, MEMBER_TOPIC], PURCHASE_MEMBER_IMAGE)
    purchases = both.where(F.col("topic") == PURCHASE_TOPIC).select(
        "member_id", decimal_cents("amount").alias("amount_cents"))
    members = both.where(F.col("topic") == MEMBER_TOPIC).select(F.col("id").alias("member_id"), "age_band")
    joined = purchases.join(members, "member_id", "left")
    return joined.groupBy("age_band").agg(F.count("*").alias("purchases"),
                                         F.sum("amount_cents").cast("bigint").alias("amount_cents"))


# Only what the query reads: the fold carries these fields and no others.
PURCHASE_MEMBER_IMAGE = T.StructType([PURCHASE_IMAGE["id"], PURCHASE_IMAGE["member_id"], PURCHASE_IMAGE["amount"],
                                      MEMBER_IMAGE["age_band"]])


def current_tables(spark: SparkSession, data_dir: str, topics: list[str], image: T.StructType) -> DataFrame:
    """Current rows of several captured tables at once, keyed by (topic, id)."""
    log = _log(spark, data_dir).where(F.col("topic").isin(*topics))
    msgs = cdc.first_landing(cdc.with_row_identity(log).select(
        *cdc.MESSAGE_ID, "value", "ingest_ts", cdc.ROW_FILE, cdc.ROW_INDEX))
    changes = cdc.row_changes(msgs, image).select("topic", "op", "before", "after", "src_file", "src_pos")
    rows = cdc.expand_changelog(changes).select(
        "topic", "kind", "kind_rank", F.col("image.id").alias("id"), "image", "src_file", "src_pos")
    return cdc.materialize(rows, ["topic", "id"]).select("topic", "image.*")


def decimal_cents(col: str) -> "F.Column":
    """A decimal amount sent as text, in whole cents, exactly (no floating point)."""
    return (F.col(col).try_cast("decimal(38,6)") * 100).try_cast("bigint")
