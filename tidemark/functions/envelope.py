"""Declared schemas of change envelopes and the row images of the captured tables.

A change message is one JSON object: ``before`` and ``after`` row images,
a ``source`` block naming the database, table and log position, the operation
``op`` (``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete) and the
capture time ``ts_ms``. Some topics wrap the envelope as
``{"schema": ..., "payload": {...}}``. Schema-change events carry ``ddl`` and
``databaseName`` instead of ``op``.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

PRODUCT_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("price_cents", T.LongType()),
    T.StructField("updated_ms", T.LongType()),
])

PURCHASE_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("amount", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_ms", T.LongType()),
])

MEMBER_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("updated_ms", T.LongType()),
])

# Fields shared by every captured table's image: enough to key and time a change.
KEY_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("updated_ms", T.LongType()),
    T.StructField("created_ms", T.LongType()),
])

# Topics of the captured tables.
PRODUCT_TOPIC = "lakesrc.shop.product"
PURCHASE_TOPIC = "lakesrc.shop.purchase"
MEMBER_TOPIC = "lakesrc.crm.member"

ROW_OPS = ("r", "c", "u", "d")

CORRUPT_FIELD = "_corrupt"


def envelope_fields(image_type: T.DataType) -> list[T.StructField]:
    """Envelope members; images are typed by ``image_type`` or kept as raw JSON text."""
    return [
        T.StructField("before", image_type),
        T.StructField("after", image_type),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ddl", T.StringType()),
        T.StructField("databaseName", T.StringType()),
    ]


def message_schema(image_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of one message: the bare envelope, the wrapped one under ``payload``,
    and a corrupt-record column that holds the text of values that are not a JSON object."""
    fields = envelope_fields(image_type)
    return T.StructType(fields + [
        T.StructField("payload", T.StructType(envelope_fields(image_type))),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ])
