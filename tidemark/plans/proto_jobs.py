"""Protobuf payload jobs over ``proto_messages`` (one ``Reading`` message per row)
and ``proto_blobs`` (captured byte streams of length-prefixed messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import protobuf_schema as ps
from tidemark.operators import protobuf as pb
from tidemark.session import new_work_dir, ship_package
from tidemark.tables import read_table

READING = ps.descriptor_set_bytes(ps.reading_file_descriptor())
BASIC_READING = ps.descriptor_set_bytes(ps.basic_reading_file_descriptor())

SCALAR_FIELDS = ["name", "count", "score", "active", "flags", "delta", "ratio"]
NESTED_FIELDS = ["names", "level", "si_map", "is_map", "origin", "hops", "blob"]
ALL_FIELDS = ["name", "names", "count", "score", "active", "level", "si_map", "flags", "origin", "hops", "blob",
              "day", "at_ms", "delta", "ratio", "is_map"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "proto_messages")


def proto_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scalar columns of each payload; unset fields take proto3 defaults."""
    out = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=SCALAR_FIELDS)
    return out.select("msg_id", *SCALAR_FIELDS)


def proto_decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested messages, repeated fields, maps, enums and bytes as struct, array and map columns."""
    out = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=NESTED_FIELDS)
    return out.select("msg_id", *NESTED_FIELDS)


def proto_decode_dynamic(spark: SparkSession, data_dir: str, descriptor_set: bytes = READING) -> DataFrame:
    """Decoding with the schema taken at run time from a descriptor set."""
    desc = ps.message_descriptor(descriptor_set=descriptor_set)
    ps.spark_schema(desc)
    wanted = ["name", "count", "score", "flags", "level", "origin"]
    out = pb.decode(_messages(spark, data_dir), "payload", descriptor_set, keep=["msg_id"], fields=wanted)
    return out.select("msg_id", *wanted)


def proto_bad_records(spark: SparkSession, data_dir: str, policy: str = "null",
                      observation: Observation | None = None) -> DataFrame:
    """Status of every payload (ok, null or corrupt) under the error policy: ``null``
    reports every row, ``drop`` keeps the ok rows, ``fail`` stops at the first corrupt
    one. Counts per status reach ``observation`` when one is given."""
    out = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=[], on_error=policy,
                    observation=observation)
    if policy == "drop":
        out = out.where(F.col("_status") == pb.STATUS_OK)
    return out.select("msg_id", F.col("_status").alias("status"))


def proto_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and epoch milliseconds as DATE and TIMESTAMP, with the raw integers."""
    out = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=["day", "at_ms"])
    return out.select("msg_id", F.date_from_unix_date("day").alias("day"),
                      F.timestamp_millis("at_ms").alias("at_ts"),
                      F.col("day").alias("day_raw"), F.col("at_ms").alias("at_ms_raw"))


def proto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded rows with declared enum names, encoded again as Reading payloads."""
    rows = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=ALL_FIELDS)
    valid = rows.where((F.col("_status") == pb.STATUS_OK) & ~F.col("level").startswith("UNKNOWN_ENUM_VALUE_"))
    return pb.encode(valid, READING, keep=["msg_id"], column="payload")


def proto_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload as one JSON object of all fields; NULL or corrupt payloads give NULL."""
    rows = pb.decode(_messages(spark, data_dir), "payload", READING, keep=["msg_id"], fields=ALL_FIELDS)
    fields = [F.base64("blob").alias("blob") if f == "blob" else F.col(f) for f in ALL_FIELDS]
    js = F.when(F.col("_status") == pb.STATUS_OK, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
    return rows.select("msg_id", js.alias("json"))


def binary_frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-prefixed frames of every blob, the short tail marked incomplete."""
    ship_package(spark)
    return pb.split_frames(read_table(spark, data_dir, "proto_blobs"), "data", keep=["blob_id"])


def proto_frames_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete frames decoded with the basic message schema, written to a table.

    Short and corrupt frames are counted through ``observe`` and left out.
    """
    ship_package(spark)
    frames = pb.split_frames(read_table(spark, data_dir, "proto_blobs"), "data", keep=["blob_id"])
    short = Observation("short_frames")
    frames = frames.observe(short, F.count_if(~F.col("complete")).alias("short"))
    decoded_counts = Observation("decoded_frames")
    decoded = pb.decode(frames.where("complete"), "frame", BASIC_READING, keep=["blob_id", "frame_no"],
                        fields=["name", "names", "si_map"], observation=decoded_counts)
    path = new_work_dir(spark, "frames")
    decoded.where(F.col("_status") == pb.STATUS_OK).drop("_status").write.parquet(path)
    rejected = {"short": short.get["short"], "corrupt": decoded_counts.get[pb.STATUS_CORRUPT]}
    spark.createDataFrame([(rejected["short"], rejected["corrupt"])], "short bigint, corrupt bigint") \
        .write.parquet(f"{path}_rejected")
    return spark.read.parquet(path)
