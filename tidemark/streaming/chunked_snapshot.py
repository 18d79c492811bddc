"""Capture of a table that keeps changing: a snapshot read in parallel chunks, joined with the running log.

While a chunk is read the table changes, so its rows stand for different instants. The changes
logged between the start and the end of the read are folded into them, and the chunk then is the
table's part at its end, whenever each row was read. Changes from that end on follow as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc, change_table
from tidemark.operators.lake import path_exists
from tidemark.streaming.jobs import MESSAGE_SCHEMA, read_files, run_query
from tidemark.streaming.landings import each_message_once

Position = tuple[str, int]
BOUNDS = "struct<src_file: string, src_pos: bigint>"


def read_chunks(spark: SparkSession, chunks: Sequence[int], read: Callable[[int], DataFrame],
                log_end: Callable[[int], Position], path: str, parallel: int = 4) -> None:
    """Read the chunks of a table, ``parallel`` at a time, and keep each with the log's end before and after.

    ``read`` gives a chunk's rows: ``id``, the image's columns, and ``src_file`` and ``src_pos`` of the
    change that each row's state comes from. ``log_end`` tells where the log ends at the moment of the
    call. A chunk counts once it is written as a whole: after a stop only the others are read again.
    """
    def one(chunk: int) -> None:
        target = f"{path}/chunks/chunk={chunk}"
        if path_exists(spark, f"{path}/bounds/chunk={chunk}/_SUCCESS"):
            return
        start = log_end(chunk)
        read(chunk).write.mode("overwrite").parquet(target)
        bounds = spark.createDataFrame([(start, log_end(chunk))], f"start {BOUNDS}, end {BOUNDS}")
        bounds.write.mode("overwrite").parquet(f"{path}/bounds/chunk={chunk}")

    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(one, chunks))


def row_events(changes: DataFrame) -> DataFrame:
    """What each change did to one id: its op and after image. A change of the id is a 'd' of the old
    one and a 'c' of the new."""
    moved = F.col("before").isNotNull() & ~F.col("before.id").eqNullSafe(F.col("after.id"))
    rows = cdc.expand_changelog(changes.withColumn("moved", (F.col("op") == "u") & moved), mode="upsert")
    op = F.when(F.col("kind") == cdc.DELETE, "d").when(F.col("moved"), "c").otherwise(F.col("op"))
    return rows.select(op.alias("op"), "kind", "kind_rank", "src_file", "src_pos", "image.*")


def follow_log(spark: SparkSession, source: str, topic: str, image: T.StructType, path: str, checkpoint: str,
               max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
    """Stream the table's changes into ``path``, each message once. It may run before, while and after
    the chunks are read, and resumes from its checkpoint."""
    log = read_files(spark, source, MESSAGE_SCHEMA, max_files_per_trigger).where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.row_changes(batch, image).select("op", "before", "after", "src_file", "src_pos")
        change_table.append(spark, row_events(changes), f"{path}/log", batch_id)

    run_query(log.writeStream.foreachBatch(each_message_once(write, f"{checkpoint}-messages"))
              .option("checkpointLocation", checkpoint).start(), stop_after_batches)


def snapshot_then_changes(spark: SparkSession, path: str, chunk_of: Column) -> DataFrame:
    """The rows present at their chunk's end, with op 'r', and every change from that end on.

    ``chunk_of`` gives the chunk of an id. Changes of chunks that aren't read yet are left out, as are
    those before a chunk's start, which its rows hold already. Images of deletes are the ones before.
    """
    bounds = spark.read.parquet(f"{path}/bounds")
    at = F.struct("src_file", "src_pos")
    log = change_table.changes_of(spark, f"{path}/log").drop("version").withColumn("chunk", chunk_of).join(bounds, "chunk")
    during = log.where((at >= F.col("start")) & (at < F.col("end"))).drop("start", "end", "chunk")
    read = spark.read.parquet(f"{path}/chunks").drop("chunk").withColumns(
        {"op": F.lit("r"), "kind": F.lit(cdc.INSERT), "kind_rank": F.lit(2)})
    present = cdc.materialize(read.unionByName(during), ["id"]).withColumn("op", F.lit("r"))
    return present.unionByName(log.where(at >= F.col("end")).drop("start", "end", "chunk")).drop("kind", "kind_rank")
