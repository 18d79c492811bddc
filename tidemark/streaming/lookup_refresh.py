"""Stream enrichment from a dimension that changes while the stream runs.

The dimension is loaded in the driver's ``foreachBatch`` callback, persisted,
and reused by later micro-batches until it is ``ttl_seconds`` old; then it is
loaded again. A row therefore sees the dimension as it was at most one TTL
before its batch, and later reloads never revise rows already written. Each
batch reports its lookups and hits through ``observe``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import change_table
from tidemark.operators.lookup import lookup
from tidemark.streaming.jobs import run_query


class DimensionCache:
    """A dimension DataFrame reloaded once it is older than ``ttl_seconds``.
    Caching is off (reload every batch) unless the TTL is positive."""

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float, clock: Callable[[], float] = time.time):
        self.load, self.ttl, self.clock = load, ttl_seconds, clock
        self.frame: DataFrame | None = None
        self.loaded_at: float | None = None
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self.frame is None or self.ttl <= 0 or now - self.loaded_at >= self.ttl:
            if self.frame is not None:
                self.frame.unpersist()
            self.frame = self.load().persist()
            self.loaded_at = now
            self.loads += 1
        return self.frame


def enrich_stream(spark: SparkSession, facts: DataFrame, cache: DimensionCache, fact_key: Column, dim_key: str,
                  hit_column: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  interval: str | None = None, stop_after_batches: int | None = None,
                  metrics: list | None = None) -> None:
    """Left-join each micro-batch of ``facts`` to the cached dimension and hand the
    result to ``sink(df, batch_id)``. ``hit_column`` is a dimension column that is
    non-NULL on a hit; per-batch ``(batch_id, lookups, hits)`` are appended to
    ``metrics`` when a list is given."""
    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = lookup(batch, cache.get(), fact_key, dim_key)
        obs = Observation(f"lookup_{batch_id}")
        observed = enriched.observe(obs, F.count(F.lit(1)).alias("lookups"),
                                    F.count(F.col(hit_column)).alias("hits"))
        sink(observed, batch_id)
        if metrics is not None:
            m = obs.get
            metrics.append((batch_id, m["lookups"], m["hits"]))

    writer = facts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    run_query(writer.start(), stop_after_batches)


def enrich_from_growing_store(spark: SparkSession, facts: DataFrame, writes: str, table: str, checkpoint: str,
                              as_of: Callable[[DataFrame, DataFrame], DataFrame], hit_column: str,
                              stop_after_batches: int | None = None) -> None:
    """Enrich landed files of ``facts`` from a store whose write log, the Parquet folder ``writes``, goes on growing.

    Every trigger lists the log anew, and ``as_of(batch, log)`` looks each row up in the store of its own
    time, so writes made after the start are seen and those made later than a row aren't. Rows are
    appended to the merge-on-read table ``table`` under the trigger's number: a trigger repeated after a
    stop adds none. Its lookups and hits go to ``<table>/hits``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"hits_{batch_id}")
        rows = as_of(batch, spark.read.parquet(writes)).observe(
            seen, F.count(F.lit(1)).alias("lookups"), F.count(F.col(hit_column)).alias("hits"))
        if change_table.append(spark, rows, table, batch_id):
            spark.createDataFrame([(batch_id, seen.get["lookups"], seen.get["hits"])], "batch long, lookups long, hits long") \
                .coalesce(1).write.mode("overwrite").parquet(f"{table}/hits/batch_id={batch_id}")

    run_query(facts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start(), stop_after_batches)
