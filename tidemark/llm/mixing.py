"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place between 0 and 2^60, the hash of its id and text. A source
gives the mix all documents below a threshold, besides whole repeats. Histograms of words by
source and leading bits of the place show in which bucket the threshold lies; only that
bucket's documents are looked at again, by their next bits, until one document is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import write_table
from tidemark.operators.numbering import numbered
from tidemark.session import ship_package

BITS, DIGITS = 12, 5  # a place is read as five digits of 12 bits; so is the tie-break
PLACES = ("place", "tie")


def _with_size(batches) -> Iterator[pa.RecordBatch]:
    """Replace each text, the last column, by its number of words: runs without ASCII white space."""
    for batch in batches:
        words = [len((text.as_py() or b"").split()) for text in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(words, pa.int64())],
                                         [*batch.schema.names[:-1], "size"])


def _digit(level: int) -> tuple[str, int, Column]:
    """The column that a level of refinement reads, the bits right of its digit, and the digit."""
    name, shift = PLACES[level // DIGITS], BITS * (DIGITS - 1 - level % DIGITS)
    return name, shift, F.shiftright(name, shift).bitwiseAND(F.lit((1 << BITS) - 1))


def source_targets(spark: SparkSession, sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: int) -> DataFrame:
    """(source, source_size, target): ``share`` times all words, dealt to the sources by weight.

    Weights repeat over the sources in code-point order, null last. A source gives at most
    ``max_repeats`` times its size; what it can't give is dealt to the others again.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(spark, sums, [F.col("source").asc_nulls_last()], "rank", write_table)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_repeats)
    total = share * (sums.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source, or is the last
        is_full = most <= weight * level
        now, given, open_weight = ranked.agg(
            F.count_if(is_full), F.sum(F.when(is_full, most).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(weight))).first()
        if now == full or not open_weight:
            break
        full, level = now, (total - given) / open_weight
    return ranked.select("source", "source_size", F.least(most, weight * level).alias("target"))


def _thresholds(spark: SparkSession, docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, until_place, until_tie): the documents before this point have about ``budget`` words."""
    wanted = budgets.where("budget > 0").select("source", "budget", F.lit(0).cast("long").alias("until_place"),
                                                F.lit(0).cast("long").alias("until_tie"))
    settled = wanted.limit(0).drop("budget")
    for level in range(len(PLACES) * DIGITS):
        name, shift, digit = _digit(level)
        # At most 4096 buckets of a source, however many documents it has.
        sums = docs.groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("digit"))
        left = F.col("budget") - (F.col("until") - F.col("words"))
        at = (sums.withColumn("until", running).alias("h").join(wanted.alias("w"), F.expr("h.source <=> w.source"))
              .where((left >= 0) & (F.col("until") > F.col("budget")))
              .select("w.source", left.alias("budget"), "digit", "words", "docs", "until_place", "until_tie"))
        at = write_table(spark, at, "mix-boundary")
        last = (F.col("docs") == 1) | F.lit(level == len(PLACES) * DIGITS - 1)
        start = F.col(f"until_{name}") + F.shiftleft(F.col("digit").cast("long"), shift)
        nearer_with = (2 * F.col("budget") > F.col("words")).cast("long")
        settled = settled.unionByName(at.where(last).withColumn(
            f"until_{name}", start + F.shiftleft(nearer_with, shift)).select(*settled.columns))
        wanted = at.where(~last).withColumn(f"until_{name}", start).drop("words", "docs")
        if wanted.isEmpty():
            break
        inside = wanted.select(F.col("source").alias("_source"), F.col("digit").alias("_digit"))
        wanted = wanted.drop("digit")
        docs = write_table(spark, docs.join(inside, docs["source"].eqNullSafe(F.col("_source")) & (digit == F.col("_digit")))
                           .select(*docs.columns), "mix-inside")
    return settled


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float], share: float, max_repeats: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mix of ``share`` times all words, with sources by weight.

    Returns one row per document: doc_id, source, size (words), source_size, target (words that
    its source should give), copies (how often the mix takes the document). What a source gives
    misses its target by at most half of one document. The choice hangs on ids and texts alone, so
    reruns agree, also over other files. A null text has no words; null sources are one source;
    of rows that repeat an id and text any may be the ones taken; other columns are ignored; an
    empty table gives an empty result.
    """
    ship_package(spark)
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 4)
    tie = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 4)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), place.alias("place"),
                       tie.alias("tie"), F.col(text_col).cast("binary").alias("size"))
    sizes = write_table(spark, rows.mapInArrow(_with_size, T.StructType([*rows.schema[:-1], T.StructField("size", T.LongType())])),
                        "mix-sizes")
    targets = source_targets(spark, sizes, weights, share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = write_table(spark, targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    until = _thresholds(spark, sizes, budgets)
    plan = write_table(spark, budgets.alias("b").join(until.alias("u"), F.expr("b.source <=> u.source"), "left").select(
        F.col("b.source").alias("_source"), "source_size", "target", "whole",
        *[F.coalesce(f"until_{p}", F.lit(0)).alias(f"until_{p}") for p in PLACES]), "mix-plan")
    before = F.struct("place", "tie") < F.struct("until_place", "until_tie")
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["_source"])).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + before.cast("long")).alias("copies"))
