"""Exact deduplication by deterministic block naming.

A text, freed of white space, is cut into blocks of a fixed size. All distinct blocks are
sorted and numbered, so that two blocks have one name only if they are equal. Adjacent names
are then paired and the pairs named in the same way, until each document has one name. Two
documents with the same number of rounds and the same name are equal, with no reliance on a
hash: where two blocks share a hash, their own bytes tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import row_key, stored, write_table

BLOCK_BYTES = 8192
BLANKS = " \t\n\x0b\f\r"
MOST_TIES_BROADCAST = 10_000


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def blocks_of(data: Column, size: int) -> Column:
    """The blocks of binary ``data`` in order; empty data is one empty block."""
    last = F.greatest(F.ceil(F.octet_length(data) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _name_blocks(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """hash, tie, name for every distinct block; blocks with equal hashes are sorted and told
    apart by ``tie``, and only these keep their bytes. Copies are combined before the shuffle."""
    sets = blocks.groupBy("hash").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    named = sets.select("hash", F.posexplode("blocks").alias("tie", "block"), F.size("blocks").alias("n"))
    return write_table(spark, named.sortWithinPartitions("hash", "tie").select(
        "hash", "tie", F.monotonically_increasing_id().alias("name"), F.when(F.col("n") > 1, F.col("block")).alias("block")),
        "block-names")


def _name_pairs(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """A name for every distinct pair of names."""
    return write_table(spark, pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                       .withColumn("name", F.monotonically_increasing_id()), "pair-names")


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES, block_hash=F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per document: row_key, doc_id, keep_id, group_size, kept, text_sha256
    (of the text without white space). Of a group, the row with the most characters in its
    original text stays, then the one with the smallest id; a null id comes last, and of
    repeated rows one stays. A null text counts as empty; other columns are ignored; an
    empty table gives no rows.
    """
    docs = stored(spark, docs)
    compact = without_blanks(F.col(text_col))
    rows = docs.select(row_key(docs).alias("row_key"), F.col(id_col).alias("doc_id"),
                       F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"), compact.alias("text"))
    blocks = rows.select("row_key", "doc_id", "chars", F.sha2("text", 256).alias("sha"),
                         F.posexplode(blocks_of(F.encode("text", "UTF-8"), block_bytes)).alias("place", "block"),
                         F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).alias("n")) \
        .withColumn("hash", block_hash("block"))
    names = _name_blocks(spark, blocks.select("hash", "block"))

    ties = names.where("block is not null").select("hash", "block", "tie")
    known = F.broadcast(ties) if ties.count() <= MOST_TIES_BROADCAST else ties
    placed = write_table(spark, blocks.join(known, ["hash", "block"], "left").select(
        "row_key", "doc_id", "chars", "sha", "place", "n", "hash", F.coalesce("tie", F.lit(0)).alias("tie")), "blocks")
    active = placed.join(names.select("hash", "tie", "name"), ["hash", "tie"]) \
        .select("row_key", "place", "n", "name")

    longest, rounds, named = placed.agg(F.max("n")).first()[0] or 1, 0, []
    while True:
        named.append(active.where("n = 1").select("row_key", F.lit(rounds).alias("round"), "name"))
        if longest <= 1:
            break
        even = F.col("place") % 2 == 0
        pairs = active.where("n > 1").groupBy("row_key", F.expr("place div 2").alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            F.ceil(F.max("n") / 2).alias("n"))
        pairs = write_table(spark, pairs, "pairs")
        active = pairs.join(_name_pairs(spark, pairs), ["left", "right"]).select("row_key", "place", "n", "name")
        longest, rounds = -(-longest // 2), rounds + 1

    identity = named[0]
    for more in named[1:]:
        identity = identity.unionByName(more)
    facts = placed.where("place = 0").select("row_key", "doc_id", "chars", "sha")
    identified = write_table(spark, facts.join(identity, "row_key"), "identities")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best")
    groups = identified.groupBy("round", "name").agg(F.count("*").alias("group_size"), best)
    return identified.join(groups, ["round", "name"]).select(
        "row_key", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("best.row_key")).alias("kept"), F.col("sha").alias("text_sha256"))
