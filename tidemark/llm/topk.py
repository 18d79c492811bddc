"""Exact top-k search by inner product: branch and bound over ball trees, one per shard.

Vectors are dealt into shards of a bounded size, queries into blocks. Every block first
searches one shard; the k-th best score it finds there is shared with all other shards,
which skip each ball whose upper bound lies below it.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ball_tree import BallTree, search
from tidemark.llm.common import row_key, stored, write_table
from tidemark.session import ship_package

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1_024
FOUND_SQL = "block long, query long, score long, vec_id long, file long, row long"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; missing ones at the end are zero."""
    out = np.zeros((len(column), width))
    lengths = np.asarray(column.value_lengths())
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _packed(rows: DataFrame, width: int, part_rows: int, with_tree: bool) -> DataFrame:
    """Rows dealt by a hash of their place into parts of about ``part_rows``: one row per part,
    with ids, row keys, vectors and the tree over them as one value."""
    parts = max(1, -(-rows.count() // part_rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending"), ("file", "ascending"), ("row", "ascending")]).combine_chunks()
        vectors = _matrix(table["vector"].chunk(0), width)
        value = pickle.dumps((table["vec_id"].to_pylist(), table["file"].to_numpy(), table["row"].to_numpy(),
                              vectors, BallTree(vectors) if with_tree else None))
        return pa.table({"part": [table["part"][0].as_py()], "value": pa.array([value], pa.binary())})

    return rows.withColumn("part", F.pmod(F.xxhash64("file", "row"), F.lit(parts))) \
        .groupBy("part").applyInArrow(pack, "part long, value binary")


def _search_pairs(k: int):
    """Search shards for blocks of queries: (block, queries, floors, shard) rows to matches."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block, queries, floors, shard = (c[i].as_py() for c in batch.columns)
                asked = pickle.loads(queries)[3]
                ids, files, rows, vectors, tree = pickle.loads(shard)
                floor = np.full(len(asked), -np.inf)
                for known in floors or []:
                    floor[known["query"]] = known["floor"]
                query, at, score = search(tree, vectors, asked, k, floor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), block)), pa.array(query, pa.int64()),
                     pa.array(score.tolist(), pa.int64()), pa.array([ids[a] for a in at.tolist()], pa.int64()),
                     pa.array(files[at]), pa.array(rows[at])],
                    names=["block", "query", "score", "vec_id", "file", "row"])
    return run


def top_inner_products(spark: SparkSession, table: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Components are turned into floor(``scale`` * x) first, so scores are whole numbers.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id. Rows whose
    vector is null or holds a null or non-finite component take no part; a shorter vector
    counts as filled with zeros; rows that repeat an id are matches like any other; a query
    never matches its own row; an empty table gives no rows. Scores must fit 64 bits.
    """
    ship_package(spark)
    table = stored(spark, table)
    key = row_key(table)
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col(vector_col).isNotNull() & ~bad).select(
        F.col(id_col).cast("long").alias("vec_id"), key["file"].alias("file"), key["row"].alias("row"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = write_table(spark, rows, "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    shards = write_table(spark, _packed(rows.drop("asks"), width, SHARD_ROWS, True), "shards")
    blocks = write_table(spark, _packed(rows.where("asks").drop("asks"), width, BLOCK_QUERIES, False), "query-blocks")
    blocks = blocks.select(F.col("part").alias("block"), F.col("value").alias("queries"))
    n_shards, n_blocks = shards.count(), blocks.count()
    home = F.pmod(F.col("block"), F.lit(max(1, n_shards)))

    # One more than asked for: a query's own row may be among them.
    first = blocks.withColumn("part", home).join(shards, "part").select(
        "block", "queries", F.lit(None).cast("array<struct<query:bigint,floor:bigint>>").alias("floors"), "value")
    first = write_table(spark, first.mapInArrow(_search_pairs(k + 1), FOUND_SQL), "first-matches")
    floors = first.groupBy("block", "query").agg(F.min("score").alias("floor"), F.count("*").alias("n")) \
        .where(F.col("n") == k + 1).groupBy("block").agg(F.collect_list(F.struct("query", "floor")).alias("floors"))
    pairs = shards.withColumn("block", F.explode(F.expr(f"sequence(0L, {max(0, n_blocks - 1)}L)"))) \
        .where(F.col("part") != home).join(blocks.join(floors, "block", "left"), "block") \
        .repartition("block", "part").select("block", "queries", "floors", "value")
    found = first.unionByName(pairs.mapInArrow(_search_pairs(k + 1), FOUND_SQL))

    def asked(batches):
        for batch in batches:
            for block, value in zip(*(c.to_pylist() for c in batch.columns)):
                ids, files, places, *_ = pickle.loads(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(files), pa.array(places)],
                    names=["block", "query", "query_id", "own_file", "own_row"])

    queries = blocks.mapInArrow(asked, "block long, query long, query_id long, own_file long, own_row long")
    others = found.join(queries, ["block", "query"]).where("file <> own_file or row <> own_row")
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id", "file", "row")
    return others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
