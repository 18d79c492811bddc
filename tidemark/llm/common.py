"""Helpers shared by the corpus operators: row identity, written intermediates, row batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

# While a table is written: drop its shuffle files at the end, and pass whole texts to Python
# in batches of few rows, as thousands of long ones would fill a worker's memory.
WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
              "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only tasks of the current step. The
    shuffle files behind the rows are dropped as soon as the table stands.
    """
    path = new_work_dir(spark, label)
    before = {key: spark.conf.get(key) for key in WRITE_CONF}
    for key, value in WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """The file and the position in it that a row was read from: it tells rows apart even
    where ids are null or repeated, and stays the same however often a scan is repeated."""
    meta = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(meta["file_path"]).alias("file"), meta["row_index"].alias("row"))


def stored(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is read from files that give row positions, else a written copy."""
    try:
        docs.select(row_key(docs))
        return docs
    except AnalysisException:
        return write_table(spark, docs, "documents")


def without_rows(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``row_key`` is in ``dropped``; all columns stay as they are."""
    gone = write_table(spark, dropped.select("row_key.file", "row_key.row"), "dropped-rows")
    key = row_key(docs)
    return docs.join(gone, (key["file"] == gone["file"]) & (key["row"] == gone["row"]), "left_anti")


def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, text) pairs from batches whose first two columns are id and text; null text is empty."""
    for batch in batches:
        ids, column = batch.column(0).to_pylist(), batch.column(1)
        for k, doc_id in enumerate(ids):
            yield doc_id, column[k].as_py() or ""


class Rows:
    """Collects result rows and hands them out as record batches of a bounded size."""

    def __init__(self, schema: pa.Schema, max_bytes: int = 8 << 20, max_rows: int = 20_000):
        self.schema, self.max_bytes, self.max_rows = schema, max_bytes, max_rows
        self._clear()

    def _clear(self):
        self.columns, self.rows, self.bytes = [[] for _ in self.schema], 0, 0

    def add(self, *values, size: int = 0) -> None:
        for column, value in zip(self.columns, values, strict=True):
            column.append(value)
        self.rows += 1
        self.bytes += size

    def full(self) -> bool:
        return self.rows >= self.max_rows or self.bytes >= self.max_bytes

    def take(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(self.columns, self.schema, strict=True)], schema=self.schema)
        self._clear()
        return batch
