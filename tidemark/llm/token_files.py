"""Token ids as flat binary files: one run of unsigned integers plus 64-bit document offsets.

Every partition of a range of document ids writes three files under names of its own:
``.ids`` (unsigned 16- or 32-bit, as the vocabulary needs), ``.offsets`` (where each
document starts, and the end) and ``.docs`` (the documents' ids). The manifest lists the
files that finished tasks wrote, in order, with the number of ids before each: prefix sums
over partitions turn a position in a file into one in the corpus. Readers map the files
into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_model, text_encoder
from tidemark.llm.common import Rows, texts
from tidemark.session import ship_package

MANIFEST = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()),
                      ("n_tokens", pa.int64())])
NULL_ID = np.iinfo(np.int64).min  # stands for a null document id in .docs files
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path behind a folder's address, local or remote."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def _read(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system can, else read."""
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      vocab_size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the files in ascending order of ids.

    Returns the manifest: file, first_doc, n_docs, n_tokens, base (ids in all files before).
    It has one row per written partition. A repeated task writes new files, and only those
    of the attempt that finished are listed. A null text counts as empty; null ids come
    first; repeated rows are written each; other columns are ignored.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(tokenizer_path))
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def write(batches):
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        name, docs_, ends = f"tokens-{uuid.uuid4().hex}", [], [0]
        encode = text_encoder(model.value)
        with fs.open_output_stream(f"{root}/{name}.ids") as out:
            for doc_id, text in texts(batches):
                ids = np.append(np.frombuffer(encode(text), "<u4"), end_id).astype(dtype)
                out.write(ids.tobytes())
                docs_.append(NULL_ID if doc_id is None else doc_id)
                ends.append(ends[-1] + len(ids))
        for suffix, values in (("offsets", ends), ("docs", docs_)):
            with fs.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(np.array(values, "<i8").tobytes())
        if docs_:
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "first_doc": docs_[0], "n_docs": len(docs_), "n_tokens": ends[-1]}], MANIFEST)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One row per partition, so the list stays as small as the list of the job's own tasks.
    files = sorted(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long").collect(),
                   key=lambda r: r.first_doc)
    bases = np.cumsum([0, *(r.n_tokens for r in files)]).tolist()
    return spark.createDataFrame([(*r, dtype, base) for r, base in zip(files, bases)],
                                 "file string, first_doc long, n_docs long, n_tokens long, dtype string, base long")


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files of a manifest back: doc_id, start (ids of all documents before),
    n_tokens, ids (little-endian unsigned 32-bit), one row per document."""
    ship_package(spark)

    def read(batches) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        out = Rows(DOCUMENT)
        for row in (r for b in batches for r in b.to_pylist()):
            ids = _read(fs, f"{root}/{row['file']}.ids", row["dtype"])
            offsets = _read(fs, f"{root}/{row['file']}.offsets", "<i8").tolist()
            for k, doc_id in enumerate(_read(fs, f"{root}/{row['file']}.docs", "<i8").tolist()):
                own = ids[offsets[k]:offsets[k + 1]].astype("<u4").tobytes()
                out.add(None if doc_id == NULL_ID else doc_id, row["base"] + offsets[k], len(own) // 4, own,
                        size=len(own))
                if out.full():
                    yield out.take()
        yield out.take()

    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
