"""Packing of token ids into sequences of one length, online and in bounded space.

Each partition keeps a fixed number of open windows. A piece goes to the window it fits
best; when it fits none, the fullest window takes as much as it has room for and is
emitted. What stays open at the end is merged, first in its partition, then across
partitions in rounds, so that the whole corpus leaves at most one sequence unfilled.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_model, text_encoder
from tidemark.llm.common import Rows, texts, write_table
from tidemark.session import ship_package

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.bool_())])
PIECE_SQL = ("doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, filled boolean")
ID_BYTES = 4
WINDOWS_PER_MERGE = 256


@dataclasses.dataclass
class Piece:
    """Consecutive ids of one document; ``start`` counts the document's ids before them."""
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (dataclasses.replace(self, ids=self.ids[:n * ID_BYTES]),
                dataclasses.replace(self, start=self.start + n, ids=self.ids[n * ID_BYTES:]))


class Packer:
    """Places pieces into at most ``max_open`` windows of ``length`` ids."""

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.open: list[tuple[int, list[Piece]]] = []  # (room left, pieces)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one piece; yields every window that this fills."""
        while len(piece) >= self.length:
            head, piece = piece.cut(self.length)
            yield [head]
        while len(piece):
            fits = [k for k, (room, _) in enumerate(self.open) if room >= len(piece)]
            if fits:
                best = min(fits, key=lambda k: self.open[k][0])
            elif len(self.open) < self.max_open:
                self.open.append((self.length, []))
                best = len(self.open) - 1
            else:
                best = min(range(len(self.open)), key=lambda k: self.open[k][0])
            room, window = self.open[best]
            head, piece = piece.cut(min(room, len(piece)))
            window.append(head)
            self.open[best] = (room - len(head), window)
            if room == len(head):
                del self.open[best]
                yield window

    def merge(self) -> Iterator[list[Piece]]:
        """Join the windows still open: yields filled ones and last, if any, the unfilled rest."""
        rest = [p for _, window in sorted(self.open, key=lambda w: w[0]) for p in window]
        single = Packer(self.length, 1)
        for piece in rest:
            yield from single.add(piece)
        self.open = []
        for _, window in single.open:
            yield window


def _pack(pieces: Iterator[Piece], length: int, max_open: int, round_no: int) -> Iterator[pa.RecordBatch]:
    """Pack one partition's pieces. Sequence ids hold the round and partition, so a repeated task gives the same."""
    packer, out = Packer(length, max_open), Rows(PIECE)
    sequence = (round_no << 52) + (TaskContext.get().partitionId() << 30)

    def windows():
        for piece in pieces:
            yield from packer.add(piece)
        yield from packer.merge()

    for window in windows():
        offset, filled = 0, sum(map(len, window)) == length
        for p in window:
            out.add(p.doc_id, p.start, p.doc_tokens, p.ids, sequence, offset, filled, size=len(p.ids))
            offset += len(p)
        sequence += 1
        if out.full():
            yield out.take()
    yield out.take()


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048,
                   max_open: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack the ids into sequences of ``length``.

    Returns one row per piece: doc_id, start (its document's ids before it), doc_tokens,
    ids (little-endian unsigned 32-bit), sequence_id, offset in the sequence, filled. Only
    one sequence of the whole result can be unfilled; readers pad it. A null text counts as
    empty and still gives its end id; repeated rows are packed each; a null id stays null;
    other columns are ignored; an empty table gives no pieces.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(tokenizer_path))
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode_and_pack(batches):
        def pieces():
            encode = text_encoder(model.value)
            for doc_id, text in texts(batches):
                ids = encode(text) + end
                yield Piece(doc_id, 0, len(ids) // ID_BYTES, ids)
        return _pack(pieces(), length, max_open, 0)

    def repack(round_no):
        def run(batches):
            rows = (r for b in batches for r in b.to_pylist())
            return _pack((Piece(r["doc_id"], r["start"], r["doc_tokens"], r["ids"]) for r in rows),
                         length, max_open, round_no)
        return run

    packed = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode_and_pack, PIECE_SQL)
    packed = write_table(spark, packed, "packed")
    result, rest, round_no = packed.where("filled"), packed.where("not filled"), 0
    while (unfilled := rest.select("sequence_id").distinct().count()) > 1:
        round_no += 1
        rest = rest.repartition(-(-unfilled // WINDOWS_PER_MERGE))
        merged = write_table(spark, rest.mapInArrow(repack(round_no), PIECE_SQL), "packed-rest")
        result, rest = result.unionByName(merged.where("filled")), merged.where("not filled")
    return result.unionByName(rest)
