"""SentencePiece encoding that keeps, for every piece, the bytes of the original text behind it.

Normalisation replaces the longest prefix that the model's compiled character map knows and
records, for each byte it writes, where its source began. The library finds the pieces; their
lengths place them in the normalised text, and the record leads back to the original.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_model
from tidemark.llm.common import texts
from tidemark.session import ship_package

SPACE = "▁".encode()
BATCH_BYTES = 4 << 20


class CharacterMap:
    """A model's compiled character map: a double-array trie of prefixes and the text that replaces each."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """The length of the longest known prefix of ``data`` from ``at``, and its replacement."""
        def child(node: int, unit: int) -> int:
            return node ^ (unit >> 10 << ((unit & 1 << 9) >> 6))

        found, node = None, child(0, self.units[0])
        for k in range(at, len(data)):
            node ^= data[k]
            unit = self.units[node]
            if unit & 0x800000FF != data[k]:
                break
            node = child(node, unit)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = k + 1 - at, self.replacements[begin:self.replacements.index(b"\0", begin)]
        return found


def _character_length(lead: int) -> int:
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Normalizer:
    """Normalises text as a model asks and records the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.space = SPACE if spec.escape_whitespaces else b" "

    def sources(self, data: bytes) -> np.ndarray:
        """For each byte of the normalised text, and for its end, the source byte it comes from."""
        return self.normalize(data)[1] if self.map or self.trim else self._plain(data)

    def _plain(self, data: bytes) -> np.ndarray:
        """Without a map only blanks change: each byte belongs to the character it lies in."""
        if not data:
            return np.zeros(1, np.int32)
        source = np.frombuffer(data, np.uint8)
        places = np.arange(len(source), dtype=np.int32)
        begins = np.maximum.accumulate(np.where(source & 0xC0 != 0x80, places, 0))
        begins = np.repeat(begins, np.where(source == 0x20, len(self.space), 1))
        lead = np.zeros(len(self.space) if self.prefix else 0, np.int32)
        return np.concatenate([lead, begins, np.array([len(source)], np.int32)])

    def normalize(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and its sources."""
        parts: list[tuple[bytes, int]] = []
        at, after_space = 0, self.trim
        while at < len(data):
            length, new = self.map and self.map.longest_prefix(data, at) or (_character_length(data[at]), None)
            new = data[at:at + length] if new is None else new
            if after_space and self.trim:
                new = new.lstrip(b" ")
            if new:
                parts.append((new, at))
                after_space = new.endswith(b" ")
            at += length
        end = len(data)
        while self.trim and parts and parts[-1][0].endswith(b" "):
            last, end = parts.pop()
            if last := last.rstrip(b" "):
                parts.append((last, end))
                break
        if parts and self.prefix:
            parts.insert(0, (b" ", parts[0][1] if self.trim else 0))
        escaped = [(new.replace(b" ", self.space), begin) for new, begin in parts]
        return (b"".join(new for new, _ in escaped),
                np.array([*(begin for new, begin in escaped for _ in new), end if parts else len(data)], np.int32))


class PieceEncoder:
    """A model with its normaliser and the length of every piece in normalised bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with pieces defined by users are not supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        self.unknown = self.library.unk_id()
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL else len(p.piece.encode())
                                 for p in proto.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
        """Ids with the end id, the first source byte of each piece and the one after it, and the decoded text."""
        ids = self.library.encode(text, add_eos=True)
        decoded = self.library.decode(ids)
        ids = np.array(ids, np.int32)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as the text it stands for
            pieces = self.library.encode(text, out_type=str, add_eos=True)
            lengths = np.where(ids == self.unknown, [len(p.encode()) for p in pieces], lengths)
        sources = self.normalizer.sources(text.encode())
        ends = np.minimum(np.cumsum(lengths), len(sources) - 1)
        return ids, sources[np.concatenate([[0], ends[:-1]])], sources[ends], decoded


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker and model, kept across tasks."""
    return PieceEncoder(model)


def encode_pieces(spark: SparkSession, docs: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every whole text with an end id, and decode it again.

    Returns one row per document: doc_id, ids, begins and ends (the bytes of the original
    text behind each piece), decoded. A null text counts as empty and has only the end id;
    repeated rows and null ids are encoded each; other columns are ignored.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(model_path))

    def encode(batches) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model.value)
        rows, size = [], 0

        def batch():
            doc_ids, ids, begins, ends, decoded = zip(*rows)
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c), pa.int32()))
                     for c in (ids, begins, ends)]
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *lists, pa.array(decoded, pa.string())],
                                              names=["doc_id", "ids", "begins", "ends", "decoded"])
        for doc_id, text in texts(batches):
            rows.append((doc_id, *encoder.encode(text)))
            size += len(text)
            if size >= BATCH_BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string")
