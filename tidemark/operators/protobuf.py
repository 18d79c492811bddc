"""Protobuf payload columns: decoding, encoding and length-prefixed framing.

The wire codec runs inside ``mapInArrow``: each task decodes an Arrow batch of
payloads with the ``protobuf`` library and returns typed Arrow columns, so the
Python step sees whole batches and Spark partitions the work. Only the payload
column and the carried key columns enter the Python step; select before
decoding so Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

import pyarrow as pa
from google.protobuf.descriptor import FieldDescriptor
from google.protobuf.message import DecodeError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions import protobuf_schema as ps

STATUS_OK, STATUS_NULL, STATUS_CORRUPT = "ok", "null", "corrupt"
BATCH_ROWS, BATCH_BYTES = 2000, 4 << 20  # what a Python step holds as plain values at a time


def _wrap32(v: int) -> int:
    return v - (1 << 32) if v >= (1 << 31) else v


def _wrap64(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _value(f: FieldDescriptor, v):
    t = f.type
    if t == FieldDescriptor.TYPE_ENUM:
        ev = f.enum_type.values_by_number.get(v)
        return ev.name if ev is not None else f"UNKNOWN_ENUM_VALUE_{f.enum_type.name}_{v}"
    if t in (FieldDescriptor.TYPE_UINT32, FieldDescriptor.TYPE_FIXED32):
        return _wrap32(v)
    if t in (FieldDescriptor.TYPE_UINT64, FieldDescriptor.TYPE_FIXED64):
        return _wrap64(v)
    if t in (FieldDescriptor.TYPE_MESSAGE, FieldDescriptor.TYPE_GROUP):
        return to_python(v)
    if t == FieldDescriptor.TYPE_BYTES:
        return bytes(v)
    return v


def decimal_bytes(value: Decimal) -> bytes:
    """A decimal as its unscaled integer: two's complement, big-endian, fewest bytes."""
    sign, digits, _ = value.as_tuple()
    n = int("".join(map(str, digits))) * (-1 if sign else 1)
    return n.to_bytes((n + (n < 0)).bit_length() // 8 + 1, "big", signed=True)


def decimal_of(data: bytes, scale: int) -> Decimal | None:
    """The decimal that ``decimal_bytes`` wrote; an unset field (no bytes) is NULL."""
    if not data:
        return None
    n = int.from_bytes(data, "big", signed=True)
    return Decimal((int(n < 0), tuple(map(int, str(abs(n)))), -scale))


def to_python(msg, names: Sequence[str] | None = None) -> dict:
    """A decoded message, or the named fields of it, as plain values: unset scalars take proto3
    defaults, an unset message field is a struct of defaults, maps are lists of (key, value) pairs."""
    out = {}
    known = msg.DESCRIPTOR.fields_by_name
    for f in msg.DESCRIPTOR.fields if names is None else [known[n] for n in names]:
        v = getattr(msg, f.name)
        if ps._is_map(f):
            vf = f.message_type.fields_by_name["value"]
            kf = f.message_type.fields_by_name["key"]
            out[f.name] = [(_value(kf, k), _value(vf, v[k])) for k in v]
        elif ps._is_repeated(f):
            out[f.name] = [_value(f, x) for x in v]
        else:
            out[f.name] = _value(f, v)
    return out


def decode_bytes(cls, data: bytes | None, names: Sequence[str] | None = None) -> tuple[str, dict | None]:
    """(status, values) of one payload: ``null``, ``corrupt`` or ``ok``."""
    if data is None:
        return STATUS_NULL, None
    msg = cls()
    try:
        msg.ParseFromString(bytes(data))
    except (DecodeError, ValueError, RuntimeError):
        return STATUS_CORRUPT, None
    return STATUS_OK, to_python(msg, names)


def decode(df: DataFrame, column: str, descriptor_set: bytes, keep: Sequence[str] = (),
           fields: Sequence[str] | None = None, on_error: str = "null",
           observation: Observation | None = None, decimals: Mapping[str, int] | None = None) -> DataFrame:
    """Decode a binary Protobuf column into typed columns, one output row per input row.

    ``descriptor_set`` is a serialized descriptor set; its first message is the
    schema. ``fields`` picks output fields (all by default). Adds ``_status``.
    ``on_error``: ``null`` gives NULL columns for corrupt payloads, ``drop`` removes
    those rows, ``fail`` stops the job at the first one. A NULL payload gives NULLs
    and never fails. ``decimals`` maps bytes fields that hold a decimal to its scale. An ``observation`` receives the counts ``ok``, ``null`` and
    ``corrupt`` once an action has run.
    """
    if on_error not in ("null", "drop", "fail"):
        raise ValueError("on_error is 'null', 'drop' or 'fail'")
    desc = ps.message_descriptor(descriptor_set=descriptor_set)
    full = ps.spark_schema(desc)
    names = list(fields) if fields is not None else [f.name for f in full.fields]
    scales = dict(decimals or {})
    value_fields = [T.StructField(n, T.DecimalType(38, scales[n])) if n in scales else full[n] for n in names]
    key_fields = [df.schema[k] for k in keep]
    out_schema = T.StructType(key_fields + value_fields + [T.StructField("_status", T.StringType())])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls = ps.message_class(ps.message_descriptor(descriptor_set=descriptor_set))
        for batch in (b.slice(start, BATCH_ROWS) for b in batches for start in range(0, b.num_rows, BATCH_ROWS)):
            cols = {n: [] for n in names}
            statuses = []
            for data in batch.column(column).to_pylist():
                status, values = decode_bytes(cls, data, names)
                if status == STATUS_CORRUPT and on_error == "fail":
                    raise ValueError("corrupt Protobuf payload")
                statuses.append(status)
                if values is not None:
                    values.update((n, decimal_of(values[n], scale)) for n, scale in scales.items())
                for n in names:
                    cols[n].append(values[n] if values is not None else None)
            arrays = [batch.column(k) for k in keep]
            arrays += [pa.array(cols[n], type=arrow_schema.field(n).type) for n in names]
            arrays.append(pa.array(statuses, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    out = df.select(*dict.fromkeys([*keep, column])).mapInArrow(run, out_schema)
    if observation is not None:
        out = out.observe(observation, *[F.count_if(F.col("_status") == s).alias(s)
                                         for s in (STATUS_OK, STATUS_NULL, STATUS_CORRUPT)])
    if on_error == "drop":
        out = out.where(F.col("_status") != STATUS_CORRUPT)
    return out


def encode(df: DataFrame, descriptor_set: bytes, keep: Sequence[str] = (), column: str = "payload") -> DataFrame:
    """Encode rows whose columns are named like the message's fields into a binary
    Protobuf column. Enum values are given by name; an undeclared name fails the job."""
    desc = ps.message_descriptor(descriptor_set=descriptor_set)
    present = [f.name for f in desc.fields if f.name in df.columns]
    out_schema = T.StructType([df.schema[k] for k in keep] + [T.StructField(column, T.BinaryType())])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = ps.message_descriptor(descriptor_set=descriptor_set)
        cls = ps.message_class(d)
        for batch in batches:
            rows = batch.select(present).to_pylist()
            payloads = [None if all(v is None for v in r.values()) else from_python(cls(), r).SerializeToString()
                        for r in rows]
            arrays = [batch.column(k) for k in keep] + [pa.array(payloads, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*dict.fromkeys(list(keep) + present)).mapInArrow(run, out_schema)


def _unwrap_unsigned(f: FieldDescriptor, v):
    if f.type in (FieldDescriptor.TYPE_UINT32, FieldDescriptor.TYPE_FIXED32) and v < 0:
        return v + (1 << 32)
    if f.type in (FieldDescriptor.TYPE_UINT64, FieldDescriptor.TYPE_FIXED64) and v < 0:
        return v + (1 << 64)
    return v


def _scalar_in(f: FieldDescriptor, v):
    if f.type == FieldDescriptor.TYPE_ENUM:
        ev = f.enum_type.values_by_name.get(v)
        if ev is None:
            raise ValueError(f"undeclared name {v!r} of enum {f.enum_type.name}")
        return ev.number
    return decimal_bytes(v) if isinstance(v, Decimal) else _unwrap_unsigned(f, v)


def from_python(msg, values: dict):
    """Fill a message from plain values (the inverse of ``to_python``)."""
    for f in msg.DESCRIPTOR.fields:
        v = values.get(f.name)
        if v is None:
            continue
        if ps._is_map(f):
            kf, vf = f.message_type.fields_by_name["key"], f.message_type.fields_by_name["value"]
            target = getattr(msg, f.name)
            items = v.items() if isinstance(v, dict) else v
            for k, x in items:
                if vf.type == FieldDescriptor.TYPE_MESSAGE:
                    from_python(target[_scalar_in(kf, k)], x)
                else:
                    target[_scalar_in(kf, k)] = _scalar_in(vf, x)
        elif ps._is_repeated(f):
            target = getattr(msg, f.name)
            for x in v:
                if f.type == FieldDescriptor.TYPE_MESSAGE:
                    from_python(target.add(), x)
                else:
                    target.append(_scalar_in(f, x))
        elif f.type == FieldDescriptor.TYPE_MESSAGE:
            from_python(getattr(msg, f.name), v)
        else:
            setattr(msg, f.name, _scalar_in(f, v))
    return msg


def split_frames(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cut byte blobs into length-prefixed frames: a base-128 varint length, then that
    many bytes, repeated to the end. One row per frame: ``frame_no`` (0-based),
    ``frame`` (bytes after the prefix) and ``complete``. A tail that ends inside a
    prefix or before the announced length is one last row with ``complete`` false
    and every byte from its start. Empty or NULL data gives no rows."""
    out_schema = T.StructType([df.schema[k] for k in keep] + [
        T.StructField("frame_no", T.IntegerType()), T.StructField("frame", T.BinaryType()),
        T.StructField("complete", T.BooleanType())])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from frame_batches(batch, column, keep, arrow_schema)

    return df.select(*keep, column).mapInArrow(run, out_schema)


def frame_batches(batch: pa.RecordBatch, column: str, keep: Sequence[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The frames of a batch of blobs, in batches of bounded size, so that a task holds few of them at a time."""
    def out() -> pa.RecordBatch:
        rows, *values = zip(*found)
        taken = [batch.column(k).take(pa.array(rows, type=pa.int64())) for k in keep]
        return pa.RecordBatch.from_arrays(taken + [pa.array(v, type=t) for v, t in zip(values, schema.types[len(keep):])],
                                          schema=schema)

    found, size = [], 0
    for row, data in enumerate(batch.column(column)):
        for no, (frame, complete) in enumerate(frames_of(data.as_py() or b"")):
            found.append((row, no, frame, complete))
            size += len(frame)
            if len(found) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield out()
                found, size = [], 0
    if found:
        yield out()


def frames_of(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """Frames of one blob as (bytes, complete)."""
    pos, n = 0, len(data)
    while pos < n:
        start, length, shift = pos, 0, 0
        while True:
            if pos >= n or shift > 63:
                yield data[start:], False
                return
            b = data[pos]
            pos += 1
            length |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                break
        if pos + length > n:
            yield data[start:], False
            return
        yield data[pos:pos + length], True
        pos += length
