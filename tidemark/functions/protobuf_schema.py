"""Protobuf message descriptors and their Spark schemas.

A schema comes either from a compiled message class or from a serialized
``FileDescriptorSet`` (its first file's first message). Field types map as:
32-bit integers (signed or not) to INT, 64-bit to BIGINT (unsigned values wrap
to two's complement), float/double/bool/bytes/string to FLOAT/DOUBLE/BOOLEAN/
BINARY/STRING, enums to their value name, messages to structs, repeated fields
to arrays and map fields to maps. Recursive messages are rejected.
"""

from __future__ import annotations

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.descriptor import Descriptor, FieldDescriptor
from pyspark.sql import types as T

_F = descriptor_pb2.FieldDescriptorProto

_SCALARS = {
    FieldDescriptor.TYPE_INT32: T.IntegerType(), FieldDescriptor.TYPE_SINT32: T.IntegerType(),
    FieldDescriptor.TYPE_SFIXED32: T.IntegerType(), FieldDescriptor.TYPE_UINT32: T.IntegerType(),
    FieldDescriptor.TYPE_FIXED32: T.IntegerType(),
    FieldDescriptor.TYPE_INT64: T.LongType(), FieldDescriptor.TYPE_SINT64: T.LongType(),
    FieldDescriptor.TYPE_SFIXED64: T.LongType(), FieldDescriptor.TYPE_UINT64: T.LongType(),
    FieldDescriptor.TYPE_FIXED64: T.LongType(),
    FieldDescriptor.TYPE_FLOAT: T.FloatType(), FieldDescriptor.TYPE_DOUBLE: T.DoubleType(),
    FieldDescriptor.TYPE_BOOL: T.BooleanType(), FieldDescriptor.TYPE_STRING: T.StringType(),
    FieldDescriptor.TYPE_BYTES: T.BinaryType(), FieldDescriptor.TYPE_ENUM: T.StringType(),
}


def reading_file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    """The ``Reading`` message (proto3) of the device payloads, and its ``Endpoint``."""
    fdp = descriptor_pb2.FileDescriptorProto(name="reading.proto", package="tidemark", syntax="proto3")
    level = fdp.enum_type.add(name="Level")
    for number, name in enumerate(["LEVEL_UNSET", "LOW", "MEDIUM", "HIGH", "CRITICAL"]):
        level.value.add(name=name, number=number)
    reading = fdp.message_type.add(name="Reading")
    endpoint = fdp.message_type.add(name="Endpoint")
    endpoint.field.add(name="host", number=1, type=_F.TYPE_STRING, label=_F.LABEL_OPTIONAL)
    endpoint.field.add(name="port", number=2, type=_F.TYPE_INT32, label=_F.LABEL_OPTIONAL)

    def map_entry(name: str, key_type: int, value_type: int) -> str:
        entry = reading.nested_type.add(name=name)
        entry.options.map_entry = True
        entry.field.add(name="key", number=1, type=key_type, label=_F.LABEL_OPTIONAL)
        entry.field.add(name="value", number=2, type=value_type, label=_F.LABEL_OPTIONAL)
        return f".tidemark.Reading.{name}"

    si_entry = map_entry("SiMapEntry", _F.TYPE_STRING, _F.TYPE_INT32)
    is_entry = map_entry("IsMapEntry", _F.TYPE_INT32, _F.TYPE_STRING)
    opt, rep = _F.LABEL_OPTIONAL, _F.LABEL_REPEATED
    fields = [
        ("name", 1, _F.TYPE_STRING, opt, None), ("names", 2, _F.TYPE_STRING, rep, None),
        ("count", 3, _F.TYPE_INT64, opt, None), ("score", 4, _F.TYPE_DOUBLE, opt, None),
        ("active", 5, _F.TYPE_BOOL, opt, None), ("level", 6, _F.TYPE_ENUM, opt, ".tidemark.Level"),
        ("si_map", 7, _F.TYPE_MESSAGE, rep, si_entry), ("flags", 8, _F.TYPE_UINT32, opt, None),
        ("origin", 9, _F.TYPE_MESSAGE, opt, ".tidemark.Endpoint"),
        ("hops", 10, _F.TYPE_MESSAGE, rep, ".tidemark.Endpoint"), ("blob", 11, _F.TYPE_BYTES, opt, None),
        ("day", 12, _F.TYPE_INT32, opt, None), ("at_ms", 13, _F.TYPE_INT64, opt, None),
        ("delta", 14, _F.TYPE_SINT32, opt, None), ("ratio", 15, _F.TYPE_FLOAT, opt, None),
        ("is_map", 16, _F.TYPE_MESSAGE, rep, is_entry),
    ]
    for name, number, ftype, label, type_name in fields:
        f = reading.field.add(name=name, number=number, type=ftype, label=label)
        if type_name:
            f.type_name = type_name
    return fdp


def basic_reading_file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    """The basic framed message: 1 name, 2 names, 7 si_map; other fields are skipped."""
    full = reading_file_descriptor()
    reading = full.message_type[0]
    keep = [f for f in reading.field if f.number in (1, 2, 7)]
    del reading.field[:]
    reading.field.extend(keep)
    del reading.nested_type[1:]
    return full


def flat_message(name: str, fields: list[tuple[str, str]]) -> descriptor_pb2.FileDescriptorProto:
    """A proto3 message of scalar fields, numbered from 1, given as (name, Protobuf type)."""
    fdp = descriptor_pb2.FileDescriptorProto(name=f"{name.lower()}.proto", package="tidemark", syntax="proto3")
    message = fdp.message_type.add(name=name)
    for number, (field, kind) in enumerate(fields, start=1):
        message.field.add(name=field, number=number, type=getattr(_F, f"TYPE_{kind.upper()}"), label=_F.LABEL_OPTIONAL)
    return fdp


def descriptor_set_bytes(fdp: descriptor_pb2.FileDescriptorProto) -> bytes:
    """A serialized ``FileDescriptorSet`` holding one file."""
    return descriptor_pb2.FileDescriptorSet(file=[fdp]).SerializeToString()


def message_descriptor(descriptor_set: bytes | None = None, message_class=None) -> Descriptor:
    """The message descriptor from exactly one of a compiled class or a descriptor
    set (first message of its first file)."""
    if (descriptor_set is None) == (message_class is None):
        raise ValueError("give exactly one of a message class or a descriptor set")
    if message_class is not None:
        return message_class.DESCRIPTOR
    fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
    if not fds.file or not fds.file[0].message_type:
        raise ValueError("the descriptor set holds no message")
    pool = descriptor_pool.DescriptorPool()
    for f in fds.file:
        pool.Add(f)
    first = fds.file[0]
    prefix = f"{first.package}." if first.package else ""
    return pool.FindMessageTypeByName(prefix + first.message_type[0].name)


def message_class(desc: Descriptor):
    return message_factory.GetMessageClass(desc)


def spark_schema(desc: Descriptor, _seen: tuple = ()) -> T.StructType:
    """Spark schema of a message; a message that contains itself is rejected."""
    if desc.full_name in _seen:
        raise ValueError(f"recursive message type {desc.full_name} cannot be mapped to a schema")
    seen = _seen + (desc.full_name,)
    return T.StructType([T.StructField(f.name, field_type(f, seen)) for f in desc.fields])


def field_type(f: FieldDescriptor, seen: tuple = ()) -> T.DataType:
    if _is_map(f):
        k, v = f.message_type.fields_by_name["key"], f.message_type.fields_by_name["value"]
        return T.MapType(_single_type(k, seen), _single_type(v, seen))
    t = _single_type(f, seen)
    return T.ArrayType(t) if _is_repeated(f) else t


def _single_type(f: FieldDescriptor, seen: tuple) -> T.DataType:
    if f.type in (FieldDescriptor.TYPE_MESSAGE, FieldDescriptor.TYPE_GROUP):
        return spark_schema(f.message_type, seen)
    return _SCALARS[f.type]


def _is_repeated(f: FieldDescriptor) -> bool:
    return f.is_repeated


def _is_map(f: FieldDescriptor) -> bool:
    return (_is_repeated(f) and f.type == FieldDescriptor.TYPE_MESSAGE
            and f.message_type.GetOptions().map_entry)
