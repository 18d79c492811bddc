"""JSON column functions, applied to whole columns rather than one object at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VARIANT_MAP = "map<string,variant>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_image(image_json: Column | str, db: Column, table: Column) -> Column:
    """Write ``dbName`` and ``tableName`` into a JSON object, replacing same-named
    properties; other properties keep their values and JSON types. A NULL image
    becomes an object holding only the two tags."""
    props = F.coalesce(F.from_json(_col(image_json), _VARIANT_MAP), F.create_map().cast(_VARIANT_MAP))
    props = F.map_filter(props, lambda k, v: ~k.isin("dbName", "tableName"))
    tags = F.from_json(F.to_json(F.struct(db.alias("dbName"), table.alias("tableName"))), _VARIANT_MAP)
    return F.to_json(F.map_concat(props, tags))


def json_object_to_text_map(json: Column | str) -> Column:
    """Top-level properties of a JSON object as ``map<string,string>``: strings
    unquoted, numbers and booleans as written, objects and arrays as JSON text,
    JSON null as NULL. Empty, invalid or non-object input gives NULL."""
    c = _col(json)
    return F.when(F.json_object_keys(c).isNotNull(), F.from_json(c, "map<string,string>"))


def encode_without_empty(struct_col: Column, fields: list[str]) -> Column:
    """``to_json`` of a struct leaving out properties that are NULL or the empty string."""
    cleaned = F.struct(*[F.when(struct_col[f].cast("string") != "", struct_col[f]).alias(f) for f in fields])
    return F.to_json(cleaned, {"ignoreNullFields": "true"})


def jsonp(json: Column, callback: str = "cb") -> Column:
    """Wrap JSON text as a JSONP call: ``callback(json)``."""
    return F.concat(F.lit(f"{callback}("), json, F.lit(")"))


def parse_object(json: Column | str, schema: T.StructType) -> Column:
    """``from_json`` into ``schema`` that yields NULL, not partial fields, for input
    that is empty, truncated, invalid or not a JSON object. Unknown properties are
    ignored; absent ones, and ones of another type, are NULL by themselves."""
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(_col(json), full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    is_object = parsed["_corrupt"].isNull() | F.json_object_keys(_col(json)).isNotNull()
    return F.when(parsed.isNotNull() & is_object, parsed.dropFields("_corrupt"))


def canonical_object(json: Column | str) -> Column:
    """A JSON object as text that is the same for equal objects: properties in order of name, numbers
    by value, NULL properties left out, texts as they are. NULL if it is no object."""
    def canonical(value: Column) -> Column:
        text = F.to_json(value)
        number = text.try_cast("decimal(38,15)")
        return F.when(text.rlike("^-?[0-9]"), F.coalesce(number.cast("string"), text)).otherwise(text)
    props = F.map_entries(F.from_json(_col(json), _VARIANT_MAP))
    pairs = F.transform(props, lambda p: F.struct(p["key"].alias("name"), canonical(p["value"]).alias("value")))
    present = F.filter(pairs, lambda p: p["value"] != "null")
    return F.when(F.json_object_keys(_col(json)).isNotNull(), F.to_json(F.array_sort(present)))


LOOSE_JSON = {option: "true" for option in (
    "allowComments", "allowSingleQuotes", "allowUnquotedFieldNames", "allowUnquotedControlChars",
    "allowBackslashEscapingAnyCharacter")}


def parse_loose_object(json: Column | str, schema: T.StructType) -> Column:
    """As ``parse_object``, but also for loosely written JSON: with comments, single quotes, bare
    property names or raw control characters."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(_col(json), texts, {**LOOSE_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    typed = F.struct(*(parsed[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields))
    return F.when(parsed.isNotNull() & parsed["_corrupt"].isNull(), typed)


def encode_with_empty(struct_col: Column, fields: list[str]) -> Column:
    """``to_json`` of a struct with NULL fields written as empty text; NULL for a NULL struct."""
    filled = F.struct(*(F.coalesce(struct_col[f].cast("variant"), F.parse_json(F.lit('""'))).alias(f) for f in fields))
    return F.when(struct_col.isNotNull(), F.to_json(filled))


def strict_documents(documents: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Loosely written JSON objects (comments, single quotes, bare names, raw control characters) read
    into the fields of ``schema``, and as ``body`` again: strict JSON with NULLs as empty text. An
    unreadable document gives NULLs."""
    read = documents.select(F.explode(F.array(parse_loose_object(column, schema))).alias("d"))
    return read.select("d.*", encode_with_empty(F.col("d"), schema.names).alias("body"))
