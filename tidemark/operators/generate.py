"""Reproducible generated tables.

A table is ``spark.range(n)`` plus one column expression per field. Every value
is derived from a 64-bit hash of ``(seed, row_id, field path[, element index])``,
so a row's values depend only on the seed and its id: any number of tasks,
partitions or retries gives the same table, and the plan is pure JVM
expressions inside whole-stage code generation.

Specifications are validated before any row is produced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.numbering import numbered

_TWO_53 = float(1 << 53)

SCALAR_TYPES = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "string", "date",
                "timestamp"}
COLLECTION_KINDS = {"array", "map", "multiset"}


class SpecError(ValueError):
    """A generator specification that is rejected; ``reason`` names the rule."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


@dataclass
class Ctx:
    """Where a value is generated: seed, row id column and the field path, plus
    lambda variables of enclosing collections."""
    seed: int
    row_id: Column
    path: str
    extra: tuple = ()

    def at(self, name: str) -> "Ctx":
        return Ctx(self.seed, self.row_id, f"{self.path}.{name}", self.extra)

    def index(self, i: Column) -> "Ctx":
        return Ctx(self.seed, self.row_id, f"{self.path}[]", self.extra + (i,))

    def uniform(self, tag: str = "") -> Column:
        """A uniform double in [0, 1) for this place."""
        h = F.xxhash64(F.lit(self.seed), self.row_id, F.lit(self.path + tag), *self.extra)
        return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


Gen = Callable[[Ctx], Column]


def int_range(lo: int, hi: int, cast: str = "bigint") -> Gen:
    """Uniform integer in ``[lo, hi]`` inclusive."""
    if hi < lo:
        raise SpecError("bad_range", f"max {hi} below min {lo}")

    def g(ctx: Ctx) -> Column:
        span = hi - lo + 1
        return (F.lit(lo) + F.least(F.floor(ctx.uniform() * F.lit(float(span))), F.lit(span - 1))).cast(cast)
    return g


def uniform_double(lo: float, hi: float, cast: str = "double") -> Gen:
    """Uniform floating value in ``[lo, hi)``."""
    return lambda ctx: (F.lit(lo) + ctx.uniform() * F.lit(hi - lo)).cast(cast)


def choice(vocabulary: Sequence) -> Gen:
    """Uniform pick from a list; an entry listed twice is twice as likely."""
    vocab = list(vocabulary)
    if not vocab:
        raise SpecError("empty_vocabulary", "a choice needs at least one value")
    arr = F.array(*[F.lit(v) for v in vocab])
    n = len(vocab)
    return lambda ctx: F.element_at(arr, (F.least(F.floor(ctx.uniform() * F.lit(float(n))), F.lit(n - 1)) + 1)
                                    .cast("int"))


def fixed_string(length: int, alphabet: str) -> Gen:
    """A string of exactly ``length`` characters, each a uniform pick from ``alphabet``."""
    letters = F.array(*[F.lit(c) for c in alphabet])
    k = len(alphabet)

    def g(ctx: Ctx) -> Column:
        chars = F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                            lambda i: F.element_at(letters, (F.least(F.floor(ctx.index(i).uniform() * F.lit(float(k))),
                                                                     F.lit(k - 1)) + 1).cast("int")))
        return F.array_join(chars, "")
    return g


def boolean() -> Gen:
    return lambda ctx: ctx.uniform() < F.lit(0.5)


def decimal_range(lo: str, hi: str, precision: int, scale: int) -> Gen:
    """Uniform decimal in ``[lo, hi]`` in steps of one unit of the last digit."""
    unit = 10 ** scale
    lo_u, hi_u = round(float(lo) * unit), round(float(hi) * unit)
    ints = int_range(lo_u, hi_u)
    return lambda ctx: (ints(ctx).cast(f"decimal({precision + 1},0)") / F.lit(unit)).cast(
        f"decimal({precision},{scale})")


def date_range(start: str, days: int) -> Gen:
    """A date in ``[start, start + days)``."""
    ints = int_range(0, days - 1, "int")
    return lambda ctx: F.date_add(F.lit(start).cast("date"), ints(ctx))


def timestamp_range(start_ms: int, span_ms: int) -> Gen:
    """A millisecond-precision instant in ``[start_ms, start_ms + span_ms)``."""
    ints = int_range(0, span_ms - 1)
    return lambda ctx: F.timestamp_millis(F.lit(start_ms) + ints(ctx))


@dataclass
class Field:
    """One declared column: its type, generator, NULL rate and collection length.

    ``type`` is a scalar type name, ``array``, ``map``, ``multiset``, ``struct``, or
    any other name (rejected as unsupported). ``members`` are the struct's fields.
    """
    name: str
    type: str
    generator: Gen | None = None
    null_rate: float = 0.0
    length: int = 1
    key: Gen | None = None
    members: list["Field"] = field(default_factory=list)


def validate(fields: Sequence[Field]) -> None:
    """Reject a specification before generating: a field without a generator, a NULL
    rate outside [0, 1], a collection length below 1, a length other than 1 on a
    non-collection, or an unsupported type."""
    for f in fields:
        kind = f.type.lower()
        if kind not in SCALAR_TYPES | COLLECTION_KINDS | {"struct"} and not kind.startswith("decimal"):
            raise SpecError("unsupported_type", f"{f.name}: type {f.type} cannot be generated")
        if kind == "struct":
            validate(f.members)
        elif f.generator is None or (kind == "map" and f.key is None):
            raise SpecError("missing_generator", f"{f.name} has no generator")
        if not 0.0 <= f.null_rate <= 1.0:
            raise SpecError("null_rate_out_of_range", f"{f.name}: null rate {f.null_rate}")
        if kind in COLLECTION_KINDS and f.length < 1:
            raise SpecError("length_below_one", f"{f.name}: length {f.length}")
        if kind not in COLLECTION_KINDS and f.length != 1:
            raise SpecError("length_on_non_collection", f"{f.name}: length {f.length} on {f.type}")


def check(fields: Sequence[Field]) -> str | None:
    """The reason a specification is rejected, or None when it is accepted."""
    try:
        validate(fields)
        return None
    except SpecError as e:
        return e.reason


def column(f: Field, ctx: Ctx) -> Column:
    """The expression generating one field."""
    kind = f.type.lower()
    here = ctx.at(f.name)
    if kind == "struct":
        value = F.struct(*[column(m, here).alias(m.name) for m in f.members])
    elif kind == "array":
        value = F.transform(F.sequence(F.lit(0), F.lit(f.length - 1)), lambda i: f.generator(here.index(i)))
    elif kind == "multiset":
        elems = F.transform(F.sequence(F.lit(0), F.lit(f.length - 1)), lambda i: f.generator(here.index(i)))
        keys = F.array_distinct(elems)
        value = F.map_from_arrays(keys, F.transform(keys, lambda k: F.size(F.filter(elems, lambda x: x == k))))
    elif kind == "map":
        n = f.length
        entries = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(
            f.key(here.at("key").index(i)).alias("k"), f.generator(here.at("value").index(i)).alias("v")))
        # A key drawn again replaces the earlier value: keep an entry only if no later entry repeats its key.
        last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.lit(n)),
                                                         lambda x: x["k"] == e["k"]))
        value = F.map_from_entries(last)
    else:
        value = f.generator(here)
    if f.null_rate >= 1.0:
        return F.when(F.lit(False), value)
    if f.null_rate > 0.0:
        value = F.when(here.uniform("#null") >= F.lit(f.null_rate), value)
    return value


def generate(spark: SparkSession, fields: Sequence[Field], n: int, seed: int,
             with_row_id: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` rows of the declared fields (``row_id`` 0 to n-1 when asked)."""
    validate(fields)
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    return ids_to_rows(ids.withColumnRenamed("id", "row_id"), fields, seed, with_row_id)


def ids_to_rows(ids: DataFrame, fields: Sequence[Field], seed: int, with_row_id: bool = True) -> DataFrame:
    """Generated columns for a DataFrame of ``row_id`` values (batch or streaming)."""
    ctx = Ctx(seed, F.col("row_id"), "")
    cols = [column(f, ctx).alias(f.name) for f in fields]
    return ids.select(*((["row_id"] if with_row_id else []) + cols))


def picks(values: DataFrame, col: str, n: int, seed: int, name: str = "pick") -> DataFrame:
    """``n`` uniform picks from the rows of one column, for vocabularies of any size: the values
    are numbered in sorted order and joined to generated numbers."""
    spark = values.sparkSession
    indexed = numbered(spark, values.select(F.col(col).alias(name)), [name], "_index")
    size = indexed.count()
    if not size:
        raise SpecError("empty_vocabulary", "a choice needs at least one value")
    numbers = generate(spark, [Field("_index", "bigint", int_range(0, size - 1))], n, seed)
    return numbers.join(indexed, "_index").select(name)


def vocabulary(df: DataFrame, col: str, distinct: bool = True, max_size: int = 100_000) -> list:
    """Values of a small, fixed column (such as region names) as a sorted vocabulary for ``choice``,
    also inside collections. It becomes part of the plan, so its size is checked; ``picks`` takes
    columns of any size."""
    v = df.select(col)
    if distinct:
        v = v.distinct()
    size = v.count()
    if size > max_size:
        raise ValueError(f"vocabulary of {size} values exceeds {max_size}")
    return sorted((r[0] for r in v.collect()), key=lambda x: (x is None, x))
