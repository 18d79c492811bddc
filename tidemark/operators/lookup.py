"""Lookup joins: enrich a fact stream or table from a dimension by key.

Joins carry no broadcast hint: adaptive execution measures the dimension at
run time and broadcasts it only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
falling back to a shuffled join beyond it; skewed fact keys are split by the
adaptive skew-join rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json_ops import parse_object


def lookup(facts: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, how: str = "left",
           salt_buckets: int = 0) -> DataFrame:
    """Join each fact to the dimension rows whose ``dim_key`` equals ``fact_key``
    exactly. A NULL key never matches. ``left`` keeps misses with NULL columns;
    ``inner`` drops them. Dimension rows sharing a key each give a row.

    ``salt_buckets`` > 1 spreads a hot fact key over that many join partitions: each
    fact gets a salt from a hash of its own columns and the dimension is replicated
    once per salt. Use it when the dimension is too large to broadcast and one key
    carries a large share of the facts; otherwise adaptive execution's broadcast or
    skew-join splitting already handles it.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup joins are 'left' or 'inner'")
    # NULL keys match nothing, but a shuffled join would still bring them all to one task. A second
    # key spreads them: a hash of the row where the key is NULL, and 0 where it can match.
    plain = [F.col(c) for c, kind in facts.dtypes if "map<" not in kind and "variant" not in kind]
    f = facts.withColumn("_lookup_key", fact_key).withColumn(
        "_spread", F.when(F.col("_lookup_key").isNull(), F.xxhash64(*plain)).otherwise(0))
    d = dim.withColumnRenamed(dim_key, "_lookup_key").withColumn(
        "_spread", F.when(F.col("_lookup_key").isNotNull(), F.lit(0).cast("long")))
    on = ["_lookup_key", "_spread"]
    if salt_buckets > 1:
        f = f.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)))
        d = d.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        on.append("_salt")
    out = f.join(d, on, how).drop("_lookup_key", "_spread")
    return out.drop("_salt") if salt_buckets > 1 else out


_SIMPLE_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                 "double": T.DoubleType(), "boolean": T.BooleanType()}


def json_profile(value: Column | str, fields: Sequence[tuple[str, str]]) -> Column:
    """Decode a JSON object value into a struct of the given (name, type) fields;
    empty, truncated or non-object values give NULL (a miss)."""
    schema = T.StructType([T.StructField(n, _SIMPLE_TYPES[t]) for n, t in fields])
    return parse_object(value, schema)


def pairs_value(value: Column | str, name: str) -> Column:
    """The value named ``name`` in text of comma-separated ``name=value`` items.

    Items split at their first '='; no trimming; when a name repeats the last
    item wins; a missing name gives NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    named = F.filter(F.split(v, ","),
                     lambda x: (F.instr(x, "=") > 0) & (F.substring_index(x, "=", 1) == F.lit(name)))
    last = F.try_element_at(named, F.lit(-1))
    return F.substring(last, F.instr(last, "=") + 1, 1 << 30)


def batched_fetch(keys: DataFrame, key_col: str, fetch: Callable[[list[str]], dict[str, str | None]],
                  batch_size: int = 30, max_retries: int = 3,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch values for the distinct keys of ``keys`` from an outside store, many
    keys per request.

    Each Spark task calls ``fetch`` on batches of at most ``batch_size`` keys. A
    failed request is retried up to ``max_retries`` times, waiting 0, 1, 2, ...
    seconds; then the task, and so the job, fails. Returns ``(key, value)`` with
    NULL for keys the store does not hold. Only keys travel to the store: the
    facts are joined back by the caller.
    """
    out_schema = T.StructType([T.StructField(key_col, T.StringType()), T.StructField("value", T.StringType())])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ks = [k for k in pdf[key_col].tolist() if k is not None]
            for start in range(0, len(ks), batch_size):
                chunk = ks[start:start + batch_size]
                found = _with_retries(lambda: fetch(chunk), max_retries, sleep)
                yield pd.DataFrame({key_col: chunk, "value": [found.get(k) for k in chunk]})

    distinct = keys.select(F.col(key_col).cast("string").alias(key_col)).where(F.col(key_col).isNotNull()).distinct()
    # Fetches wait on the store, not on the CPU: spread the keys over every task slot
    # rather than letting adaptive execution pack a small key set into one task.
    slots = keys.sparkSession.sparkContext.defaultParallelism
    return distinct.repartition(slots).mapInPandas(run, out_schema)


def _with_retries(call: Callable[[], dict], max_retries: int, sleep: Callable[[float], None]) -> dict:
    attempt = 0
    while True:
        try:
            return call()
        except Exception:
            if attempt >= max_retries:
                raise
            sleep(float(attempt))
            attempt += 1
