"""Change-data-capture operators: parse envelopes, expand them into changelogs,
and fold changelogs into current tables.

Everything here is a narrow projection except where noted: message
de-duplication shuffles on the message id, and materialization shuffles on the
record key with a map-side partial aggregate, so a key that carries a large
share of all changes is folded inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import CORRUPT_FIELD, ROW_OPS, message_schema

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")

# Row kinds of a changelog, and their order at one log position ('-U' before '+U').
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def kind_rank(kind: Column) -> Column:
    """Order of row kinds at one log position: '-U' 0, '-D' 1, '+I' 2, '+U' 3."""
    return (F.when(kind == UPDATE_BEFORE, 0).when(kind == DELETE, 1)
            .when(kind == INSERT, 2).when(kind == UPDATE_AFTER, 3))


ROW_FILE, ROW_INDEX = "_row_file", "_row_index"


def with_row_identity(scan: DataFrame) -> DataFrame:
    """Add the physical identity of each row of a Parquet scan (file and row index),
    which tells identical copies apart deterministically, across retries too."""
    return scan.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                       F.col("_metadata.row_index").alias(ROW_INDEX))


def first_landing(messages: DataFrame) -> DataFrame:
    """One row per message id: its first landing (earliest ``ingest_ts``), with that
    copy's columns.

    With row identity columns (``with_row_identity``) the raw messages are never
    shuffled as a whole: a narrow aggregate over the id columns finds the ids landed
    more than once and the physical row of their first landing; the log is joined to
    that set (adaptive execution broadcasts it when its measured size allows) and
    keeps rows of other ids plus exactly that first row. Without them, a window over
    the message id keeps the first copy; its groups are the few copies of one message.
    """
    if ROW_FILE not in messages.columns or ROW_INDEX not in messages.columns:
        first = F.row_number().over(Window.partitionBy(*MESSAGE_ID).orderBy("ingest_ts"))
        return messages.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")
    cols = [c for c in messages.columns if c not in (ROW_FILE, ROW_INDEX)]
    landing = F.struct("ingest_ts", ROW_FILE, ROW_INDEX)
    repeated = (messages.select(*MESSAGE_ID, landing.alias("_at"))
                .groupBy(*MESSAGE_ID)
                .agg(F.count(F.lit(1)).alias("_copies"), F.min("_at").alias("_first"))
                .where(F.col("_copies") > 1).drop("_copies"))
    tagged = messages.join(repeated, list(MESSAGE_ID), "left")
    is_first = ((F.col("ingest_ts") == F.col("_first.ingest_ts")) & (F.col(ROW_FILE) == F.col(f"_first.{ROW_FILE}"))
                & (F.col(ROW_INDEX) == F.col(f"_first.{ROW_INDEX}")))
    return tagged.where(F.col("_first").isNull() | is_first).select(*cols)


def topic_parts(topic: Column | str = "topic") -> tuple[Column, Column]:
    """Database and table name: the 2nd and 3rd dot-separated parts of a topic, case kept."""
    t = F.col(topic) if isinstance(topic, str) else topic
    parts = F.split(t, r"\.")
    return F.get(parts, 1), F.get(parts, 2)


def parse_envelopes(messages: DataFrame, image_type: T.DataType = T.StringType(),
                    value_col: str = "value") -> DataFrame:
    """Parse each message value against the declared envelope schema.

    Adds flat columns ``op, before, after, source, env_ts_ms, ddl, database_name,
    wrapped, is_object``. The wrapped form (``payload`` object) wins over the bare
    one. ``is_object`` is false for NULL values, invalid JSON and JSON that is not
    an object. A field whose value does not fit its type is NULL by itself.
    """
    m = F.from_json(F.col(value_col), message_schema(image_type),
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    # The parse sits in a one-row generator: filters on its fields then stay above
    # it instead of being pushed below with the parse copied into each predicate.
    df = messages.select(*messages.columns, F.explode(F.array(m)).alias("_m"))
    wrapped = F.col("_m.payload").isNotNull()

    def pick(field: str) -> Column:
        return F.when(wrapped, F.col(f"_m.payload.{field}")).otherwise(F.col(f"_m.{field}"))

    # The parse also flags objects with a field of another type; that field alone is NULL then.
    is_object = F.col("_m").isNotNull() & (
        F.col(f"_m.{CORRUPT_FIELD}").isNull() | F.json_object_keys(value_col).isNotNull())
    return df.select(
        *messages.columns,
        pick("op").alias("op"),
        pick("before").alias("before"),
        pick("after").alias("after"),
        pick("source").alias("source"),
        pick("ts_ms").alias("env_ts_ms"),
        pick("ddl").alias("ddl"),
        pick("databaseName").alias("database_name"),
        F.coalesce(wrapped & is_object, F.lit(False)).alias("wrapped"),
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
    )


def is_row_change() -> Column:
    """A parsed message is a row change: a JSON object with a known op and a source block."""
    return F.col("is_object") & F.col("op").isin(*ROW_OPS) & F.col("source").isNotNull()


def is_ddl_event() -> Column:
    """A parsed message is a schema change: a JSON object with a ``ddl`` string and no op."""
    return F.col("is_object") & F.col("ddl").isNotNull() & F.col("op").isNull()


def row_changes(messages: DataFrame, image_type: T.DataType = T.StringType()) -> DataFrame:
    """Parsed row-change messages, with ``src_file``/``src_pos`` (log order) and the
    source table names as columns."""
    return (parse_envelopes(messages, image_type)
            .where(is_row_change())
            .select("*", F.col("source.file").alias("src_file"), F.col("source.pos").alias("src_pos"),
                    F.col("source.db").alias("db"), F.col("source.table").alias("tbl")))


def record_id(key: str = "id", image_is_json: bool = False) -> Column:
    """The record key of a change: ``after.<key>``, else ``before.<key>``."""
    if image_is_json:
        return F.coalesce(F.get_json_object("after", f"$.{key}"),
                          F.get_json_object("before", f"$.{key}")).cast("bigint")
    return F.coalesce(F.col(f"after.{key}"), F.col(f"before.{key}"))


def expand_changelog(changes: DataFrame, mode: str = "changelog",
                     key: Callable[[Column], Column] = lambda image: image["id"]) -> DataFrame:
    """Expand row-change envelopes into changelog rows, with no shuffle.

    ``mode='changelog'``: ``r``/``c`` give ``+I`` from after; ``u`` gives ``-U`` from
    before then ``+U`` from after; ``d`` gives ``-D`` from before.
    ``mode='upsert'``: as above without ``-U`` rows, except that an update-before
    whose ``+U`` does not carry the same key (a key change, or a missing after
    image) becomes ``-D``; that is the stream a keyed sink applies. ``key`` gives a row's
    key from its image.
    A needed image that is NULL gives no row. Adds ``kind``, ``kind_rank`` and
    ``image``; other columns of ``changes`` are carried.
    """
    op = F.col("op")
    before, after = F.col("before"), F.col("after")
    ins = F.struct(F.lit(INSERT).alias("kind"), after.alias("image"))
    ub = F.struct(F.lit(UPDATE_BEFORE).alias("kind"), before.alias("image"))
    ua = F.struct(F.lit(UPDATE_AFTER).alias("kind"), after.alias("image"))
    de = F.struct(F.lit(DELETE).alias("kind"), before.alias("image"))
    if mode == "changelog":
        upd = F.array(ub, ua)
    elif mode == "upsert":
        lone = after.isNull() | ~key(before).eqNullSafe(key(after))
        upd = F.when(lone, F.array(de, ua)).otherwise(F.array(ua))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    rows = (F.when(op.isin("r", "c"), F.array(ins))
            .when(op == "u", upd)
            .when(op == "d", F.array(de)))
    keep = [c for c in changes.columns if c not in ("before", "after")]
    return (changes
            .select(*keep, F.explode(rows).alias("_row"))
            .where(F.col("_row.image").isNotNull())
            .select(*keep, F.col("_row.kind").alias("kind"), F.col("_row.image").alias("image"),
                    kind_rank(F.col("_row.kind")).alias("kind_rank")))


def latest_by_key(changelog: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ("src_file", "src_pos", "kind_rank")) -> DataFrame:
    """The last changelog row per key in log order.

    ``groupBy(keys).agg(max_by(row, order))`` runs as partial and final
    aggregates: each map task reduces a hot key to one row before the shuffle,
    so no task ever holds a whole key's history. Replayed copies of a change
    are equal rows, so the result does not depend on de-duplication.
    """
    other = [c for c in changelog.columns if c not in keys]
    latest = F.max_by(F.struct(*other), F.struct(*order))
    return changelog.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def with_previous(changes: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``previous``: the value of ``column`` in the key's previous change in log order.

    It is looked for within one log file first, and then in the last change of the key's earlier
    files, so no task holds the whole history of a key that changes all the time. ``column`` must
    not be NULL (wrap it in a struct); ``previous`` is NULL for a key's first change.
    """
    in_file = Window.partitionBy(*keys, "src_file").orderBy("src_pos")
    files = changes.groupBy(*keys, "src_file").agg(F.max_by(column, "src_pos").alias("_last"))
    earlier = files.select(*[F.col(k).alias(f"_{k}") for k in (*keys, "src_file")],
                           F.lag("_last").over(Window.partitionBy(*keys).orderBy("src_file")).alias("_earlier"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "src_file")]
    return (changes.withColumn("_near", F.lag(column).over(in_file)).join(earlier, same)
            .select(*changes.columns, F.coalesce("_near", "_earlier").alias("previous")))


def materialize(changelog: DataFrame, keys: Sequence[str],
                order: Sequence[str] = ("src_file", "src_pos", "kind_rank")) -> DataFrame:
    """The current table a keyed changelog stands for: last change per key wins,
    keys whose last change is ``-D`` or a lone ``-U`` are absent."""
    return latest_by_key(changelog, keys, order).where(F.col("kind").isin(INSERT, UPDATE_AFTER))


def to_retract(changelog: DataFrame) -> DataFrame:
    """Retract form: ``is_add`` true for ``+I``/``+U``, false for ``-U``/``-D``; kind dropped."""
    return changelog.withColumn("is_add", F.col("kind").isin(INSERT, UPDATE_AFTER)).drop("kind")


def flatten_operation() -> Column:
    """The operation name of ``op``: read, create, update or delete."""
    op = F.col("op")
    return (F.when(op == "r", "read").when(op == "c", "create")
            .when(op == "u", "update").when(op == "d", "delete"))


def landing_rows(messages: DataFrame) -> DataFrame:
    """(dbName, tbName, data) of every non-delete row change: names from the topic and the
    after image as canonical JSON (keys sorted, numbers by value), so equal payloads
    compare equal."""
    parsed = row_changes(messages).where(F.col("op") != "d").where(F.col("after").isNotNull())
    db, tb = topic_parts()
    return parsed.select(db.alias("dbName"), tb.alias("tbName"), F.to_json(F.parse_json("after")).alias("data"))


def changelog_and_quarantine(parsed: DataFrame) -> DataFrame:
    """Both outputs of a change-log read in one pass, for one partitioned write: rows
    with ``sink='changelog'`` carry ``kind`` and ``image`` (as ``expand_changelog``
    gives them) and log order; rows with ``sink='quarantine'`` carry the message id,
    its raw ``value`` and a ``reason``. Tombstones and schema-change events produce
    neither."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")
    image_type = parsed.schema["after"].dataType
    no_image = F.lit(None).cast(image_type)

    def out(sink: str, kind, image, reason=None) -> Column:
        return F.struct(F.lit(sink).alias("sink"), F.lit(kind).alias("kind"), image.alias("image"),
                        F.lit(reason).cast("string").alias("reason"))

    changes = (F.when(op.isin("r", "c"), F.array(out("changelog", INSERT, after)))
               .when(op == "u", F.array(out("changelog", UPDATE_BEFORE, before), out("changelog", UPDATE_AFTER, after)))
               .when(op == "d", F.array(out("changelog", DELETE, before))))
    usable = F.col("value").isNull() | (F.col("is_object") & (F.col("ddl").isNotNull() | is_row_change()))
    reason = F.when(~F.col("is_object"), "not_json").otherwise("bad_envelope")
    bad = F.array(F.struct(F.lit("quarantine").alias("sink"), F.lit(None).cast("string").alias("kind"),
                           no_image.alias("image"), reason.alias("reason")))
    rows = F.when(is_row_change(), changes).when(~usable, bad)
    exploded = parsed.select(*MESSAGE_ID, "value", F.col("source.file").alias("src_file"),
                             F.col("source.pos").alias("src_pos"), F.explode(rows).alias("_o"))
    kept = exploded.where((F.col("_o.sink") == "quarantine") | F.col("_o.image").isNotNull())
    return kept.select(
        F.col("_o.sink").alias("sink"), F.col("_o.kind").alias("kind"), F.col("_o.image").alias("image"),
        F.when(F.col("_o.sink") == "changelog", F.col("src_file")).alias("src_file"),
        F.when(F.col("_o.sink") == "changelog", F.col("src_pos")).alias("src_pos"),
        F.when(F.col("_o.sink") == "quarantine", F.col("value")).alias("value"),
        *[F.when(F.col("_o.sink") == "quarantine", F.col(c)).alias(c) for c in MESSAGE_ID],
        F.col("_o.reason").alias("reason"))
