"""Repair of conversations whose turns are missing, repeated, empty or under the wrong role.

A sound conversation is empty, or an optional system turn before questions of the user that are
each answered by the assistant. The cheapest edits that make one are found by weighted interval
parsing. The grammar's symbols are pairs of states: (p, q) stands for turns that lead a
conversation from p to q, and its rules are (p, q) -> (p, r) (r, q). A cell holds, for one span of
turns and each symbol, the least (cost, edits). Cells of single turns come first, then those of
spans twice as long. States make the grammar regular, so all ways to cut a span in two give the
same cell and one is enough. A long conversation is parsed in blocks, in any number of tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain, groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Rows, write_table
from tidemark.operators.numbering import numbered
from tidemark.session import ship_package

START, INSTRUCTED, ASKED, ANSWERED = range(4)
MOVES = {"s": [(START, INSTRUCTED)], "u": [(START, ASKED), (INSTRUCTED, ASKED), (ANSWERED, ASKED)],
         "a": [(ASKED, ANSWERED)]}
SOUND = [(START, START), (START, ANSWERED)]
FOLLOWS = {"su", "ua", "au"}  # initials of roles that may stand next to each other
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANK, DUPLICATE = "b", "d"  # kinds of turns that must go; others are their role's initial, in capitals if truncated
BLOCK = 1024
WHITE = " \t\n\x0b\f\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def best(options) -> Cell:
    """The least (cost, edits) of each symbol."""
    cell: Cell = {}
    for symbol, value in options:
        if symbol not in cell or value < cell[symbol]:
            cell[symbol] = value
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans side by side. Edits of equal cost are never the beginning of one another,
    so the least of the whole is made of the least parts."""
    return best(((p, q), (a + b, x + y)) for ((p, r), (a, x)), ((s, q), (b, y)) in product(left.items(), right.items())
                if r == s)


def insertions() -> Cell:
    """The closure of insertions: what turns made up between two others lead to."""
    one = {move: (INSERT_COST, "I") for role in "ua" for move in MOVES[role]}
    cell = {(state, state): (0, "") for state in range(4)}
    while (more := best(chain(cell.items(), joined(cell, one).items()))) != cell:
        cell = more
    return cell


@functools.cache
def turn_cell(kind: str) -> Cell:
    """What one turn leads to, with any insertions around it."""
    options = [((state, state), (DELETE_COST, "D")) for state in range(4)]
    if kind not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if kind.isupper() else 0
        options += [(move, (extra, "K")) for move in MOVES.get(kind.lower(), [])]
        options += [(move, (REROLE_COST + extra, "R")) for role in "ua" for move in MOVES[role]]
    return joined(joined(insertions(), best(options)), insertions())


def parsed(cells: list[Cell]) -> Cell:
    """The cell of a whole span, from those of its parts, by ever longer spans."""
    while len(cells) > 1:
        cells = [functools.reduce(joined, cells[k:k + 2]) for k in range(0, len(cells), 2)]
    return cells[0]


@functools.lru_cache(maxsize=4096)
def short_span(kinds: str) -> Cell:
    return parsed([turn_cell(k) for k in kinds])


CELL_SQL = "array<struct<p: int, q: int, cost: long, audit: string>>"
SPAN_SQL = ("conv_id long, block long, first long, turns long, low long, high long, blank long, duplicate long, "
            f"truncated long, illegal long, opens array<string>, closes array<string>, cell {CELL_SQL}")


def _spans(batches) -> Iterator[pa.RecordBatch]:
    """One row per conversation and block, from turns in order."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    out = Rows(SPAN)
    for (block, conv_id), group in groupby(rows, key=lambda r: r[:2]):
        _, _, places, turns, initials, kinds = zip(*group)
        known, kinds = [t for t in turns if t is not None], "".join(kinds)
        cell = short_span(kinds) if len(kinds) <= 16 else parsed([turn_cell(k) for k in kinds])
        # Each end has the role's initial and the turn's number.
        opens, closes = ([initials[k], None if turns[k] is None else str(turns[k])] for k in (0, -1))
        out.add(conv_id, block, places[0], len(set(known)), min(known, default=None), max(known, default=None),
                kinds.count(BLANK), kinds.count(DUPLICATE), sum(k.isupper() for k in kinds),
                sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])), opens, closes,
                [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cell.items()],
                size=16 * len(kinds))
        if out.full():
            yield out.take()
    yield out.take()


SPAN = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "block", "first", "turns", "low", "high", "blank", "duplicate",
                                              "truncated", "illegal")],
                  ("opens", pa.list_(pa.string())), ("closes", pa.list_(pa.string())),
                  ("cell", pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()),
                                               ("audit", pa.string())])))])
REPORT_COLUMNS = ("conv_id", "first", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.schema([*[(c, pa.int64()) for c in REPORT_COLUMNS], ("audit", pa.string())])


def _reports(batches) -> Iterator[pa.RecordBatch]:
    """The report of each conversation, from its spans in order."""
    out = Rows(REPORT)
    for conv_id, spans in (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
        cell = parsed([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in s["cell"]} for s in spans])
        cost, audit = min(cell[symbol] for symbol in SOUND if symbol in cell)
        borders = [(a["closes"], b["opens"]) for a, b in zip(spans, spans[1:])]
        turns = sum(s["turns"] for s in spans) - sum(a[1] is not None and a[1] == b[1] for a, b in borders)
        low, high = (pick((s[c] for s in spans if s[c] is not None), default=None) for pick, c in ((min, "low"), (max, "high")))
        blank, duplicate, truncated, illegal = (sum(s[c] for s in spans) for c in REPORT_COLUMNS[3:7])
        out.add(conv_id, spans[0]["first"], 0 if low is None else high - low + 1 - turns, blank, duplicate, truncated,
                illegal + sum(a[0] + b[0] not in FOLLOWS for a, b in borders), cost, audit, size=len(audit))
        if out.full():
            yield out.take()
    yield out.take()


EDIT_SQL = "place long, conv_id long, position long, edit string, new_role string"
EDIT = pa.schema([("place", pa.int64()), ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                  ("new_role", pa.string())])


def _edits(batches) -> Iterator[pa.RecordBatch]:
    """The turns of the repaired conversations: which one each was, or null for a new one."""
    out = Rows(EDIT)
    for conv_id, place, audit in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
        position = 0
        odd = (len(audit) - audit.count("D")) % 2  # only a system turn makes the number of turns odd
        for edit in audit:
            if edit != "D":
                role = None if edit == "K" else ("assistant", "user")[(position + odd + 1) % 2]
                out.add(None if edit == "I" else place, conv_id, position, edit, role)
                position += 1
                if out.full():
                    yield out.take()
            place += edit != "I"
    yield out.take()


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults in the conversations of ``turns`` (conv_id, turn, role, text) and the cheapest repair.

    Returns two tables. The report has one row per conversation: conv_id, gaps (turn numbers that are
    missing), blank, duplicate and truncated turns (each counts for its first fault), illegal (pairs of
    neighbours with roles out of order), cost, and audit, one letter per edit: Keep, Rerole, Delete,
    Insert. The repaired turns have conv_id, position, edit, role, text.

    Turns are taken by number, null first, and by role and text where numbers repeat. A null role or
    text counts as empty; null ids are one conversation; of repeated turns all but the first go; other
    columns are ignored; an empty table gives two empty ones. No task holds a conversation's texts:
    they are sorted in ranges, and only edits, a letter for a turn, come together.
    """
    ship_package(spark)
    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    digest = F.unhex(F.md5("text"))
    ordered = numbered(spark, own.withColumn("digest", digest).withColumn("tie", F.monotonically_increasing_id()),
                       ["conv_id", "turn", "role", "digest", "tie"], "place", write_table)
    said = ["conv_id", "role", "digest"]
    first = write_table(spark, ordered.groupBy(*said).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"),
                        "repeated-turns")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin(*MOVES), initial).otherwise("o")
    looked_at = ordered.select(*said, "place", "turn", initial.alias("initial"), end.alias("end"), F.when(
        end.isin(".", "!", "?"), letter).otherwise(F.upper(letter)).alias("kind"))
    kinds = looked_at.alias("t").join(first.alias("f"), F.expr(" AND ".join(f"t.{c} <=> f.{c}" for c in said)), "left").select(
        F.expr(f"place div {BLOCK}").alias("block"), "t.conv_id", "place", "turn", "initial",
        F.when(F.col("end") == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE).otherwise(F.col("kind")).alias("kind"))
    spans = kinds.repartition("block").sortWithinPartitions("place").mapInArrow(_spans, SPAN_SQL)
    spans = write_table(spark, spans, "conversation-spans")
    together = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*spans.columns[1:]))).alias("spans"))
    report = write_table(spark, together.mapInArrow(
        _reports, ", ".join(f"{c} long" for c in REPORT_COLUMNS) + ", audit string"), "conversation-report")
    edits = write_table(spark, report.select("conv_id", "first", "audit").mapInArrow(_edits, EDIT_SQL), "conversation-edits")
    kept = edits.where("place IS NOT NULL").select("place", "position", "edit", "new_role").join(
        ordered.select("place", "conv_id", "role", "text"), "place").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    new = edits.where("place IS NULL").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report.drop("first"), kept.unionByName(new)
