"""How much the sources of a language differ in their words.

The index is built in one pass over the texts. Each task collects postings in memory and, whenever
its budget is full, hands them out as a run in the order of terms, cut into blocks by hash shard.
The runs of each shard are merged into frequencies.
Sources are then compared in pairs: a sum over all terms as if neither source had any of them,
corrected for the terms that one or both have.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import write_table
from tidemark.session import ship_package

# Runs of letters: ASCII ones and every byte of other characters.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
RUN_BYTES = 32 << 20  # what the counts of a run may take in memory
TERM_BYTES, WORD_BYTES = 150, 24  # per distinct term, and per word while a run is counted
BATCH_ROWS = 50_000
SCALE = 1_000_000_000
# The postings of a term in one language: documents that have it, and its count by source.
BLOCK_SQL = "shard int, block binary"  # a run's postings for one hash shard, as an Arrow message
BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.binary())])
SHARDS_PER_PARTITION = 8
POSTINGS = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("docs", pa.int64()),
                      ("sources", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))])
COUNT_SQL = "lang string, term binary, source string, n long"
COUNT = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("source", pa.string()), ("n", pa.int64())])


def _numbering() -> defaultdict:
    """A dictionary that numbers its keys from 0 as they are first looked up."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(values[order], starts) if len(keys) else values


class Run:
    """Postings of the documents read so far, by number until they are written in order of terms."""

    def __init__(self):
        self.terms, self.langs, self.sources = _numbering(), _numbering(), _numbering()
        self.documents: list[tuple[int, int, np.ndarray]] = []
        self.words = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        words = TERM.findall(text.lower())  # of bytes, this lowers A to Z alone
        numbers = np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words))
        self.documents.append((self.langs[lang], self.sources[source], numbers))
        self.words += len(words)

    def full(self, max_bytes: int) -> bool:
        return len(self.terms) * TERM_BYTES + (self.words + 10 * len(self.documents)) * WORD_BYTES >= max_bytes

    def batches(self) -> Iterator[pa.RecordBatch]:
        if not self.words:
            return
        names = sorted(self.terms)
        place = np.empty(len(names), np.int64)
        place[np.fromiter(map(self.terms.__getitem__, names), np.int64, len(names))] = np.arange(len(names))
        lengths = [len(numbers) for _, _, numbers in self.documents]
        lang, source = (np.repeat([d[k] for d in self.documents], lengths) for k in (0, 1))
        term = place[np.concatenate([numbers for _, _, numbers in self.documents])] * len(self.langs) + lang
        postings, n = np.unique(term * len(self.sources) + source, return_counts=True)
        # Asked for counts, numpy sorts, which is many times faster here than its hash table.
        in_document = np.unique(term * len(lengths) + np.repeat(np.arange(len(lengths)), lengths),
                                return_counts=True)[0] // len(lengths)
        rows, docs = np.unique(in_document, return_counts=True)
        ends = np.append(np.searchsorted(postings // len(self.sources), rows), len(postings))
        names, langs, sources = (pa.array(list(c), t) for c, t in (
            (names, pa.binary()), (self.langs, pa.string()), (self.sources, pa.string())))
        offsets, own = pa.array(ends, pa.int32()), postings % len(sources)
        yield pa.RecordBatch.from_arrays([
            langs.take(pa.array(rows % len(langs))), names.take(pa.array(rows // len(langs))), pa.array(docs),
            pa.ListArray.from_arrays(offsets, sources.take(pa.array(own))),
            pa.ListArray.from_arrays(offsets, pa.array(n))], schema=POSTINGS)


def _blocks(run: Run, shards: int) -> Iterator[pa.RecordBatch]:
    """The run's postings by shard, each in the order of terms."""
    for postings in run.batches():
        shard = np.array([zlib.crc32(t) % shards for t in postings.column("term").to_pylist()], np.int32)
        order = np.argsort(shard, kind="stable")
        in_order, found = postings.take(pa.array(order)), shard[order]
        cuts = np.append(np.flatnonzero(np.append(True, found[1:] != found[:-1])), len(found))
        blocks = [in_order.slice(a, b - a).serialize().to_pybytes() for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(found[cuts[:-1]]), pa.array(blocks, pa.binary())], schema=BLOCK)


def _runs(batches, max_bytes: int, shards: int) -> Iterator[pa.RecordBatch]:
    run = Run()
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            run.add(lang, source, text.as_py() or b"")
            if run.full(max_bytes):
                yield from _blocks(run, shards)
                run = Run()
    yield from _blocks(run, shards)


def _merged(rows: pa.Table) -> pa.Table:
    """One row per language and term, from rows sorted by them."""
    lang, term = (rows.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "term"))
    new = np.append(True, (term[1:] != term[:-1]) | (lang[1:] != lang[:-1]))
    starts = np.flatnonzero(new)
    lists = rows.column("sources").combine_chunks()
    source = lists.flatten().dictionary_encode()
    of_row = np.repeat(np.cumsum(new) - 1, np.diff(lists.offsets.to_numpy()))
    width = max(1, len(source.dictionary))
    keys, n = _summed(of_row * width + source.indices.to_numpy(), rows.column("n").combine_chunks().flatten().to_numpy())
    offsets = pa.array(np.append(np.searchsorted(keys // width, np.arange(len(starts))), len(keys)), pa.int32())
    firsts = rows.select(["lang", "term"]).take(pa.array(starts))
    return pa.Table.from_arrays([
        *firsts.columns, pa.array(np.add.reduceat(rows.column("docs").to_numpy(), starts)),
        pa.ListArray.from_arrays(offsets, source.dictionary.take(pa.array(keys % width))),
        pa.ListArray.from_arrays(offsets, pa.array(n))], schema=POSTINGS)


def _frequencies(batches, min_docs: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each shard and add them up; terms in fewer than ``min_docs`` documents go."""
    blocks = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1)) for b in batches)
    for _, shard in groupby(blocks, key=lambda r: r[0]):
        runs = pa.Table.from_batches([pa.ipc.read_record_batch(block.as_buffer(), POSTINGS) for _, block in shard])
        merged = _merged(runs.take(pc.sort_indices(runs, [("term", "ascending"), ("lang", "ascending")])))
        kept = merged.filter(pa.array(merged.column("docs").to_numpy() >= min_docs)).combine_chunks()
        for batch in kept.to_batches():
            sources, n = batch.column("sources"), batch.column("n")
            row = pa.array(np.repeat(np.arange(len(batch)), pc.list_value_length(sources).to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(row), batch.column("term").take(row),
                                              sources.flatten(), n.flatten()], schema=COUNT)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whole part of (p - q)^2 / (p + q), exact for values up to 3 * 10^9."""
    return (p - q) ** 2 // (p + q)


PAIR = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())])


def _shared_terms(batches) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that two sources share, summed by pair over a task's terms.

    Rows are sorted by language and term and hold a source, its share p of the term and its
    share z of a term that it doesn't have.
    """
    rest, sums = None, defaultdict(int)

    def add(table: pa.Table) -> None:
        codes = [table.column(c).combine_chunks().dictionary_encode() for c in ("lang", "term", "source")]
        lang, term, source = (c.indices.to_numpy() for c in codes)
        langs, sources = codes[0].dictionary.to_pylist(), codes[2].dictionary.to_pylist()
        p, z = table.column("p").to_numpy(), table.column("z").to_numpy()
        for step in range(1, len(sources)):  # a row and the one so many rows later
            same = np.flatnonzero((term[step:] == term[:-step]) & (lang[step:] == lang[:-step]))
            if not len(same):
                break
            i, j = same, same + step
            value = distance(p[i], p[j]) - distance(p[i], z[j]) - distance(z[i], p[j]) + distance(z[i], z[j])
            key = (lang[i].astype(np.int64) * len(sources) + source[i]) * len(sources) + source[j]
            pairs, at = np.unique(key, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, value)
            for k, v in zip(pairs.tolist(), total.tolist()):
                k, b = divmod(k, len(sources))
                k, a = divmod(k, len(sources))
                sums[langs[k], *sorted((sources[a], sources[b]))] += v

    def flush() -> pa.RecordBatch:
        rows = [(*pair, v) for pair, v in sums.items()]
        sums.clear()
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(PAIR)], schema=PAIR)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        # The last term may go on in the next batch.
        last = table.slice(table.num_rows - 1).to_pylist()[0]
        terms, langs = table.column("term"), table.column("lang")
        cut = table.num_rows
        while cut and terms[cut - 1].as_py() == last["term"] and langs[cut - 1].as_py() == last["lang"]:
            cut -= 1
        if cut:
            add(table.slice(0, cut))
        rest = table.slice(cut)
        if len(sums) >= BATCH_ROWS:
            yield flush()
    if rest is not None:
        add(rest)
    yield flush()


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of all words in billionths, from 1 on: exact whole-number arithmetic."""
    wide = "decimal(38,0)"
    return F.call_function("div", (count + 2).cast(wide) * F.lit(SCALE).cast(wide), (total + 2 * kept).cast(wide)) + 1


def term_frequencies(spark: SparkSession, docs: DataFrame, min_docs: int, lang_col: str = "lang",
                     source_col: str = "source", text_col: str = "text",
                     run_bytes: int = RUN_BYTES) -> tuple[DataFrame, DataFrame]:
    """The inverted index: (lang, term, source, n) of every term that at least ``min_docs``
    documents of its language have, and all (lang, source) groups that occur."""
    ship_package(spark)
    name = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))]
    texts = docs.select(*name, F.col(text_col).cast("binary").alias("text"))
    # More shards than tasks bound what a task merges at once.
    shards = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.mapInArrow(lambda b: _runs(b, run_bytes, shards), BLOCK_SQL)
    merged = runs.repartition("shard").sortWithinPartitions("shard")
    kept = write_table(spark, merged.mapInArrow(lambda b: _frequencies(b, min_docs), COUNT_SQL), "term-frequencies")
    groups = docs.select(*name).distinct()
    return kept, groups


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top_terms: int = 10,
                      lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the word use of all sources of each language.

    Part ``pair`` ranks the other sources of the language by their distance to a source, over all
    terms in at least ``min_docs`` of its documents; part ``term`` ranks the ``top_terms`` words that
    a source uses more than its language does. Returns lang, source, part, item, value, rank, with
    the most distant first and ties by item.

    Null texts, languages and sources count as empty; repeated rows count each; a source without
    words takes part as if it had none of the terms; a language without terms gives distances of 0;
    other columns are ignored; an empty table gives no rows.
    """
    kept, groups = term_frequencies(spark, docs, min_docs, lang_col, source_col, text_col)
    # A language's totals are sums over its sources, so no step goes over all its terms in one task.
    terms = write_table(spark, kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")), "terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n, v = F.coalesce("total", F.lit(0)), F.coalesce("terms", F.lit(0))
    groups = write_table(spark, groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").select(
        "lang", "source", n.alias("total"), v.alias("terms"), "lang_total",
        F.when(v > 0, share(F.lit(0), n, v)).alias("z")), "source-totals")
    shares = write_table(spark, kept.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "terms", "lang_total", "z", share(F.col("n"), F.col("total"), F.col("terms")).alias("p")),
        "term-shares")

    def apart(p: str, q: str) -> Column:
        return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")

    usual = shares.join(terms, ["lang", "term"]).withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    over = usual.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                       F.col("term").cast("string").alias("item"), apart("p", "q").alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("z").alias("other_z"))
    pairs = groups.join(others, "lang").where("source <> item")
    none = pairs.select("lang", "source", "item", F.expr(
        "coalesce(terms * ((z - other_z) * (z - other_z) div (z + other_z)), 0)").alias("value"))
    # What a source's own terms change against a source without them: few distinct shares stand for many terms.
    alike = shares.groupBy("lang", "source", "z", "p").agg(F.count("*").alias("n"))
    own = (alike.join(others, "lang").where("source <> item")
           .select("lang", "source", "item", (F.col("n") * (apart("p", "other_z") - apart("z", "other_z"))).alias("value"))
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = (shares.select("lang", "term", "source", "p", "z").repartition("lang", "term")
            .sortWithinPartitions("lang", "term").mapInArrow(_shared_terms, "lang string, a string, b string, value long"))
    both = write_table(spark, both, "shared-terms")
    swapped = own.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = [none, own, swapped, both.selectExpr("lang", "a source", "b item", "value"),
             both.selectExpr("lang", "b source", "a item", "value")]
    distances = parts[0]
    for part in parts[1:]:
        distances = distances.unionByName(part)
    distances = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (distances.withColumn("rank", rank)
            .unionByName(over.withColumn("rank", rank).where(F.col("rank") <= top_terms)))
