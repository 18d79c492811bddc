"""The comparison of sources with a plain count over small tables of made-up texts."""

import random
import re
from collections import Counter, defaultdict

from tidemark.llm.divergence import source_divergence, term_frequencies

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(docs, min_docs, top):
    with_term, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        with_term[lang or ""].update(set(words))
    out = []
    for lang, of_lang in with_term.items():
        terms = [t for t, n in of_lang.items() if n >= min_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in terms)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(terms)) for t in terms}
        p, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            own = [(-((p[s][t] - usual[t])**2 // (p[s][t] + usual[t])), t.encode()) for t in terms
                   if sources[s][t] and p[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(ranked)]
    return sorted(out)


def test_sources_compared_as_by_plain_counts(spark):
    draw = random.Random(3)
    words = ["the", "The", "Éa", "éa", "ab-c", "x1y", "日本", "zz", *(f"w{chr(97 + k)}" for k in range(20))]
    docs = [(draw.choice(["aa", "bb", "", None]), draw.choice(["s1", "s2", "S3", None, "é"]),
             " ".join(draw.choices(words, k=draw.randint(0, 30)))) for _ in range(150)]
    docs += [("aa", "s9", None), ("aa", "s8", ""), ("cc", "alone", "the"), ("dd", "one", "rare"), ("dd", "two", None),
             ("aa", "s1", "the " * 20_000), *[("bb", "copies", "the same ab")] * 40]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, n int, term string")
    for min_docs in (10, 1):
        got = sorted(map(tuple, source_divergence(spark, table.repartition(3), min_docs, 5).collect()))
        assert got == expected(docs, min_docs, 5)


def test_small_runs_give_the_same_frequencies(spark, odd_documents):
    def index(run_bytes):
        rows = term_frequencies(spark, odd_documents, 2, source_col="row_key", run_bytes=run_bytes)[0]
        return sorted(map(tuple, rows.collect()))
    assert index(1) == index(1 << 30) != []


def test_no_documents(spark, no_documents):
    assert source_divergence(spark, no_documents, source_col="row_key").count() == 0
