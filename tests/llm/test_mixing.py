"""The mix of sources: targets against plain resharing, and what each source gives."""

from collections import defaultdict

from tidemark.llm.mixing import mix_sources


def plain_targets(sizes, weights, share):
    """Deal out the budget by weight; what exceeds twice a source's size is dealt to the others again."""
    sources = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sources)}
    target, budget, free = {}, share * sum(sizes.values()), set(sources)
    while free:
        part = budget / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * part >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if s in full else weight[s] * part for s in (full or free)}
        if not full:
            break
        free -= full
        budget -= sum(2 * sizes[s] for s in full)
    return target


def mixed(spark, docs, **options):
    return [r.asDict() for r in mix_sources(spark, docs, (3, 1, 2), 1.5, **options).collect()]


def check(rows, expected_sizes):
    sizes, given, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        given[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert sorted(r["size"] for r in rows) == sorted(expected_sizes)
    expected = plain_targets(sizes, (3, 1, 2), 1.5)
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(given[s] - target[s]) <= largest[s] / 2 + 1e-6
    assert all(0 <= r["copies"] <= 2 and r["source_size"] == sizes[r["source"]] for r in rows)


def test_sources_give_their_targets(spark, odd_documents):
    rows = mixed(spark, odd_documents, source_col="lang")
    check(rows, [len((r.text or "").split()) for r in odd_documents.collect()])


def test_hot_sources_and_repeated_rows(spark):
    docs = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, null, id) doc_id", "IF(id % 3 = 0, 'the same text', repeat('word ', int(id % 50))) text",
        "CASE WHEN id % 3 < 2 THEN 'hot' WHEN id % 5 = 0 THEN null ELSE concat('s', id % 7) END source", "id size", "1 place")
    check(mixed(spark, docs), [3 if k % 3 == 0 else k % 50 for k in range(9000)])


def test_same_mix_in_other_partitions(spark, odd_documents):
    docs = odd_documents.dropDuplicates(["doc_id", "text"])
    runs = [sorted(((r["doc_id"] or -1, r["size"], r["copies"]) for r in mixed(spark, d, source_col="lang")))
            for d in (docs.repartition(2), docs.repartition(7, "text"))]
    assert runs[0] == runs[1]


def test_nothing_to_mix(spark, no_documents):
    assert mixed(spark, no_documents, source_col="lang") == []
    empty = no_documents.sparkSession.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r["copies"] for r in mixed(spark, empty)] == [0, 0]
