"""Every corpus operator against a plain version of it, over small tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import exact_dedup, simhash, suffix_dedup
from tidemark.llm.language_id import identify_languages
from tidemark.llm.license_scan import NoticeIndex, _findings, find_licenses
from tidemark.llm.license_texts import NOTICES
from tidemark.llm.packing import pack_documents
from tidemark.llm.pieces import Normalizer, encode_pieces
from tidemark.llm.sharding import even_cuts, minimax_cuts, shard_documents
from tidemark.llm.suffix_array import suffix_array
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.topk import top_inner_products
from tidemark.session import new_work_dir

BLANKS = re.compile("[\x20\x09-\x0D]")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_shards(spark, odd_documents, no_documents):
    rows = shard_documents(spark, odd_documents, 4).collect()
    expected = Counter((i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in pairs(odd_documents))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    assert shard_documents(spark, no_documents, 4).count() == 0


def test_minimax_cuts_are_smallest():
    draw = np.random.default_rng(1)
    for _ in range(50):
        sizes = draw.integers(1, 30, draw.integers(1, 9))
        shards = int(draw.integers(1, 5))

        def best(a, left):
            if left == 1 or a == len(sizes):
                return sizes[a:].sum()
            return min(max(sizes[a:b].sum(), best(b, left - 1)) for b in range(a + 1, len(sizes) + 1))
        cuts = minimax_cuts(sizes, shards)
        assert len(cuts) <= shards
        assert max(sizes[a:b].sum() for a, b in zip(cuts, [*cuts[1:], len(sizes)])) == best(0, shards)


def test_even_cuts_keep_the_smallest_capacity_and_use_every_shard():
    draw = np.random.default_rng(6)
    for _ in range(300):
        sizes, shards = draw.integers(1, 30, draw.integers(1, 40)), int(draw.integers(1, 9))
        largest = [max(sizes[a:b].sum() for a, b in zip(cuts, [*cuts[1:], len(sizes)]))
                   for cuts in (even_cuts(sizes, shards), minimax_cuts(sizes, shards))]
        assert largest[0] == largest[1]
        assert len(set(even_cuts(sizes, shards))) == min(shards, len(sizes))


def test_one_hot_text_leaves_the_other_shards_even(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('copy ', 20), rpad(id, 100, ' text')) AS text")
    sizes = sorted(r[1] for r in shard_documents(spark, docs, 40).groupBy("shard").agg(F.sum("size")).collect())
    assert len(sizes) == 40 and sizes[-1] < 2100 * 116
    assert sizes[-2] < 1.1 * sizes[0]


def test_exact_duplicates(spark, odd_documents, no_documents):
    groups = defaultdict(list)
    for i, t in pairs(odd_documents):
        groups[BLANKS.sub("", t)].append((-len(t), i is None, i or 0, i))
    expected = Counter((g[3], min(v)[3], len(v), hashlib.sha256(k.encode()).hexdigest())
                       for k, v in groups.items() for g in v)
    # Small blocks take many rounds; a hash with 3 values makes different blocks share one.
    for options in ({}, {"block_bytes": 16}, {"block_bytes": 64, "block_hash": lambda c: F.pmod(F.xxhash64(c), F.lit(3))}):
        rows = exact_dedup.exact_duplicates(spark, odd_documents, **options).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
        assert sum(r.kept for r in rows) == len(groups)
    assert exact_dedup.exact_duplicates(spark, no_documents).count() == 0


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(spark, odd_documents, no_documents, monkeypatch):
    docs = pairs(odd_documents)
    prints = {t: plain_fingerprint(t) for _, t in docs}
    groups = {p: {p} for p in prints.values()}
    for a in list(groups):
        for b in list(groups):
            if (a ^ b).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for p in groups[a]:
                    groups[p] = groups[a]
    least = {p: min((i for i, t in docs if prints[t] in g and i is not None), default=None) for p, g in groups.items()}
    expected = Counter((i, f"{prints[t]:016x}", least[prints[t]]) for i, t in docs)
    for bucket in (4096, 2):  # the second deals almost all buckets out again
        monkeypatch.setattr(simhash, "LARGE_BUCKET", bucket)
        rows = simhash.near_duplicates(spark, odd_documents).collect()
        assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == expected
    assert simhash.near_duplicates(spark, no_documents).count() == 0


def test_masks_cover_every_pair_within_radius():
    draw, masks = np.random.default_rng(3), simhash.covering_masks(4)
    for _ in range(3000):
        difference = sum(1 << int(b) for b in draw.choice(64, 4, replace=False))
        assert any(difference & m == 0 for m in masks)


def test_repeated_passages(spark, odd_documents, no_documents, monkeypatch):
    docs = [(2**63 if i is None else i, i, t.encode()) for i, t in pairs(odd_documents)]
    first = {}
    for order, _, data in docs:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(order, first.get(data[k:k + 50], order))
    expected = Counter()
    for order, i, data in docs:
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < order:
                gone[k:k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        expected[i, bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans] += 1
    for large in (4 << 20, 200, 1):  # the smaller, the more anchors are settled string by string
        monkeypatch.setattr(suffix_dedup, "LARGE_ANCHOR_BYTES", large)
        rows = suffix_dedup.remove_repeated_passages(spark, odd_documents, keep_row=True).collect()
        assert Counter((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in rows) == expected
        assert all(r.text == bytes(r.kept).decode("utf-8", "ignore") for r in rows)
    assert suffix_dedup.remove_repeated_passages(spark, no_documents).count() == 0


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(2)
    for _ in range(500):
        text = draw.integers(0, draw.choice([1, 2, 4, 256]), draw.integers(1, 60)).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, 100).tolist() == sorted(range(len(data)), key=lambda k: data[k:])


def test_packing_keeps_every_id_once(spark, odd_documents, no_documents):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = pack_documents(spark, odd_documents, path("byte_bpe_50k.json"), end_id=1, length=64, max_open=3).collect()
    encoded = Counter(tuple([*library.encode(t, add_special_tokens=False).ids, 1]) for _, t in pairs(odd_documents))
    ids = [i for text, n in encoded.items() for i in text * n]
    assert Counter(i for r in rows for i in np.frombuffer(r.ids, "<u4").tolist()) == Counter(ids)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    lengths = []
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    assert sum(n != 64 for n in lengths) <= 1 and max(lengths) == 64
    assert pack_documents(spark, no_documents, path("byte_bpe_50k.json"), end_id=1).count() == 0


def test_token_files_round_trip(spark, odd_documents, no_documents):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for docs in (odd_documents, no_documents):
        folder = new_work_dir(spark, "tokens")
        manifest = write_token_files(spark, docs, folder, path("word_bpe_49k.json"), end_id=2, vocab_size=49_408)
        rows = sorted(read_token_files(spark, manifest, folder).collect(), key=lambda r: r.start)
        assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == Counter(
            (i, (*library.encode(t, add_special_tokens=False).ids, 2)) for i, t in pairs(docs))
        assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
        known = [r.doc_id for r in rows if r.doc_id is not None]
        assert known == sorted(known)


def test_pieces_match_library(spark, odd_documents, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    expected = Counter()
    for i, t in pairs(odd_documents):
        ids = library.encode(t, add_eos=True)
        spans = [(p.begin, p.end) for p in library.encode(t, return_type="proto").pieces]
        expected[i, tuple(ids), tuple(spans), library.decode(ids)] += 1
    rows = encode_pieces(spark, odd_documents, path("piece_bpe_32k.model")).collect()
    assert Counter((r.doc_id, tuple(r.ids), tuple(zip(r.begins, r.ends))[:-1], r.decoded) for r in rows) == expected
    assert encode_pieces(spark, no_documents, path("piece_bpe_32k.model")).count() == 0


def test_compiled_character_map():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    library = SentencePieceNormalizer(rule_name="nfkc")
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    for text in ("ﬁne ① Ｗide é", "plain", "", "株式会社 ㍿", "ｶﾞ"):
        normal, sources = Normalizer(spec).normalize(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(sources) == len(normal) + 1 and sources[-1] == len(text.encode())


def test_languages(spark, odd_documents, no_documents):
    words = {"aa": "the of and shall with", "bb": "der und nicht mit eine"}
    docs = spark.createDataFrame([(k, " ".join([words[lang]] * 9), lang) for k in range(120) for lang in [["aa", "bb"][k % 2]]],
                                 "doc_id long, text string, lang string")
    rows = identify_languages(spark, docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert unseen and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in unseen)
    odd = identify_languages(spark, odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert {r.lang_pred for r in odd} <= {"aa", "bb", "und"} and any(r.lang_pred == "und" for r in odd)
    assert identify_languages(spark, no_documents).count() == 0


def test_license_notices(spark, odd_documents, no_documents):
    wrapped = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General " \
        "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or (at your " \
        "option) any later version."
    docs = spark.createDataFrame([(1, "éé text. Released under the MIT License. more"), (2, wrapped), (3, "a free license"),
                                  (4, "Licensed under the Apache License, Version 2.0." * 2)], "doc_id long, text string")
    found = find_licenses(spark, docs).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(1, "MIT"): 1, (2, "GPL-3.0"): 1, (4, "Apache-2.0"): 2}
    assert next((r.start, r.end) for r in found if r.doc_id == 1) == (11, 41)
    assert find_licenses(spark, odd_documents).count() == find_licenses(spark, no_documents).count() == 0


def test_close_licenses_are_told_apart():
    index = NoticeIndex(NOTICES)

    def names(text):
        return [index.names[k] for k, _ in _findings(text, index, 0.8)]
    for name, text in NOTICES:
        assert names(f"some words before. {text} And some after.") == [name], text
    gnu = "it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation; either version " \
        "{} of the License, or\n * (at your option) any later version."
    for text, expected in {
            "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
            "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"], "Licensed under CC BY 7.0.": [],
            "Released under the XYZ License.": [], "Licensed under the Apache License, Version 1.0.": [],
            "This program is free software; you can redistribute it and/or modify\n * " + gnu.format("General", 2): ["GPL-2.0"],
            "This library is free software; you can redistribute it and/or modify\n * " + gnu.format("Lesser General", 2.1): ["LGPL-2.1"],
            "This program is free software: you can redistribute it and/or modify\n * " + gnu.format("Affero General", 3): ["AGPL-3.0"],
    }.items():
        assert names(text) == expected, text


def test_top_products(spark):
    draw = np.random.default_rng(4)
    rows = [(k, v) for k, v in enumerate(draw.normal(size=(700, 6)).round(1).tolist())]
    rows += [(3, rows[3][1]), (700, None), (720, [1.0, None] + [0.0] * 4), (740, [float("nan")] * 6), (761, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = [(k, np.floor(64 * np.array(v + [0.0] * (6 - len(v))))) for k, v in rows
            if v is not None and all(x is not None and x == x for x in v)]
    expected = Counter()
    for q, (i, v) in enumerate(good):
        if i % 20 == 0:
            others = sorted((-int(w @ v), j) for p, (j, w) in enumerate(good) if p != q)[:20]
            expected.update((i, n + 1, j, -s) for n, (s, j) in enumerate(others))
    asks = F.col("vec_id") % 20 == 0
    assert Counter(map(tuple, top_inner_products(spark, table, asks).collect())) == expected
    assert top_inner_products(spark, table.limit(0), asks).count() == 0
