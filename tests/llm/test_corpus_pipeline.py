"""Stages of the corpus preparation over small tables with odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import with_known_language, without_copies, without_near_copies, without_repeated_passages
from tidemark.llm.language_id import held_out


@pytest.mark.parametrize("label", [lambda: F.lit(None), lambda: F.when(held_out(), "aa"), lambda: F.lit("und")],
                         ids=["null", "held out", "und"])
def test_texts_with_letters_stay_without_usable_labels(spark, odd_documents, label):
    docs = odd_documents.withColumn("lang", label().cast("string"))
    expected = Counter(r for r in docs.collect() if any(c.isalpha() for c in r.text or ""))
    assert Counter(with_known_language(spark, docs, "").collect()) == expected


def test_documents_without_a_label_get_the_predicted_language(spark):
    """Two invented languages with letters of their own."""
    words = {"aa": "kelo mira tuko sela", "bb": "жуг щорб ыфта цэм"}
    rows = [(k, f"{words[lang]} {k} " * 20, None if k % 7 == 0 else lang, lang) for k in range(120) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame(rows + [(500, "12 34", "aa", "")], "doc_id long, text string, lang string, source string")
    got = with_known_language(spark, docs, "").collect()
    assert len(got) == 120 and all(r.lang == r.source for r in got)


@pytest.mark.parametrize("stage", [with_known_language, without_copies, without_near_copies, without_repeated_passages])
def test_stages_keep_columns_and_take_odd_and_no_rows(spark, odd_documents, no_documents, stage):
    kept = stage(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    everyone = Counter(r.doc_id for r in odd_documents.select("doc_id").collect())
    assert ids and not Counter(ids) - everyone
    assert stage(spark, no_documents, "").collect() == []
