"""Language identification with a convolutional network over bytes, learned from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.byte_network import ByteNetwork, train, windows_of
from tidemark.llm.common import row_key, stored
from tidemark.session import ship_package

UNKNOWN = "und"
HELD_OUT_SHARE = 5
WINDOWS_AT_ONCE = 256


def held_out(id_col: str = "doc_id") -> Column:
    """True for the documents that training must not see: a fifth, by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_OUT_SHARE == 0, F.lit(False))


def fit_languages(docs: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 4, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> ByteNetwork | None:
    """Train on about ``docs_per_language`` labelled documents of each language, the bound of
    what reaches the driver, and ``windows_per_doc`` windows drawn from each. The documents
    are picked by a hash of their ids. The label "und" names no language and counts as none.
    No labelled text gives no network."""
    labelled = docs.where((F.col(lang_col) != UNKNOWN) & ~held_out(id_col) & F.col(text_col).rlike("\\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}  # one row per language
    if not counts:
        return None
    picks = F.lit(False)
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30))
    for lang, n in counts.items():
        picks |= (F.col(lang_col) == lang) & (place <= int((1 << 30) * min(1.0, docs_per_language / n)))
    classes, draw = sorted(counts), np.random.default_rng(seed)
    # Any window of the whole text can be drawn, but only the drawn ones leave the executors.
    size = F.octet_length(text_col)
    starts = F.array(*(F.floor(F.rand(seed + k) * F.greatest(size - 255, F.lit(1))).cast("int")
                       for k in range(windows_per_doc)))
    sample = labelled.where(picks).select(
        F.col(lang_col), F.transform(starts, lambda s: F.substring(F.encode(text_col, "UTF-8"), s + 1, F.lit(256))))
    windows, labels = [], []
    for lang, parts in sample.collect():
        for part in parts:
            windows.append(windows_of(bytes(part))[0])
            labels.append(classes.index(lang))
            if draw.random() < 0.2:  # short texts occur too
                windows.append(windows_of(bytes(part)[:int(draw.integers(20, 120))])[0])
                labels.append(classes.index(lang))
    if not labels:
        return None
    return train(np.array(windows), np.array(labels), classes, seed=seed)


def identify_languages(spark: SparkSession, docs: DataFrame, network: ByteNetwork | None = None,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       keep_row: bool = False) -> DataFrame:
    """Predict the language of every whole text, with a given network or one fitted to ``docs``.

    Returns one row per document: row_key, doc_id, held_out, lang_pred, score (the mean
    probability over the text's windows). A null text, or one without a letter, is "und"
    with score 0, and only such a text is. If there was nothing to learn from, the other texts
    have a null lang_pred and score. Null ids and labels are allowed; repeated rows are
    predicted each; other columns are ignored. An empty table gives an empty result. With
    ``keep_row`` the whole row comes along as ``source``, so nothing needs to be joined back.
    """
    ship_package(spark)
    docs = stored(spark, docs)
    network = network or fit_languages(docs, id_col=id_col, text_col=text_col, lang_col=lang_col)

    def predict(batches):
        for batch in batches:
            langs, scores = [], []
            for text, known in zip(batch.column(0), batch.column(1).to_pylist()):
                if not known or network is None:
                    langs.append(None if known else UNKNOWN)
                    scores.append(None if known else 0.0)
                    continue
                data = text.as_py().encode("utf-8", "surrogatepass")
                windows = windows_of(data)
                sizes = np.full(len(windows), 256.0)
                sizes[-1] -= len(windows) * 256 - len(data)
                total = sum(sizes[a:a + WINDOWS_AT_ONCE] @ network.probabilities(windows[a:a + WINDOWS_AT_ONCE])
                            for a in range(0, len(windows), WINDOWS_AT_ONCE)) / sizes.sum()
                langs.append(network.classes[int(total.argmax())])
                scores.append(min(1.0, float(total.max())))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names[2:], "lang_pred", "score"])

    rows = docs.select(
        text_col, F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)).alias("known"),
        row_key(docs).alias("row_key"), F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"),
        *([F.struct(*docs.columns).alias("source")] if keep_row else []))
    return rows.mapInArrow(predict, T.StructType(rows.schema.fields[2:]).add("lang_pred", "string").add("score", "double"))
