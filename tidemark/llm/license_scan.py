"""Licence notices in documents: winnowed fingerprints find candidates, a banded alignment confirms them.

Texts are folded to lower-case letters, digits and blanks, byte for byte, so positions stay.
From every window of a text the smallest hash of its short strings is its fingerprint: a
document and a notice that share a whole window share a fingerprint. An inverted index of
the notices' fingerprints gives the candidates and the offset between the two texts.
Licences with nearly the same wording are told apart by their names and version numbers, which
have to agree, and by the alignment: where notices overlap, only the best one counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Rows, texts
from tidemark.llm.fingerprints import STARTS_AT_ONCE, smallest_hashes
from tidemark.llm.license_texts import NOTICES, TELLING_WORDS
from tidemark.session import ship_package

FOLD = bytes(b if bytes([b]).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")
WINDOW = 20
GRAM = 12
BAND = 8
NAMES = frozenset(word.encode() for word in TELLING_WORDS)
VERSION = re.compile(rb"v?([0-9]+)")
FINDING = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("notice", pa.int32()),
                     ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def telling(words: list[bytes]) -> tuple[Counter, Counter]:
    """The words that name a licence, and the numbers."""
    return Counter(w for w in words if w in NAMES), Counter(m[1] for w in words if (m := VERSION.fullmatch(w)))


class NoticeIndex:
    """The notices' words, and their fingerprints with the places where they occur."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        folded = [text.encode().translate(FOLD) for _, text in notices]
        self.words = [WORD.findall(text) for text in folded]
        self.counts = [Counter(words) for words in self.words]
        self.telling = [telling(words) for words in self.words]
        self.sizes = [len(text) for text in folded]
        places = defaultdict(list)
        for k, text in enumerate(folded):
            if len(text) < WINDOW:
                raise ValueError(f"notice {k} is shorter than {WINDOW} bytes")
            values = smallest_hashes(text, WINDOW, GRAM)
            # A run of windows with one fingerprint counts once, as in ``candidates``: few starts to align.
            for at in [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]:
                places[int(values[at])].append((k, at))
        self.places = dict(places)
        self.prints = np.array(sorted(places), np.uint64)

    def candidates(self, folded: bytes) -> set[tuple[int, int]]:
        """(notice, where it would begin), one for each stretch of shared fingerprints."""
        found = set()
        for begin in range(0, len(folded) - WINDOW + 1, STARTS_AT_ONCE):
            values = smallest_hashes(folded[begin:begin + STARTS_AT_ONCE + WINDOW - 1], WINDOW, GRAM)
            at = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            near = np.minimum(np.searchsorted(self.prints, values[at]), len(self.prints) - 1)
            for k in at[self.prints[near] == values[at]].tolist():
                found.update((notice, begin + k - place) for notice, place in self.places[int(values[k])])
        return found


def align(notice: list[bytes], text: list[bytes], shift: int, band: int = BAND) -> tuple[int, int, int, int]:
    """Align two word lists within ``band`` words of the diagonal that starts at ``shift``.

    A match gains 2, a word skipped on either side costs 1. Returns the best alignment's
    score, its number of matched words, and its first and last word in ``text``.
    """
    nothing = (0, 0, -1, -1)  # score, matches, first, last
    before: dict[int, tuple[int, int, int, int]] = {}
    best = nothing
    for i, word in enumerate(notice):
        now: dict[int, tuple[int, int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            options = [nothing]
            if text[j] == word:
                score, matches, first, _ = before.get(j - 1, nothing)
                options.append((score + 2, matches + 1, first if first >= 0 else j, j))
            for cell in (before.get(j), now.get(j - 1)):
                if cell and cell[0] > 1:
                    options.append((cell[0] - 1, *cell[1:]))
            now[j] = max(options)
            best = max(best, now[j], key=lambda cell: (cell[0], -abs(cell[2] - shift)))
        before = now
    return best


def _findings(text: str, index: NoticeIndex, least: float) -> dict[tuple[int, int], tuple[float, int]]:
    """(notice, start) to (coverage, end), in bytes of the text; no two overlap."""
    folded = text.encode().translate(FOLD)
    found, tried = [], set()
    done: dict[int, int] = {}
    for notice, begin in sorted(index.candidates(folded)):
        if begin < done.get(notice, -1):
            continue  # inside the notice found last
        words, slack = index.words[notice], BAND * 8
        low = max(0, begin - slack)
        while 0 < low < len(folded) and folded[low - 1] != 32:
            low -= 1
        region = [(m.group(), low + m.start(), low + m.end())
                  for m in WORD.finditer(folded[low:begin + index.sizes[notice] * 5 // 4 + slack])]
        there = [w for w, _, _ in region]
        if (index.counts[notice] & Counter(there)).total() < least * len(words):
            continue  # too few of the words, in whatever order
        shift = sum(start < begin for _, start, _ in region)
        place = notice, region[shift][1] if shift < len(region) else len(folded)
        if place in tried:
            continue
        tried.add(place)
        score, matches, first, last = align(words, there, shift)
        if matches < least * len(words):
            continue
        names, numbers = telling(there[first:last + 1])
        if names == index.telling[notice][0] and numbers >= index.telling[notice][1]:
            found.append((score, matches / len(words), notice, region[first][1], region[last][2]))
            done[notice] = region[last][2] - WINDOW
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for _, coverage, notice, start, end in sorted(found, reverse=True):
        if all(end <= a or b <= start for (_, a), (_, b) in best.items()):
            best[notice, start] = coverage, end
    return best


def find_licenses(spark: SparkSession, docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  least_coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in whole texts, also wrapped or slightly changed ones. Where several
    fit the same words, the best one is reported.

    Returns one row per notice found: doc_id, license, notice (its number in ``notices``),
    coverage (the share of its words that match), start and end in the text's UTF-8 bytes.
    Documents without a notice, null and empty ones give no row; repeated rows are scanned
    each; other columns are ignored.
    """
    ship_package(spark)

    def scan(batches):
        index, out = NoticeIndex(notices), Rows(FINDING)
        for doc_id, text in texts(batches):
            for (notice, start), (coverage, end) in _findings(text, index, least_coverage).items():
                out.add(doc_id, index.names[notice], notice, coverage, start, end)
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        scan, "doc_id long, license string, notice int, coverage double, start long, end long")
