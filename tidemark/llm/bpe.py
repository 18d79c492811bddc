"""Byte-pair encoding exactly as the tokenizers library does it, several times as fast.

Plain texts go through a faster merger over the same vocabulary. Texts with other scripts,
control characters or special tokens are cut where no token can cross, and the library
encodes the pieces; the ids of frequent pieces are kept.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np

LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"  # all but one whose lower case has two characters
# In any text, a single blank or line end between two visible characters begins a new token.
VISIBLE = re.compile(r"(?<=\S)(?=[ \n]\S)")
# Byte-level vocabularies write visible bytes as themselves and the others as characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES_OF_SIGNS = {256 + k: b for k, b in enumerate(sorted({*range(256)} - {*SHOWN}))}
# How byte-level vocabularies split a text into words: with the blank before each word, or, where the
# end of a word is marked, without white space.
WITH_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WITHOUT_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BLANK, LETTER, DIGIT, OTHER = range(4)
KINDS = np.array([BLANK if c in "\t\n\r " else DIGIT if c in "0123456789" else LETTER if re.match(f"[{LETTERS}]", c)
                  else OTHER for c in map(chr, range(0x250))], np.uint8)


class PieceIds(dict):
    """Ids of pieces of text, as little-endian unsigned 32-bit integers, in at most ``max_bytes``
    of memory: once half of it is full, pieces not used since the last such time are forgotten."""

    ENTRY_BYTES = 200  # what Python needs for an entry besides its characters and ids

    def __init__(self, encode, max_bytes: int = 64 << 20, max_length: int = 48):
        super().__init__()
        self.encode, self.max_bytes, self.max_length = encode, max_bytes, max_length
        self.older: dict[str, bytes] = {}
        self.bytes = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.encode(piece), "<u4").tobytes()
        if len(piece) <= self.max_length:
            self[piece] = ids
            self.bytes += self.ENTRY_BYTES + len(piece) + len(ids)
            if self.bytes > self.max_bytes // 2:
                self.older, self.bytes = dict(self), 0
                self.clear()
        return ids


def mark_word_ends(text: str) -> str:
    """The words of a lower-cased plain text, each followed by a NUL character, without white space."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]  # the lower case of some letters lies beyond; the last kind is a letter
    ends = (kinds != BLANK) & ((kinds == DIGIT) | (kinds != np.append(kinds[1:], BLANK)))
    copies = (kinds != BLANK) + ends.astype(np.int64)
    marked = np.repeat(codes, copies)
    marked[(np.cumsum(copies) - 1)[ends]] = 0
    return marked.tobytes().decode("utf-32-le")


def plain_text_encoder(config: dict) -> Callable[[str], bytes] | None:
    """A fast encoder of plain texts, or None if the vocabulary isn't of a known form.

    It always merges the pair with the smallest id first. That is the order of the vocabulary's
    merges where ids were given in that order.
    """
    import tiktoken
    model, splitter, vocab = config["model"], config["pre_tokenizer"], config["model"]["vocab"]
    end = model.get("end_of_word_suffix") or ""
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    units = [i for token, i in vocab.items() if len(token.removesuffix(end) or token) == 1]
    known = (splitter["pretokenizers"][0]["pattern"] == {"Regex": WITHOUT_BLANKS} if end and "pretokenizers" in splitter
             else not end and splitter.get("use_regex") and not splitter["add_prefix_space"])
    if not known or any(a >= b for a, b in zip([max(units), *merged], merged)):
        return None
    ranks, used = {}, {*units, *merged}
    for token, i in vocab.items():
        if i in used:
            stem = token.removesuffix(end) if end else token
            ranks[stem.translate(BYTES_OF_SIGNS).encode("latin-1") + b"\0" * (stem != token)] = i
    merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00" if end else WITH_BLANKS, mergeable_ranks=ranks,
                               special_tokens={})
    if end:
        return lambda text: merger.encode_to_numpy(mark_word_ends(text.lower())).astype("<u4").tobytes()
    return lambda text: merger.encode_to_numpy(text).astype("<u4").tobytes()


class TextEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does,
    for byte-level vocabularies; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        config = json.loads(tokenizer_json)
        special = [re.escape(t["content"]) for t in config["added_tokens"]]
        self.not_plain = re.compile("|".join([rf"[^\t\n\r\x20-\x7e{LETTERS}]", *special]
                                             + ["'"] * bool(config["model"].get("end_of_word_suffix"))))
        self.encode_plain = plain_text_encoder(config)
        self.ids = PieceIds(lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids)

    def __call__(self, text: str) -> bytes:
        if self.encode_plain and not self.not_plain.search(text):
            return self.encode_plain(text)
        return b"".join(map(self.ids.__getitem__, VISIBLE.split(text)))


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_json: bytes) -> TextEncoder:
    """The encoder of a worker process: the vocabulary and the ids of frequent pieces stay from task to task."""
    return TextEncoder(tokenizer_json)


def read_model(path: str) -> bytes:
    """A tokenizer file, read once where the job is started; tasks get its bytes."""
    with open(path, "rb") as f:
        return f.read()
