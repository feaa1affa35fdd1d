"""Splitting texts the way a word-level BPE tokenizer does, with each piece encoded once per worker.

The library normalises a text, cuts it into pre-tokens (letter runs, single
digits, symbol runs, a few English endings) and encodes each pre-token on its
own, so the ids of a text are the ids of its pre-tokens in order. Encoding a
pre-token once and looking it up afterwards gives the same ids many times
faster than encoding every text in full.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

# Normalisation and split rules for which the fast path below is exact.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _latin(kind: str) -> str:
    """Characters up to U+017F of one Unicode category group, as a regex class."""
    return "".join(re.escape(chr(i)) for i in range(0x180) if unicodedata.category(chr(i))[0] == kind)


_SPACE = r"\t-\r \x85\xa0"
_PRETOKEN = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)|[{_latin('L')}]+|[{_latin('N')}]|[^{_SPACE}{_latin('L')}{_latin('N')}]+"
)
_OUTSIDE = re.compile("[^\\x00-ſ]")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character: itself if printable, else from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PreTokenizer:
    """Cuts texts into pre-tokens and encodes single pre-tokens or whole texts.

    ``split`` returns None for a text it can't cut exactly as the library
    does: one with characters beyond U+017F, with a special token's string,
    or any text when the tokenizer follows other rules. Use ``encode`` there.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(self.tokenizer.to_str())
        steps = [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers", [])]
        cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.exact = steps == NORMALIZERS and cuts[0].get("pattern", {}).get("Regex") == SPLIT
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")
        self.letters = _byte_letters()

    def split(self, text: str) -> list[str] | None:
        if not self.exact or not text.isascii() and _OUTSIDE.search(text) or self.special.search(text):
            return None
        return _PRETOKEN.findall(text.lower())

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_pretoken(self, piece: str) -> list[int]:
        written = piece.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(written)]


class Cache(dict):
    """Key -> value, computed on a miss. Entries of ``known`` stay.

    Once ``limit`` further entries are held they become the older half, which
    is asked before a value is computed again, so what is used often survives.
    """

    def __init__(self, compute, known: dict | None = None, limit: int = 250_000):
        super().__init__(known or {})
        self.compute, self.known, self.limit = compute, known or {}, limit + len(known or {})
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
            self.update(self.known)
        self[key] = value
        return value
