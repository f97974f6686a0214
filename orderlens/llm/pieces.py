"""Token ids of texts by a tokenizer file, encoding each distinct pre-token once per worker.

A byte-pair tokenizer cuts a text into pre-tokens and encodes each on its own, so the ids of
a pre-token can be kept. Latin texts are cut by a pattern here, all others by the pre-tokenizer
of the tokenizers library.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: Pre-tokens whose ids a worker keeps; beyond it starts anew.
KEPT = 800_000

_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: Characters of which this module knows class and lower case: Latin ones and usual punctuation.
_KNOWN = re.compile("[\x00-įı-ſ‐-‧‰-⁞€]*")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How the two supported kinds of tokenizer cut a text.
_BYTE_LEVEL = re.compile(
    f"{_ENDINGS}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_LOWER_WORDS = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes for
    themselves, the others by characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Ids(dict):
    """The ids of pre-tokens as bytes, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        ids = self[piece] = array("I", self.encode(piece)).tobytes()
        return ids


class PieceTokenizer:
    """Encodes texts as the tokenizers library does without added special tokens."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path) as file:
            parts = json.load(file)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in parts["added_tokens"])
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(names)})").split if names else lambda text: [text]
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        norms = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        kind = [s["type"] for s in steps], steps[-1].get("use_regex"), norms
        self.lower = bool(norms)
        self.cut = {
            str((["ByteLevel"], True, [])): _BYTE_LEVEL.findall,
            str((["Split", "ByteLevel"], False, ["NFC", "Replace", "Lowercase"])): _LOWER_WORDS.findall,
        }.get(str(kind))
        if not plain or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
            raise ValueError(f"{path} does not cut texts into pre-tokens of their own bytes")
        self.letters = byte_letters()
        self.model = self.library.model
        self.known = _Ids(self.piece_ids)

    def pieces(self, text: str) -> list[str]:
        """The text's pre-tokens; special tokens that it writes out are pieces of their own."""
        if self.cut and _KNOWN.fullmatch(text) and not any(s in text for s in self.special):
            return self.cut(text.lower() if self.lower else text)
        out = []
        for part in self.split_special(text):
            if part in self.special:
                out.append(part)
            elif part:
                out += self._library_pieces(part)
        return out

    def _library_pieces(self, text: str) -> list[str]:
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.special:  # no other text is cut to such a piece
            return [self.special[piece]]
        if piece.isascii() and piece.isprintable():  # only a blank is written differently
            return [t.id for t in self.model.tokenize(piece.replace(" ", self.letters[32]))]
        return [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.known.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process and file."""
    return PieceTokenizer(path)
