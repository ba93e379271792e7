"""Token ids of many texts as the tokenizers library gives them, at a fraction of its cost.

Two common kinds of tokenizer file are byte-pair encodings whose merges stand
in the order of their ids: byte-level files, and word-end files, which end
every word with ``</w>``.  tiktoken applies the same merges several times as
fast, given the file's own vocabulary.  Files of any other kind, and the few
texts whose characters could be read in two ways, go to tokenizers itself, so
the ids are always those of the file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# How the two kinds of files cut a text into pieces that no token crosses.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_END_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# What those files say about normalising and splitting, without options that change nothing here.
_WORD_END_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# Ends a word in the texts and vocabulary handed to tiktoken; texts that hold it go to tokenizers.
_WORD_END = "\x01"

# Lower-casing this letter depends on its neighbours in Python, but not in tokenizers.
_SIGMA = "Σ"

# Byte-level files show each byte as a character: visible Latin-1 ones as themselves, the others from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SHOWN = dict(zip(sorted(set(range(256)) - _VISIBLE), range(0x100, 0x200))) | {b: b for b in _VISIBLE}
_BYTES = {chr(shown): byte for byte, shown in _SHOWN.items()}


def token_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary entry stands for."""
    return bytes(map(_BYTES.__getitem__, token))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file.

    With ``specials_as_text`` the strings of special tokens are ordinary text
    where they occur in a text, otherwise they become their ids.
    """

    def __init__(self, path: str, specials_as_text: bool = False) -> None:
        self._path, self._specials_as_text = path, specials_as_text
        self._file = self._read()
        self._specials = [] if specials_as_text else [t["content"] for t in self._file["added_tokens"]]
        self._fast = self._byte_level() or self._word_end()
        del self._file

    def _read(self) -> dict:
        with open(self._path, encoding="utf-8") as file:
            return json.load(file)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself; few workers need it, and it takes more memory than all else here."""
        found = Tokenizer.from_file(self._path)
        found.encode_special_tokens = self._specials_as_text
        return found

    def tokens(self) -> dict[str, int]:
        """All tokens but the added ones, with their ids."""
        return self._read()["model"]["vocab"]

    def _vocabulary(self) -> dict[str, int] | None:
        """Tokens and ids without special tokens, if ids follow the order of the merges."""
        model = self._file["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            return None
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        special = {t["content"] for t in self._file["added_tokens"]}
        return {t: i for t, i in model["vocab"].items() if t not in special} if made == sorted(made) else None

    def _byte_level(self):
        """An encoding function for byte-level files, None for others."""
        splitter, vocabulary = self._file["pre_tokenizer"] or {}, self._vocabulary()
        plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        if not vocabulary or not plain or self._file["normalizer"] or self._file["model"]["end_of_word_suffix"]:
            return None
        ranks = {token_bytes(t): i for t, i in vocabulary.items()}
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _word_end(self):
        """An encoding function for word-end files, None for others."""
        splitters, vocabulary = (self._file["pre_tokenizer"] or {}).get("pretokenizers", []), self._vocabulary()
        steps = [n["type"] for n in (self._file["normalizer"] or {}).get("normalizers", [])]
        pattern = splitters[0].get("pattern", {}).get("Regex") if splitters else None
        if not vocabulary or steps != _WORD_END_NORMALIZERS or pattern != WORD_END_PIECES or self._file["model"]["end_of_word_suffix"] != "</w>":
            return None
        ranks = {}
        for token, i in vocabulary.items():
            ends = token.endswith("</w>") and token != "</w>"
            ranks[token_bytes(token[:-4]) + _WORD_END.encode() if ends else token_bytes(token)] = i
        merge = tiktoken.Encoding("word-end", pat_str=f"[^{_WORD_END}]+{_WORD_END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        words = regex.compile(WORD_END_PIECES)

        def encode(text: str) -> list[int]:
            if _WORD_END in text or _SIGMA in text:
                return self.tokenizer.encode(text, add_special_tokens=False).ids
            found = words.findall(unicodedata.normalize("NFC", text).lower())
            return merge(_WORD_END.join(found) + _WORD_END) if found else []

        return encode

    def ids(self, text: str) -> list[int]:
        """The ids of one text."""
        if self._fast and not any(s in text for s in self._specials):
            return self._fast(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL counts as empty."""
        for text in texts:
            yield array("I", self.ids(text or "")).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, specials_as_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, kept for as long as the Python worker lives."""
    # Spark runs a worker per core; more threads in each would only wait for one another.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, specials_as_text)
