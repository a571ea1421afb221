"""Whole texts to token ids.

Plain byte-level vocabularies, and lower-case ones that mark the ends of words,
are encoded by ``tiktoken``, which gives the same ids as ``tokenizers`` in a
fraction of the time.  All others go through ``tokenizers``.  Ids are held in
``bytes`` as unsigned 32-bit integers, little-endian on the machines Spark runs on.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import cache

import regex

ID_BYTES = 4

# How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space of this length exhausts the backtracking of ``tiktoken``'s pattern search.
LONG_GAP = re.compile(r"\s{100000}")

# How lower-case vocabularies split a text, and how their tokens mark the end of a word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# ``tiktoken`` takes time with the square of a word's length.
LONG_WORD = 2000

_LOADED: dict[str, ByteEncoder | WordEncoder | PlainEncoder] = {}


@cache
def load_tokenizer(path: str):
    """A vocabulary file in the ``tokenizers`` library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _bytes_of_characters() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 characters as themselves and all other bytes, in order, from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Token ids of whole texts by a byte-level vocabulary file without normalisation."""

    def __init__(self, path: str, vocabulary: dict):
        import tiktoken

        self.path = path
        byte_of = _bytes_of_characters()
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def reads(vocabulary: dict) -> bool:
        split, model = vocabulary["pre_tokenizer"] or {}, vocabulary["model"]
        return (
            vocabulary["normalizer"] is None and model["type"] == "BPE"
            and (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) == ("ByteLevel", True, False)
            and not any(model.get(k) for k in ("dropout", "end_of_word_suffix", "continuing_subword_prefix", "ignore_merges"))
        )

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        ids = (self._with_long_gap(t) if t and LONG_GAP.search(t) else self.encoding.encode_ordinary(t or "") for t in texts)
        return [array("I", i).tobytes() for i in ids]

    def _with_long_gap(self, text: str) -> list[int]:
        return load_tokenizer(self.path).encode(text, add_special_tokens=False).ids


class WordEncoder:
    """Token ids of whole texts by a lower-case vocabulary file whose tokens mark the end of a word.

    The words are parted by single spaces first, and the space after a word stands for its end mark.
    """

    def __init__(self, path: str, vocabulary: dict):
        import tiktoken

        self.path = path
        byte_of, special = _bytes_of_characters(), {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {}
        for token, i in vocabulary["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix(WORD_END)
                ranks[bytes(map(byte_of.__getitem__, stem)) + b" " * (len(stem) < len(token))] = i
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.apart = regex.compile(WORD_PATTERN.replace("|[\\p{L}]+", ""))  # all words but those of letters
        self.alike: dict[str, bool] = {}

    @staticmethod
    def reads(vocabulary: dict) -> bool:
        steps = (vocabulary["normalizer"] or {}).get("normalizers", [])
        splits = (vocabulary["pre_tokenizer"] or {}).get("pretokenizers", [])
        model = vocabulary["model"]
        return (
            [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
            and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and (splits[0]["pattern"], splits[0]["behavior"], splits[0]["invert"]) == ({"Regex": WORD_PATTERN}, "Removed", True)
            and (splits[1]["add_prefix_space"], splits[1]["use_regex"]) == (False, False)
            and (model["type"], model["end_of_word_suffix"]) == ("BPE", WORD_END)
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )

    def _fast(self, text: str) -> list[int] | None:
        """The ids of a text, or None if it holds a word too long for ``tiktoken``'s merging."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # Python has another small sigma at word ends
        words = self.apart.sub(r" \g<0> ", text.lower()).split()
        if len(text) > LONG_WORD and max(map(len, words), default=0) > LONG_WORD:
            return None
        return self.encoding.encode_ordinary(" ".join(words) + " ") if words else []

    def _slow(self, text: str) -> list[int]:
        return load_tokenizer(self.path).encode(text, add_special_tokens=False).ids

    def _known(self, character: str) -> bool:
        """Whether both libraries treat a character alike; their Unicode versions differ.  Each is tried once."""
        if character not in self.alike:
            trial = f"ab{character}cd {character}"
            self.alike[character] = self._fast(trial) == self._slow(trial)
        return self.alike[character]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        strange = {c for c in set().union(*(t for t in texts if t)) if not self._known(c)}
        out = []
        for text in texts:
            ids = self._fast(text or "") if not strange or strange.isdisjoint(text or "") else None
            out.append(array("I", self._slow(text) if ids is None else ids).tobytes())
        return out


class PlainEncoder:
    """Token ids of whole texts by any other vocabulary file."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        found = self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]


def encoder(path: str) -> ByteEncoder | WordEncoder | PlainEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _LOADED:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        fast = next((kind for kind in (ByteEncoder, WordEncoder) if kind.reads(vocabulary)), None)
        _LOADED[path] = fast(path, vocabulary) if fast else PlainEncoder(path)
    return _LOADED[path]
