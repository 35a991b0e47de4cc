"""Encoding whole columns with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words whose ids a Python worker keeps; beyond that it starts afresh.
CACHED_WORDS = 400_000
_MARKS = ".,;:!?"


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file, a few MB, for all tasks; only the session's own machine needs the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=4)
def encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, kept from task to task."""
    return WordEncoder(definition)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the 256 byte values: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _KnownWords(dict):
    """The ids of words; those of a new word are worked out when it is first asked for."""

    def __init__(self, learn: Callable[[str], bytes]) -> None:
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        return self.learn(word)


class WordEncoder:
    """The ids that the library gives for a text, taken word by word where words don't affect each other.

    Two kinds of tokenizer are recognised by how they treat spaces: some drop
    white space, some join a single space to the word behind it. For these a
    text falls into words with known ids. Anything else, and texts with
    other runs of white space, go through the library whole.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        plain, joined = (self._whole("b c") == self._whole("b") + self._whole(x) for x in ("c", " c"))
        self.spaces = "dropped" if plain and self._whole(" \n ") == b"" else "joined" if joined else "other"
        self.letters = _byte_letters()
        self.split = self.library.model.tokenize
        self.written = [i.to_bytes(4, "little") for i in range(self.library.get_vocab_size())]
        self.words = _KnownWords(lambda word: self._learn(word, ""))
        self.spaced = _KnownWords(lambda word: self._learn(word, " "))

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: str, space: str) -> bytes:
        known = self.spaced if space else self.words
        bare = word.rstrip(_MARKS)
        if not bare.isalpha() or not bare.isascii() and max(bare) > "ÿ":
            ids = self._whole(space + word)
        elif len(bare) < len(word):
            # Not kept: the word and the marks are.
            return known[bare] + self.words[word[len(bare):]]
        else:
            # Latin letters only: one unit of the model, so its normaliser and splitter can be left out.
            unit = word.lower() if self.spaces == "dropped" else word
            if space or not unit.isascii():
                unit = "".join([self.letters[b] for b in (space + unit).encode()])
            ids = b"".join([self.written[t.id] for t in self.split(unit)])
        known[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers, without special tokens."""
        if len(self.words) + len(self.spaced) > CACHED_WORDS:
            self.words.clear()
            self.spaced.clear()
        if self.spaces == "dropped":
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        lines = [line.split(" ") for line in text.split("\n")]
        if self.spaces == "other" or any("" in line for line in lines):
            return self._whole(text)
        parts: list[bytes] = []
        for line in lines:
            if parts:
                parts.append(self.words["\n"])
            parts.append(self.words[line[0]])
            parts += map(self.spaced.__getitem__, line[1:])
        return b"".join(parts)


def encoded(definition: Broadcast, texts: list[str | None], end_id: int | None) -> Iterator[bytes]:
    """The ids of each text (null: empty), then the end id if there is one."""
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    words = encoder(definition.value)
    for text in texts:
        yield words.ids(text or "") + tail
