"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Words that a worker remembers; beyond that it starts anew.
REMEMBERED = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """The packed ids of each word, from ``encode`` when a word is new."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class WordTokens:
    """Ids as a lower-casing BPE tokenizer with word ends gives them, white space dropped.

    No token spans white space, so words are encoded apart. Words of Latin-1 letters,
    nearly all in many corpora, go straight to the merges; others take the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.merges = self.whole.model
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}
        self.words = Remembered(self._encode)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isprintable() and max(text) < "Ā" and "<|" not in text:
            ids = [t.id for part in self.split.findall(text.lower()) for t in self.merges.tokenize(part.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.whole.encode(unicodedata.normalize("NFC", text), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def packed(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.split()))
