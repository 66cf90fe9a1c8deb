"""Token ids of texts, with a cache of words.

The tokenizers used here never join text across white space, so the ids of a
text are those of its words in a row, and most words come up again and again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept by each Python worker, some 100 bytes each.
CACHED_WORDS = 250_000
_MARKS = ".,!?;:|#$%&*"
#: The tokenizers' models see each byte as a printable character; bytes that print nothing are numbered from 256.
_SILENT = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_SILENT)}


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its token ids as 32-bit integers."""

    def __init__(self, path: str, specials_as_text: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        stem = text.rstrip(_MARKS)
        if stem.isalpha() and max(stem) < "\u0130":
            # Letters and a run of marks are separate to the tokenizer, and case doesn't count.
            ids = self._letters(stem.lower()) + (self._part(text[len(stem):]) if len(stem) < len(text) else b"")
        else:
            ids = self._encoded(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            ids = self.parts[part] = self._encoded(part)
        return ids

    def _letters(self, letters: str) -> bytes:
        """Ids of lower-case Latin letters, which normalisation and splitting would leave as they are."""
        ids = self.parts.get(letters)
        if ids is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            tokens = self.tokenizer.model.tokenize(letters.encode("utf-8").decode("latin-1").translate(_BYTE_LETTERS))
            ids = self.parts[letters] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, little-endian 32-bit; empty for null."""
        return b"".join(map(self.__getitem__, text.encode("utf-8").split())) if text else b""


@lru_cache(maxsize=1)
def word_encoder(path: str, specials_as_text: bool = False) -> WordEncoder:
    """The encoder of a Python worker, made once.

    With ``specials_as_text``, a special token's name within a text is
    ordinary text and never gives the token itself.
    """
    return WordEncoder(path, specials_as_text)
