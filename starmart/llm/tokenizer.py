"""Whole texts to token ids with a Hugging Face ``tokenizers`` file.

Tokenizers of this kind first split a text into pieces that never run from a
visible character into the white space after it, nor from a letter into the
punctuation after it.  A text can thus be cut there and encoded word by word, and since few distinct words make up most of a corpus,
each worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

MAX_REMEMBERED = 1_000_000
# White space before a word belongs to it; punctuation after ASCII letters does not.
_WORD = re.compile(r"[ \t\n\r]*(?:[A-Za-z]+(?=[!-/:-@\[-`{-~])|[^ \t\n\r]+)|[ \t\n\r]+")
# White space beyond the four common characters: texts with it are encoded in one go.
_RARE_SPACE = re.compile("[" + "".join(
    c for c in map(chr, range(1 << 16)) if c.isspace() and c not in " \t\n\r") + "]")
_LONG_WORD = 200


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # names of special tokens are ordinary text
        self._ids: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        words = _WORD.findall(text)
        known = self._ids
        new = [w for w in set(words) if w not in known]
        if new:
            if _RARE_SPACE.search("".join(new)):  # such words are never remembered
                return self._encode([text])[0]
            if len(known) > MAX_REMEMBERED:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self._encode(new)))
        ids = b"".join([known[w] for w in words])
        for w in new:
            if len(w) > _LONG_WORD:
                del known[w]
        return ids


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; tasks that follow reuse it."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
