"""A tokenizers vocabulary applied word by word, with the ids of seen words kept."""

from __future__ import annotations

import sys
from array import array
from functools import lru_cache
from unicodedata import normalize

from tokenizers import Tokenizer

# Bytes as the printable characters that byte-level vocabularies spell them with:
# printable Latin-1 characters stand for themselves, the rest follow from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_REST = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_REST)}

LATIN_LETTERS = frozenset(chr(c) for c in range(0x250) if chr(c).isalpha() and chr(c) not in "ªº" and c not in (0x130,))
KEPT_WORDS = 1_000_000


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordwiseTokenizer(dict):
    """Words (UTF-8) to their token ids as packed little-endian unsigned 32-bit numbers.

    For lower-casing vocabularies that drop white space: a text's ids are then its words' ids in
    a row.  A plain Latin word goes straight to the vocabulary's model; any other
    passes through the whole tokenizer.  At most ``KEPT_WORDS`` words are kept
    between texts.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        if self.whole.normalizer is None or self.whole.normalizer.normalize_str("A") != "a":
            raise ValueError("only lower-casing vocabularies can be applied word by word")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(".,")
        if not letters or not LATIN_LETTERS.issuperset(letters):
            ids = _packed(self.whole.encode(text, add_special_tokens=False).ids)
        elif len(letters) < len(text):
            ids = self[letters.encode()] + self[text[len(letters) :].encode()]
        else:
            spelled = letters.lower()
            if not letters.isascii():
                spelled = normalize("NFC", spelled).encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = _packed([token.id for token in self.model.tokenize(spelled)])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        raw = text.encode()
        if b"<|" not in raw:  # special tokens are matched in their own case
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split()))


@lru_cache(1)
def wordwise(definition: str) -> WordwiseTokenizer:
    """The vocabulary's tokenizer; a worker keeps it, and the words it has seen, from task to task."""
    return WordwiseTokenizer(definition)
