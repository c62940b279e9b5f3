"""Fast encoding of texts with a public tokenizer whose tokens never span a space."""

from __future__ import annotations

import os
import string
import unicodedata
from functools import lru_cache

#: Words longer than this are encoded each time they occur.
LONGEST_KEPT = 100


def default_tokenizer() -> str:
    """The word-level byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as it is, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordEncoder(dict):
    """Encode texts word by word, remembering the ids of words seen before.

    For vocabularies that lower-case text, drop white space and end every token at it: a text's ids
    are then those of its space-separated words in turn. Words repeat far more often than texts, so
    this is several times faster than encoding whole texts, with the same ids. Ids are little-endian
    unsigned 32-bit integers in a byte string.
    """

    def __init__(self, path: str, remember: int = 1 << 20):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine's cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.remember = remember

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if stem != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isalpha() and max(word) < "ɐ":  # one run of Latin letters goes straight to the merges
            ids = _packed([t.id for t in self.pieces(word.encode().decode("latin-1").translate(self.letters))])
        else:
            ids = self._whole(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.remember:
                self.clear()
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        lowered = text.replace("Σ", "σ").lower()
        # Texts are composed before they are lower-cased, so marks that only join a small letter must stay apart.
        if "<|" in text or not (unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lowered)):
            return self._whole(text)
        return b"".join(map(self.__getitem__, lowered.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, so that its memory of words outlives a task."""
    return WordEncoder(path)
