"""Words of a text: maximal runs without ASCII white space, with A-Z in lower case."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
LETTERS_UPPER, LETTERS_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | None) -> list[bytes]:
    """The words as UTF-8.  On bytes, lower() and split() know only ASCII, as wanted here."""
    return (text or "").encode("utf-8", "replace").lower().split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for the next time it is met.

    Starts afresh once it holds ``limit`` words, so its memory is bounded.
    """

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))
