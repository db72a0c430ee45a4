"""Words of a text as 64-bit numbers, for set and sequence comparisons in NumPy."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 400_000


class WordNumbers(dict):
    """Number of each word, a hash of its bytes; words seen before are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


_numbers = WordNumbers()


def numbered(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_numbers.__getitem__, words), np.uint64, len(words))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers, so that any slice of them is evenly spread."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
