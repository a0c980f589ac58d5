"""Words, word hashes and n-gram hashes of texts, computed in bulk inside tasks.

A word is a run of characters other than space and the ASCII controls 9 to 13,
which is what ``bytes.split`` yields on UTF-8 data.
"""

from __future__ import annotations

import numpy as np
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"

# An odd multiplier is invertible modulo 2**64, so a window's polynomial hash
# follows from two prefix sums.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task meets the same words again.

    The memory is emptied once it holds ``limit`` words, so it stays bounded;
    results do not depend on it.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hashes of ``words`` in order."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_bytes(text: str | None) -> bytes:
    """A text as UTF-8; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Windows:
    """Hashes of any run of consecutive words of one text, from prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, hashes: np.ndarray):
        self._grow(len(hashes) + 1)
        self.prefix = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * Windows._powers[: len(hashes)], out=self.prefix[1:])

    @staticmethod
    def _grow(n: int) -> None:
        if len(Windows._powers) < n:
            n = max(n, 2 * len(Windows._powers), 4096)
            for name, base in (("_powers", BASE), ("_inverses", BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(Windows, name, np.cumprod(steps, dtype=np.uint64))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` up to ``end`` (exclusive), for arrays of both."""
        return scramble((self.prefix[end] - self.prefix[start]) * Windows._inverses[start])
