"""Words and word shingles of a text, as 64-bit hashes, for use inside tasks.

Words are runs of anything but ASCII white space, with A-Z lower-cased and every
other letter as it is. Working on UTF-8 bytes gives exactly that: the ``lower``
and ``split`` of bytes know ASCII only.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

CACHED_WORDS = 100_000


class WordHashes(dict):
    """Hash of a word, remembered; the memory is emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and shift mixer)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words, in order, repeats included."""
    runs = hashes[: len(hashes) - width + 1]
    for i in range(1, width):
        runs = mixed(runs) + hashes[i : len(hashes) - width + 1 + i]
    return mixed(runs)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted set of a text's shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(ngrams(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def slices(batches, rows: int = 400):
    """The batches in shorter ones, so that what a task holds at a time stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
