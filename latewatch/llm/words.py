"""Words of a text and 64-bit hashes of words and word runs, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MOST_CACHED = 500_000
_LONGEST_CACHED = 64
# Words hashed together: their letters stay in the processor's cache.
_WORDS_AT_ONCE = 1 << 14


class WordCache(dict):
    """Remembers what ``find`` makes of a word; words too long to come again often aren't kept.

    Once it holds ``most`` words it takes no more: frequent words are in it by then.
    """

    def __init__(self, find: Callable, most: float = float("inf")):
        self.find = find
        self.most = most

    def __missing__(self, word):
        value = self.find(word)
        if len(word) <= _LONGEST_CACHED and len(self) < self.most:
            self[word] = value
        return value

    def emptied_after(self, task: Callable[..., Iterator]) -> Callable[..., Iterator]:
        """Empty the cache when ``task`` ends, as Spark keeps the process for later tasks of any kind."""

        @wraps(task)
        def run(*args, **kwargs) -> Iterator:
            try:
                yield from task(*args, **kwargs)
            finally:
                self.clear()

        return run


word_hashes = WordCache(xxhash.xxh64_intdigest)


def words_of(text: str | None, *, fold_case: bool = False) -> list[bytes]:
    """The runs of characters other than space and tab to carriage return, as UTF-8; A-Z lower-cased on request."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if fold_case else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One hash per word; words repeat, so hashes are remembered between texts."""
    if len(word_hashes) > _MOST_CACHED:
        word_hashes.clear()
    return np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a UTF-8 text, and the byte at which each begins; letter case counts.

    A word's hash is the sum of a hash of each byte and its place in the word,
    so words needn't be made one by one.  It differs from that of ``hash_words``.
    """
    letters = np.frombuffer(data, np.uint8)
    black = np.pad((letters != ord(" ")) & ((letters < ord("\t")) | (letters > ord("\r"))), 1)
    edges = np.flatnonzero(black[1:] != black[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        first, last = starts[at : at + _WORDS_AT_ONCE], ends[at : at + _WORDS_AT_ONCE]
        found = letters[first[0] : last[-1]][black[first[0] + 1 : last[-1] + 1]]
        bounds = np.append(0, np.cumsum(last - first))
        places = np.arange(1, len(found) + 1) - np.repeat(bounds[:-1], last - first)
        sums = np.append(np.uint64(0), np.cumsum(scramble((places << 8 | found).astype(np.uint64))))
        hashes[at : at + _WORDS_AT_ONCE] = sums[bounds[1:]] - sums[bounds[:-1]]
    return hashes, starts


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, in order of their first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    # Runs of doubled length join two shorter ones, so a run costs log2(length) steps.
    runs, done, total, covered = hashes, 1, None, 0
    while True:
        if length & done:
            part = runs[covered : covered + count]
            total = part if total is None else scramble(total * _STEP + part)
            covered += done
        if covered == length:
            return total if length > 1 else scramble(total)
        runs = scramble(runs[:-done] * _STEP + runs[done:])
        done *= 2


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, case-folded over A-Z.

    A text of fewer than ``size`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    hashes = hash_words(words_of(text, fold_case=True))
    if 0 < len(hashes) < size:
        return hash_runs(np.append(hashes, np.uint64(len(hashes))), len(hashes) + 1)
    return np.unique(hash_runs(hashes, size))
