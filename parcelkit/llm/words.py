"""Words and character n-grams of whole Arrow text batches, as numpy arrays.

A word is a run of characters other than the six ASCII white-space characters.
Texts are split once and every later step works on the distinct words of a
slice, which are several times fewer than its words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Words of some texts: each text's count, and each word's place in the vocabulary."""

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def give_back_memory() -> None:
    """Return what this process has freed to the system; Spark keeps its workers, and with them their free memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``limit`` bytes, nulls as empty texts."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("") if texts.null_count else texts
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(start, stop - start)
        give_back_memory()
        start = stop


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes, vocabulary = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    blank = np.flatnonzero(pc.binary_length(vocabulary).to_numpy(zero_copy_only=False) == 0)
    if len(blank):  # what stands before leading and after trailing white space
        kept = codes != blank[0]
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))
        codes = codes[kept]
    return Words(counts, codes, vocabulary)


def listed(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def character_grams(words: list[str], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word, with a blank at either end.

    Returns (word number, bucket) of every n-gram. ``buckets`` is a power of two.
    """
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    blanks = np.cumsum(points == 32)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in sizes:
        starts = len(points) - n + 1
        if starts <= 0:
            continue
        hashed = np.full(starts, n, np.uint64)
        for j in range(n):
            hashed = hashed * np.uint64(0x100000001B3) + points[j : starts + j]
        # inside one word: no blank but the first and the last character
        within = blanks[n - 2 : starts + n - 2] == blanks[:starts] if n > 1 else points != 32
        owners.append(blanks[:starts][within] - 1)
        found.append((scramble(hashed[within]) & np.uint64(buckets - 1)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(found)


def pairs_by_text(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words: (text number, vocabulary number, occurrences), by text."""
    size = max(len(words.vocabulary), 1)
    pairs, times = np.unique(words.owners() * size + words.codes, return_counts=True)
    return pairs // size, pairs % size, times


def sums(values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` owners."""
    return np.bincount(owners, weights=values, minlength=n)
