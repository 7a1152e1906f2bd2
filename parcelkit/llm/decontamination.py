"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

For each benchmark item, a window of about its size slides over every document
word by word. The 64-bit fingerprint of a window has a bit set where most of its
words' hashes have. Fingerprints are compared through blocks of their bits: of
``radius + 1`` blocks at least one is equal whenever no more than ``radius`` bits
differ, so looking up each block finds all fingerprints within the radius. Around
what is found, the run of words whose shingles are most similar to the item's is
taken, whatever was inserted or deleted, and counts if it is similar enough.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.words import Words, hash_words, listed, scramble, slices, split_words

SIZES = (5, 7, 10, 14, 20, 28, 40, 57, 80, 113)  # windows hold fewer than 128 words
MARKS = "#*$%&|<>!?.,;:()[]\"'"
_LOW = np.uint64(0x0101010101010101)
_RUN = 1 << 15
_CELLS = 1 << 20


class Windows(NamedTuple):
    """Fingerprints of the items' windows of one size, each with its item and place in it."""

    size: int
    fingerprints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """An item's distinct shingles in order, how often each occurs, and how many there are in all."""

    each: np.ndarray
    times: np.ndarray
    total: int


class Items(NamedTuple):
    ids: list
    shingles: list[Shingles]
    windows: list[Windows]
    short: dict[int, list[int]]  # items with fewer words than a shingle, by the hash of all their words


def _plain_hashes(words: Words) -> np.ndarray:
    """Hash of each vocabulary word without its case and the marks around it."""
    return hash_words(listed(pc.utf8_trim(pc.utf8_lower(words.vocabulary), characters=MARKS)))


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` words, given the words' hashes.

    Eight bits of the hash are summed at a time, each in a byte of its own.
    """
    n = len(hashes) - size + 1
    found = np.zeros(max(n, 0), np.uint64)
    if n <= 0:
        return found
    lift = np.uint64(127 - size // 2) * _LOW  # brings a majority to 128 or more
    for bit in range(8):
        total = np.concatenate([[np.uint64(0)], np.cumsum((hashes >> np.uint64(bit)) & _LOW)])
        found |= (((total[size:] - total[:n] + lift) >> np.uint64(7)) & _LOW) << np.uint64(bit)
    return found


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    n = len(hashes) - width + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for j in range(width if n > 0 else 0):
        mixed = scramble(mixed + hashes[j : j + n])
    return mixed


def _whole(hashes: np.ndarray) -> int:
    """One hash of all the words."""
    return int(_shingles(hashes, len(hashes))[0])


def best_run(wanted: Shingles, found: np.ndarray, starts: int, least: float) -> tuple[float, int, int]:
    """(similarity, first, length) of the run of shingles most similar to an item.

    It begins with a shingle of the item, one of the first ``starts``. Similarity is weighted Jaccard: shingles weigh as often as they occur. It is 0
    if no run reaches ``least``.
    """
    best = 0.0, 0, 0
    place = np.minimum(np.searchsorted(wanted.each, found), len(wanted.each) - 1)
    hit = np.flatnonzero(wanted.each[place] == found)
    if len(hit) < least * wanted.total:
        return best
    # a shingle counts in a run unless the run already holds it as often as the item does
    hit = hit[np.argsort(place[hit], kind="stable")]
    of = place[hit]
    back = np.arange(len(hit)) - wanted.times[of]
    full = (back >= 0) & (of[back] == of)
    longest = int(wanted.total / least + 1e-9)
    after = np.full(len(found) + longest, len(found))  # runs that begin after this place count the shingle
    after[hit] = np.where(full, hit[back], -1)
    runs = np.lib.stride_tricks.sliding_window_view(after, longest)
    lengths = np.arange(1, longest + 1)
    begin = np.sort(hit[hit < starts])
    at_once = max(1, _CELLS // longest)
    for k in range(0, len(begin), at_once):
        first = begin[k : k + at_once]
        common = np.cumsum(runs[first] < first[:, None], axis=1)
        alike = common / (wanted.total + lengths - common)
        row, column = divmod(int(alike.argmax()), longest)
        if alike[row, column] >= least and alike[row, column] > best[0]:
            best = float(alike[row, column]), int(first[row]), column + 1
    return best


def index_items(ids: list, texts: list[str], width: int, least: float) -> Items:
    """Windows are no longer than the shortest run of words that is similar enough to their item."""
    words = split_words(pa.array(texts, pa.string()))
    every = np.split(_plain_hashes(words)[words.codes], np.cumsum(words.counts)[:-1])
    by_size, shingles, short = defaultdict(list), [], defaultdict(list)
    for k, hashes in enumerate(every):
        each, times = np.unique(_shingles(hashes, width), return_counts=True)
        shingles.append(Shingles(each, times, total := int(times.sum())))
        if 0 < len(hashes) < width:
            short[_whole(hashes)].append(k)
        if total:
            shortest = width - 1 + math.ceil(least * total - 1e-9)
            size = max((s for s in SIZES if s <= shortest), default=shortest)
            for offset in {0, len(hashes) - size}:
                by_size[size].append((fingerprints(hashes[offset : offset + size], size)[0], k, offset))
    return Items(ids, shingles, [Windows(size, np.array([x[0] for x in rows], np.uint64), *np.array([x[1:] for x in rows]).T) for size, rows in sorted(by_size.items())], dict(short))


def _near(found: np.ndarray, known: Windows, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position, known fingerprint) that differ in at most ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    at, of = [], []
    for low, high in zip(edges, edges[1:]):
        mask = np.uint64((1 << int(high - low)) - 1)
        keys = (known.fingerprints >> np.uint64(low)) & mask
        order = np.argsort(keys, kind="stable")
        many = np.bincount(keys.astype(np.int64), minlength=int(mask) + 1)
        first = np.cumsum(many) - many
        block = ((found >> np.uint64(low)) & mask).astype(np.int64)
        hit = np.flatnonzero(many[block])
        times = many[block[hit]]
        position = np.repeat(hit, times)
        entry = order[np.repeat(first[block[hit]] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        near = np.bitwise_count(found[position] ^ known.fingerprints[entry]) <= radius
        at.append(position[near])
        of.append(entry[near])
    pairs = np.unique(np.concatenate(at) * len(known.items) + np.concatenate(of))
    return pairs // len(known.items), pairs % len(known.items)


def _matches(texts: pa.Array, items: Items, radius: int, least: float, width: int) -> Iterator[tuple[int, int, int, int, float]]:
    """(text number, item number, first word, words, similarity): the best place of each item in each text."""
    words = split_words(texts)
    hashes, owners = _plain_hashes(words)[words.codes], words.owners()
    ends = np.cumsum(words.counts)
    begins = ends - words.counts
    shingles = _shingles(hashes, width)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for known in items.windows:
        for start in range(0, len(hashes) - known.size + 1, _RUN):  # short runs stay in the processor's cache
            position, entry = _near(fingerprints(hashes[start : start + _RUN + known.size - 1], known.size), known, radius)
            position += start
            whole = owners[position] == owners[position + known.size - 1]
            position, entry = position[whole], entry[whole]
            item, text, expected = known.items[entry], owners[position], position - known.offsets[entry]
            order = np.lexsort((expected, text, item))
            item, text, expected = item[order], text[order], expected[order]
            # the passage may begin earlier or later by as many words as it can be longer than the item
            slack = np.array([int(items.shingles[k].total * (1 / least - 1) + 1e-9) for k in item.tolist()], np.int64)
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (expected[1:] - expected[:-1] > 2 * slack[1:] + 1)
            edges = np.flatnonzero(np.append(new, True))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                t, wanted = int(text[a]), items.shingles[item[a]]
                so_far = best.get((t, int(item[a])), (0.0, 0, 0))
                if so_far[0] == 1:
                    continue
                low, high = max(int(expected[a] - slack[a]), int(begins[t])), int(expected[b - 1] + slack[a]) + 1
                stop = min(high + int(wanted.total / least + 1e-9), int(ends[t]) - width + 1)
                alike, first, many = best_run(wanted, shingles[low:stop], high - low, least)
                if alike > so_far[0]:
                    best[t, int(item[a])] = alike, low + first - int(begins[t]), many + width - 1
    for text in np.flatnonzero((words.counts > 0) & (words.counts < width)).tolist() if items.short else ():
        for item in items.short.get(_whole(hashes[begins[text] : ends[text]]), ()):
            best[text, item] = 1.0, 0, int(words.counts[text])
    for (text, item), (alike, first, many) in sorted(best.items()):
        yield text, item, first, many, alike


def benchmark_passages(benchmark: DataFrame, radius: int = 6, least: float = 0.8, width: int = 5, items_at_once: int = 20_000) -> Column:
    """The benchmark items that the column ``text`` holds, by item_id.

    Each has item_id, first_word and n_words (its place in the document) and
    similarity, at least ``least``. Texts are compared without case and marks
    around words. Null and empty texts hold nothing. An item with fewer than
    ``width`` words is too common to look for inside texts: it is found where a whole text has the same words. Items go to the executors
    in blocks of ``items_at_once``, and every document is held against each block.
    """
    def search(known):
        @F.arrow_udf("array<struct<item_id: bigint, first_word: int, n_words: int, similarity: double>>")
        def passages(column: pa.Array) -> pa.Array:
            rows, at = [[] for _ in range(len(column))], 0
            for texts in slices(column):
                for text, item, first, many, alike in _matches(texts, known.value, radius, least, width):
                    rows[at + text].append({"item_id": known.value.ids[item], "first_word": first, "n_words": many, "similarity": alike})
                at += len(texts)
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())])))
        return passages("text")

    found, ids, texts = [], [], []

    def send() -> None:
        found.append(search(benchmark.sparkSession.sparkContext.broadcast(index_items(ids, texts, width, least))))

    for row in benchmark.select(F.col("item_id").cast("bigint"), "text").filter(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == items_at_once:
            send()
            ids, texts = [], []
    if ids or not found:
        send()
    return F.concat(*found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Add ``passages`` (see ``benchmark_passages``), in place of a column of that name."""
    return docs.withColumn("passages", benchmark_passages(benchmark, **settings))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Keep the documents that hold no benchmark passage, with all their columns."""
    return docs.filter(F.size(benchmark_passages(benchmark, **settings)) == 0)
