"""How a text is built: repetition, symbols, capitals, word and line shape."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelkit.llm.words import Words, hash_words, listed, scramble, sums

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def count_in_words(words: Words, pattern: str) -> np.ndarray:
    """Matches of a pattern (which holds no white space) in the words of each text."""
    found = pc.count_substring_regex(words.vocabulary, pattern).to_numpy(zero_copy_only=False)
    return sums(found[words.codes], words.owners(), len(words.counts))


def word_characters(words: Words) -> np.ndarray:
    """Code points in the words of each text."""
    return sums(pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes], words.owners(), len(words.counts))


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word, and those of them that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    encoded = lists.flatten().dictionary_encode()
    with_word = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    kept = with_word[codes] if len(codes) else np.zeros(0, bool)
    lines = np.bincount(owners[kept], minlength=len(texts))
    different = np.unique(owners[kept] * max(len(with_word), 1) + codes[kept]) // max(len(with_word), 1)
    return lines, lines - np.bincount(different, minlength=len(texts))


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """For each text, words that lie in a run of ``window`` words found twice or more in it."""
    n, total = len(words.counts), len(words.codes)
    if total < window:
        return np.zeros(n, np.int64)
    owners = words.owners()
    hashed = hash_words(listed(words.vocabulary))[words.codes]
    starts = total - window + 1
    runs = scramble(owners[:starts].astype(np.uint64) + np.uint64(1))
    for j in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashed[j : starts + j]
    within = np.flatnonzero(owners[:starts] == owners[window - 1 :])
    order = within[np.argsort(runs[within])]
    ordered = runs[order]
    same = ordered[1:] == ordered[:-1]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edges = np.bincount(twice, minlength=total + 1) - np.bincount(twice + window, minlength=total + 1)[: total + 1]
    return np.bincount(owners[np.cumsum(edges[:-1]) > 0], minlength=n)


def shape(texts: pa.Array, words: Words) -> np.ndarray:
    """Ratios that describe each text, one column each; texts without words get zeros."""
    owners, n = words.owners(), len(words.counts)
    total = np.maximum(words.counts, 1)
    characters = np.maximum(word_characters(words), 1)
    distinct = np.bincount(np.unique(owners * max(len(words.vocabulary), 1) + words.codes) // max(len(words.vocabulary), 1), minlength=n)
    twins = (owners[1:] == owners[:-1]) & (words.codes[1:] == words.codes[:-1])
    lines, again = repeated_lines(texts)
    return np.stack([
        distinct / total,
        np.bincount(owners[1:][twins], minlength=n) / total,
        count_in_words(words, r"[A-Z]") / characters,
        count_in_words(words, f"[{SYMBOLS}]") / total,
        count_in_words(words, r"[!?.,;:]") / total,
        count_in_words(words, r"[0-9]") / characters,
        again / np.maximum(lines, 1),
        characters / total / 20,
        lines / total,
    ], axis=1) * (words.counts > 0)[:, None]
