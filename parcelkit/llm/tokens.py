"""Encoding whole texts with a tokenizers file, each distinct word once.

Byte-pair tokenizers first cut a text into short runs and encode each by itself.
Where that cut always falls at white space, a text's ids are those of its words
put together, so every worker process remembers the ids of the words it has met.
New words are encoded many at a time, as one text: the lengths of the tokens tell
where each word ends.
Tokenizers that cut otherwise encode each text as one piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from parcelkit.llm.words import hash_words, listed, slices

#: Words that one worker process remembers; beyond it, only those that it has met again stay.
REMEMBERED = 1 << 18
_SLICE, _GROUP = 1 << 20, 1 << 17  # bytes split at once; characters encoded at once
_SPACE = r"\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_ENDINGS = ".,!;:?"
#: Digits and Latin letters that stay one letter when they are normalised (capital dotted I doesn't).
_LETTER = r"[0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}]"


class Tokens(NamedTuple):
    """Ids of some texts: each text's count, the ids, and where each begins, in characters, if asked for."""

    counts: np.ndarray
    ids: np.ndarray
    starts: np.ndarray | None


def share_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def spread(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, ``many`` of them."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


class Encoder:
    def __init__(self, spec: str, with_starts: bool):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.with_starts = with_starts
        told = json.loads(spec)
        cut, parts = told["pre_tokenizer"] or {}, (told["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.keeps_space = cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"] and not told["normalizer"]
        self.drops_space = parts[0].get("type") == "Split" and parts[0]["behavior"] == "Removed" and parts[0]["invert"] and "[^\\s" in parts[0]["pattern"].get("Regex", "")
        self.no_case = '"Lowercase"' in spec
        model = told["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # in bytes; 0 for tokens added to the model's own
        if (self.keeps_space or self.drops_space) and not model.get("unk_token"):
            for token, at in model["vocab"].items():
                self.sizes[at] = len(token.removesuffix(suffix))
        # words that end where the next begins, whatever that is, and whose tokens are as long as they are
        letter = r"[!-~]" if with_starts or self.drops_space else f"[^{_SPACE}]"
        inner = r"[\x00-\x7f]" if with_starts or self.drops_space else "(?s:.)"
        self.joined = f"\\A{' ' if self.keeps_space else ''}{letter}(?:{inner}*{letter})?\\z"
        self.known, self.met_again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.first, self.many = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.begins = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def forget(self) -> None:
        """Forget the words met only once, or all if the others take more than half of the room."""
        kept = np.flatnonzero(self.met_again)
        kept = kept if 2 * len(kept) <= REMEMBERED else kept[:0]
        self.known, self.many = self.known[kept], self.many[kept]
        place = spread(self.first[kept], self.many)
        self.ids, self.begins = self.ids[place], self.begins[place] if self.with_starts else self.begins
        self.first = np.cumsum(self.many) - self.many
        self.met_again = np.zeros(len(kept), bool)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode in small groups: the library keeps far more of each token than its id."""
        many, ids, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        group = np.cumsum([len(x) for x in texts]) // _GROUP
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]):
            found = (self.tokenizer.encode_batch if self.with_starts else self.tokenizer.encode_batch_fast)(texts[a:b], add_special_tokens=False)
            listed_ids = [x.ids for x in found]
            many.append(np.fromiter(map(len, listed_ids), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(listed_ids), np.int32))
            if self.with_starts:
                starts.append(np.fromiter((at for x in found for at, _ in x.offsets), np.int32))
        return np.concatenate(many), np.concatenate(ids), np.concatenate(starts)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words that match ``joined``, each group of them as one text."""
        found = []
        lengths = np.fromiter((len(x.encode()) for x in words), np.int64, len(words))
        group = np.cumsum(lengths) // _GROUP
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(words)]):
            text = ("" if self.keeps_space else " ").join(words[a:b])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            ends, wanted = np.cumsum(self.sizes[ids]), np.cumsum(lengths[a:b])
            last = np.searchsorted(ends, wanted)
            if not len(ids) or ends[-1] != wanted[-1] or (ends[last] != wanted).any():  # tokens of other lengths than their text
                found.append(self._plain(words[a:b]))
                continue
            many = np.diff(last, prepend=-1)
            starts = ends - self.sizes[ids] - np.repeat(wanted - lengths[a:b], many) if self.with_starts else ids[:0]
            found.append((many, ids, starts.astype(np.int32)))
        return tuple(map(np.concatenate, zip(*found)))

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each distinct part begin, and how many they are."""
        parts = listed(words)
        hashed = hash_words(parts)
        place = np.searchsorted(self.known, hashed)
        new = np.flatnonzero(self.known[np.minimum(place, len(self.known) - 1)] != hashed if len(self.known) else np.ones(len(hashed), bool))
        self.met_again[np.delete(place, new)] = True
        if len(new):
            joined = pc.match_substring_regex(words.take(pa.array(new)), self.joined).to_numpy(zero_copy_only=False)
            ways = [(self._together, new[joined]), (self._plain, new[~joined])]
            many, ids, starts = map(np.concatenate, zip(*(way([parts[i] for i in some]) for way, some in ways if len(some))))
            new = np.concatenate([some for _, some in ways])
            order = np.argsort(hashed[new])
            at = place[new][order]
            self.known, self.met_again = np.insert(self.known, at, hashed[new][order]), np.insert(self.met_again, at, False)
            self.first = np.insert(self.first, at, (len(self.ids) + np.cumsum(many) - many)[order])
            self.many = np.insert(self.many, at, many[order])
            self.ids, self.begins = np.concatenate([self.ids, ids]), np.concatenate([self.begins, starts])
            place = np.searchsorted(self.known, hashed)
        return self.first[place], self.many[place]

    def _by_words(self, texts: pa.Array) -> Tokens:
        lists = pc.split_pattern(texts, " ") if self.keeps_space else pc.ascii_split_whitespace(texts)
        pieces = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        encoded = lists.flatten().dictionary_encode()
        codes, words = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary
        if self.keeps_space:  # all but a text's first piece have a blank before them
            codes = codes + len(words)
            codes[(np.cumsum(pieces) - pieces)[pieces > 0]] -= len(words)
            words = pa.concat_arrays([words, pc.binary_join_element_wise("", words, " ")])
            used = np.flatnonzero(np.bincount(codes, minlength=len(words)))
            codes, words = np.searchsorted(used, codes), words.take(pa.array(used))
        key = pc.ascii_lower(words) if self.no_case else words
        stems = pc.utf8_rtrim(key, characters=_ENDINGS)  # marks after a letter or digit are encoded by themselves
        stems = pc.if_else(pc.match_substring_regex(stems, _LETTER + r"\z"), stems, key)
        sizes = pc.utf8_length(key).to_numpy(zero_copy_only=False).astype(np.int64)
        cut = pc.utf8_length(stems).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = [w[len(w) - n :] if n else "" for w, n in zip(listed(key), sizes - cut)]
        parts = pa.concat_arrays([stems.cast(pa.string()), pa.array(ends, pa.string())]).dictionary_encode()
        first, many = self._look_up(parts.dictionary)
        which = parts.indices.to_numpy(zero_copy_only=False).reshape(2, -1).T[codes].ravel()  # stem, end, stem, end, ...
        counts = many[which]
        place = spread(first[which], counts)
        total = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], 2 * np.cumsum(pieces)])]
        starts = None
        if self.with_starts:
            each = np.stack([cut, sizes - cut], axis=1)[codes].ravel()
            before = np.cumsum(each) - each
            text_first = np.repeat(np.concatenate([before, [0]])[2 * (np.cumsum(pieces) - pieces)], 2 * pieces)
            starts = np.repeat(before - text_first, counts) + self.begins[place]
        return Tokens(np.diff(total), self.ids[place], starts)

    def _whole(self, texts: pa.Array) -> Tokens:
        counts, ids, starts = self._plain(listed(texts))
        return Tokens(counts, ids, starts if self.with_starts else None)

    def encode(self, column: pa.Array) -> Iterator[tuple[pa.Array, Tokens]]:
        """Texts and their ids, slice by slice."""
        for texts in slices(column, _SLICE):
            if len(self.known) > REMEMBERED:
                self.forget()
            if self.drops_space and not self.with_starts:
                yield texts, self._by_words(texts)
            elif self.keeps_space:
                # a blank between two other white-space characters, or at the end after one, isn't always a cut
                odd = pc.match_substring_regex(texts, f"[{_SPACE}] (?:[{_SPACE}]|\\z)").to_numpy(zero_copy_only=False)
                edges = np.flatnonzero(np.diff(odd.astype(int))) + 1
                for start, stop in zip([0, *edges], [*edges, len(texts)]):
                    run = texts.slice(start, stop - start)
                    yield run, self._whole(run) if odd[start] else self._by_words(run)
            else:
                yield texts, self._whole(texts)


@lru_cache(4)
def _encoder(spec: str, with_starts: bool) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
    return Encoder(spec, with_starts)


def encode(column: pa.Array, tokenizer: Broadcast, with_starts: bool = False) -> Iterator[tuple[pa.Array, Tokens]]:
    """Encode a column of texts (null: empty) without special tokens, in runs of whole texts."""
    return _encoder(tokenizer.value, with_starts).encode(column)
