"""Which tokens of two tokenizers stand for the same text, by inverted pair bitmaps.

Where a token of either tokenizer ends at the same byte of a text, the two tokens are
linked. For every pair of token ids the index has bitmaps of the documents that link
them: documents lie in blocks of ``BLOCK``, and a bitmap of a block is kept as a list
of places if that is shorter. One bitmap marks the documents that have the pair at
all; further ones, the multiplicity planes, hold the binary digits of how many more
times each has it. No document lies in two bitmaps of the same plane, so the bits
that are set in all of them are those of the merged bitmap: they give the number of
documents of a pair, and weighted by their planes its number of links. The postings
then carry each pair's score back to the documents.

Both tokenizers cut texts before white space, so a text's tokens are those of its
words put together, and each worker process works out a word only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelkit import store
from parcelkit.llm.tokens import spread
from parcelkit.llm.words import listed, slices

BLOCK = 1024  # documents whose bits share a bitmap
_BYTES = BLOCK // 8
REMEMBERED = 1 << 18  # words that a worker process remembers; beyond it, it starts anew
_AT_ONCE = 1 << 13  # words encoded by one call
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it; a cut lies only before a blank or line feed that follows another character.
_WORD = re.compile(f"[ \n]?(?:[^ \n]+|(?<=[{_SPACE}])[ \n])*", re.DOTALL)
_ENTRIES = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, a int, b int, block bigint, plane int, documents binary"


class Tokens(NamedTuple):
    """Each text's tokens of either kind and links, all links as a << 32 | b, and the digest of each text's groups."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    digests: list[str]


class Aligner:
    """Aligns words and remembers them.

    Of a text's groups, written as ``1,2|3;4|5``, each token id and the mark after it are one symbol.
    """

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        # byte-level tokenizers write every byte as a printable character: itself, or the next one from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [x for x in range(256) if x not in plain]
        letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}
        names = dict(sorted((i, token) for token, i in self.a.get_vocab().items()))
        self.bytes_a = [bytes(letters[c] for c in names[i]) if all(c in letters for c in names.get(i, "~ ")) else b"" for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:-1], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in y]) for y in (self.bytes_a, self.bytes_b))
        self.blank = [pieces.index("▁")]
        self.symbols = pa.array([f"{i}{mark}" for i in range(max(len(names), len(pieces)) + 1) for mark in ",|;"], pa.large_string())
        #: whether no piece reaches over a place where words are cut
        self.by_words = not any(re.search("[^▁]▁|\n", x) for x in pieces)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.facts = np.zeros((0, 6), np.int64)  # of each word: n_a, n_b, its links and where they begin, its symbols and where they begin
        self.links, self.written = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        # the second tokenizer adds a blank unless there is nothing else; before a line feed the blank is a piece of its own
        pieces = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        of_b = [self.blank if w == " " else x if w[0] == " " else x[1:] for w, x in zip(words, pieces)]
        of_a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        texts = [w.encode() for w in words]

        def given_back() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """Tokens of either kind, flat and by word, and the words whose tokens have other bytes."""
            flat, many, alike = [], [], np.ones(len(words), bool)
            for found, names, sizes in (of_a, self.bytes_a, self.sizes_a), (of_b, self.bytes_b, self.sizes_b):
                many.append(np.fromiter(map(len, found), np.int64, len(words)))
                flat.append(ids := np.fromiter(chain.from_iterable(found), np.int64))
                alike &= np.bincount(np.repeat(np.arange(len(words)), many[-1]), weights=sizes[ids], minlength=len(words)) == [len(x) for x in texts]
                if b"".join(map(names.__getitem__, ids.tolist())) != b"".join(texts):
                    alike &= [b"".join([names[i] for i in x]) == text for x, text in zip(found, texts)]
            return *flat, *many, np.flatnonzero(~alike)

        a, b, n_a, n_b, other = given_back()
        if len(other):
            for i in other.tolist():
                of_a[i], of_b[i], texts[i] = [], [], b""
            a, b, n_a, n_b, _ = given_back()
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        links = a[last_a] << 32 | b[last_b]
        n_links = np.bincount(np.repeat(np.arange(len(words)), n_a)[last_a], minlength=len(words))
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        written = np.concatenate([3 * a + last_a, 3 * b + 2 * last_b])[np.argsort(group, kind="stable")]
        first = lambda n, before: before + np.cumsum(n) - n
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, n_links, first(n_links, len(self.links)), n_a + n_b, first(n_a + n_b, len(self.written))], axis=1)])
        self.links, self.written = np.concatenate([self.links, links]), np.concatenate([self.written, written.astype(np.int32)])
        self.places.update(zip(words, range(len(self.places), len(self.facts))))

    def align(self, texts: list[str]) -> Tokens:
        """Tokens of a blank and each text. Texts that are empty or not given back whole have none."""
        if len(self.places) > REMEMBERED:
            self.forget()
        cut = [(_WORD.findall(f" {x}")[:-1] if self.by_words else [f" {x}"]) if x else [] for x in texts]  # the last match is empty
        each = pa.array(list(chain.from_iterable(cut)), pa.large_string()).dictionary_encode()
        distinct = each.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.places]
        for start in range(0, len(new), _AT_ONCE):
            self._learn(new[start : start + _AT_ONCE])
        word = np.array([self.places[w] for w in distinct], np.int64)[each.indices.to_numpy(zero_copy_only=False)]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in cut])
        lost = np.bincount(owner[self.facts[word, 0] == 0], minlength=len(texts)) > 0
        word, owner = word[~lost[owner]], owner[~lost[owner]]
        n_a, n_b, n_links, first_link, n_written, first_written = self.facts[word].T
        by_text = lambda n: np.bincount(owner, weights=n, minlength=len(texts)).astype(np.int64)
        groups = self.symbols.take(pa.array(self.written[spread(first_written, n_written)]))
        edges = np.frombuffer(groups.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(by_text(n_written))])].tolist() if len(groups) else [0] * (len(texts) + 1)
        held = memoryview(groups.buffers()[2] or b"")
        digests = [sha256(held[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(edges, edges[1:])]  # without the last mark
        return Tokens(by_text(n_a), by_text(n_b), by_text(n_links), self.links[spread(first_link, n_links)], digests)


@lru_cache(1)
def _aligner(spec: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
    return Aligner(spec, model)


def share_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Send a tokenizer file (a few MB) to the executors as bytes; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def postings(pairs: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, int, pa.BinaryArray]]:
    """(pairs, plane, bitmaps) for links given as pair and place of their document in the block.

    Plane 0 marks the documents that have the pair; plane k > 0 those whose number
    of further links has the binary digit of 2**(k-1). A bitmap of ``BLOCK / 8``
    bytes has a bit for each document; a shorter one lists places as 16-bit integers.
    """
    order = np.lexsort((places, pairs))
    pairs, places = pairs[order], places[order]
    edges = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1])]))[: len(pairs)]
    more = np.diff(np.append(edges, len(pairs))) - 1
    pairs, places = pairs[edges], places[edges]
    plane = 0
    while len(pairs):
        held = np.ones(len(pairs), bool) if plane == 0 else (more >> (plane - 1) & 1).astype(bool)
        each, first, many = np.unique(pairs[held], return_index=True, return_counts=True)
        where = places[held].astype("<u2")
        listed_places = where.tobytes()
        dense = np.flatnonzero(2 * many >= _BYTES)
        bits = np.zeros((len(dense), BLOCK), np.uint8)
        for row, k in zip(bits, dense.tolist()):
            row[where[first[k] : first[k] + many[k]]] = 1
        packed = np.packbits(bits, axis=1)
        maps = [listed_places[2 * a : 2 * (a + n)] for a, n in zip(first.tolist(), many.tolist())]
        for row, k in zip(packed, dense.tolist()):
            maps[k] = row.tobytes()
        yield each, plane, pa.array(maps, pa.binary())
        if plane == 0:
            left = more > 0
        else:
            left = more >> plane > 0
        pairs, places, more = pairs[left], places[left], more[left]
        plane += 1


def _index(spec: Broadcast, model: Broadcast):
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                        ("a", pa.int32()), ("b", pa.int32()), ("block", pa.int64()), ("plane", pa.int32()), ("documents", pa.binary())])

    def entries(**columns) -> pa.RecordBatch:
        n = max(len(x) for x in columns.values())
        return pa.record_batch([pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(n, x.type) for x in schema], schema=schema)

    def run(batches):
        known = _aligner(spec.value.decode(), model.value)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                rows, ids = batch["row"].slice(at, len(texts)).to_numpy(), batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                found = known.align(listed(texts))
                yield entries(row=rows, doc_id=ids, n_a=found.n_a, n_b=found.n_b, n_links=found.n_links, groups_sha256=found.digests)
                pairs, owner = found.links, np.repeat(rows, found.n_links)
                cuts = [0, *(np.flatnonzero(np.diff(owner // BLOCK)) + 1).tolist(), len(owner)]
                for a, b in zip(cuts, cuts[1:]):
                    for each, plane, maps in postings(pairs[a:b], owner[a:b] % BLOCK):
                        yield entries(a=(each >> 32).astype(np.int32), b=(each & 0xFFFFFFFF).astype(np.int32), documents=maps,
                                      block=np.full(len(each), owner[a] // BLOCK), plane=np.full(len(each), plane, np.int32))
    return run


def _credit(postings: pa.Table) -> pa.Table:
    """Add up the scores of a block's postings for each of its documents."""
    size = postings["size"].to_numpy()
    times, best = postings["weight"].to_numpy(), postings["best"].to_numpy()
    count = postings["links"].to_numpy()
    maps = postings["documents"].combine_chunks()
    maps = maps.chunk(0) if isinstance(maps, pa.ChunkedArray) else maps
    dense = size == _BYTES
    total, top = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    if dense.any():
        bits = np.unpackbits(np.frombuffer(b"".join(maps.filter(pa.array(dense)).to_pylist()), np.uint8).reshape(-1, _BYTES), axis=1)
        for row, score, first in zip(bits, (times * count)[dense], (times * best)[dense]):
            total += row * score
            top += row * first
    few = ~dense
    places = np.frombuffer(b"".join(maps.filter(pa.array(few)).to_pylist()), "<u2")
    of = np.repeat(np.flatnonzero(few), size[few] // 2)
    np.add.at(total, places, (times * count)[of])
    np.add.at(top, places, (times * best)[of])
    found = np.flatnonzero(total)
    return pa.table({"row": postings["block"][0].as_py() * BLOCK + found, "n_best": top[found], "count_sum": total[found]})


class Alignment(NamedTuple):
    """Documents with their tokens and scores, and pairs with their counts."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, spec: Broadcast, model: Broadcast) -> Alignment:
    """Align a byte-level ``tokenizers`` file (a) with a sentencepiece model (b) that adds a blank, on whole texts.

    ``documents`` has a row for each row of ``docs``: doc_id, n_a and n_b (tokens),
    n_links, groups_sha256 (of all groups of tokens between linked ends), count_sum (the
    pairs' numbers of links, added up over the document's links) and n_best (links
    whose pair has the most links of all pairs with its b). ``pairs`` has a, b,
    documents, links and best. Texts that are null, empty or not given back whole
    by both tokenizers have no tokens: zeros and an empty digest. Other columns are not kept.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    index = store.materialize(rows.mapInArrow(_index(spec, model), _ENTRIES), "alignment-index")
    size = F.octet_length("documents")
    held = F.when(size == _BYTES, F.bitmap_count("documents")).otherwise(F.floor(size / 2))
    weight = F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("bigint")
    entries = index.filter("block is not null").select("a", "b", "block", "plane", "documents", size.alias("size"), weight.alias("weight"), held.alias("held"))
    counted = store.materialize(entries.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, F.col("held")).otherwise(0)).alias("documents"),
                                                              F.sum(F.col("held") * F.col("weight")).alias("links")), "alignment-pairs")
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    pairs = store.materialize(counted.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).cast("int").alias("best")), "alignment-pairs")
    scored = entries.select("a", "b", "block", "documents", "size", "weight").join(pairs.select("a", "b", "links", "best"), ["a", "b"])
    scores = scored.drop("a", "b").groupBy("block").applyInArrow(_credit, "row bigint, n_best bigint, count_sum bigint")
    facts = index.filter("row is not null").select("row", "doc_id", "n_a", "n_b", "n_links", "groups_sha256")
    scores = facts.join(scores, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
    return Alignment(scores, pairs)
