"""Groups of near-duplicate documents, found by ProbMinHash.

Documents are compared by their sets of five-word shingles. Each shingle sends out
random arrivals, and each arrival lands in one of a signature's registers; a register
keeps the shingle that came first. All shingles of a document weigh the same, however
often they occur, so two documents agree in a register with the probability of their
Jaccard similarity. A document needs only as many arrivals as fill its registers. Documents whose
registers agree in a whole band are candidates, unless their sizes or a bitmap of
their shingles rule them out, and exact Jaccard similarity of the shingle sets decides.

Equal texts count once from the start. Within a band's bucket every text is held
against a single one. Texts that this leaves outside the bucket's largest group are
held against other members of it, for as long as that links any; what still lies in
different groups is compared pair by pair. So a large group costs in proportion to
its size, and no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.llm.words import hash_words, listed, scramble, slices, split_words

WIDTH = 5
BANDS, ROWS = 25, 5  # at similarity 0.8 all bands miss 5 in 100,000 pairs
BITS = 2048
BLOCK = 256  # texts of a bucket that are held against as many others at once
_DRAWS = 1 << 18


def shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of each text's distinct shingles.

    A text with fewer words than ``width`` has one shingle: all of them.
    """
    words, n = split_words(texts), len(texts)
    owners = words.owners()
    hashed = np.concatenate([hash_words(listed(words.vocabulary))[words.codes], np.zeros(width, np.uint64)])
    mixed = np.zeros(len(owners), np.uint64)
    first = np.cumsum(words.counts) - words.counts
    left = np.repeat(first + words.counts, words.counts) - np.arange(len(owners))
    for j in range(width):
        mixed = scramble(mixed + np.where(left > j, hashed[j : j + len(owners)], np.uint64(j)))
    kept = (left >= width) | (np.arange(len(owners)) == np.repeat(first, words.counts))
    blank = np.flatnonzero(words.counts == 0)
    owners, mixed = np.concatenate([owners[kept], blank]), np.concatenate([mixed[kept], np.zeros(len(blank), np.uint64)])
    order = np.lexsort((mixed, owners))
    owners, mixed = owners[order], mixed[order]
    start = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (mixed[1:] != mixed[:-1])]))[: len(owners)]
    assert n == 0 or len(start)
    return owners[start], mixed[start]


def signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of ``n`` weighted sets, one row each."""
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    time, drawn = np.zeros(len(elements)), 0
    while len(elements):
        ahead = int(np.clip(_DRAWS // len(elements), 1, 256))
        seeds = scramble(elements[:, None] + np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((seeds >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights[:, None]
        arrivals = time[:, None] + np.cumsum(waits, axis=1)
        places = owners[:, None] * registers + (scramble(seeds) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, places.ravel(), arrivals.ravel())
        won = arrivals == first[places]
        winner[places[won]] = np.broadcast_to(elements[:, None], won.shape)[won]
        time, drawn = arrivals[:, -1], drawn + ahead
        # whoever is later than all registers can't come first any more
        going = time < first.reshape(n, registers).max(axis=1)[owners]
        owners, elements, weights, time = owners[going], elements[going], weights[going], time[going]
    return winner.reshape(n, registers)


def _bitmaps(owners: np.ndarray, elements: np.ndarray, n: int) -> np.ndarray:
    """Bitmaps of ``n`` sets as 64-bit integers: each element turns over one of ``BITS`` bits."""
    turned = np.bincount(owners * BITS + (elements % np.uint64(BITS)).astype(np.int64), minlength=n * BITS)
    return np.packbits((turned & 1).astype(bool).reshape(n, BITS), axis=1).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    table = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()), pa.array(table.ravel()))


def _sketches(column: pa.Array) -> pa.Array:
    """Of each text: a key for each band, the number of shingles, and their bitmap."""
    bands, sizes, bits = [], [np.zeros(0, np.int64)], []
    for texts in slices(column):
        each = texts.dictionary_encode()  # equal texts are worked out once
        n, of = len(each.dictionary), each.indices.to_numpy(zero_copy_only=False)
        owner, shingle = shingles(each.dictionary)
        table = signatures(owner, shingle, np.ones(len(shingle)), n, BANDS * ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for j in range(ROWS):
            keys = scramble(keys + table.reshape(n, BANDS, ROWS)[:, :, j])
        bands.append(keys.view(np.int64)[of])
        sizes.append(np.bincount(owner, minlength=n)[of])
        bits.append(_bitmaps(owner, shingle, n)[of])
    if not bands:
        return pa.array([], pa.struct([("bands", pa.list_(pa.int64())), ("size", pa.int64()), ("bits", pa.list_(pa.int64()))]))
    return pa.StructArray.from_arrays([_lists(bands), pa.array(np.concatenate(sizes)), _lists(bits)], ["bands", "size", "bits"])


def may_be_alike(sizes: np.ndarray, bits: np.ndarray, other_sizes: np.ndarray, other_bits: np.ndarray, least: float) -> np.ndarray:
    """False for pairs of sets that can't reach the similarity by their sizes, or by their bitmaps.

    Bitmaps differ in no more bits than the sets in elements. Of large sets many
    differences cancel out, so those bits may not exceed what is expected by 4.5
    standard deviations.
    """
    apart = (sizes + other_sizes) * ((1 - least) / (1 + least)) + 1e-6  # elements in one set only, at just this similarity
    most = np.minimum(apart, BITS / 2 * -np.expm1(apart * (-2 / BITS)) + 4.5 * BITS**0.5 / 2)
    near = np.minimum(sizes, other_sizes) >= least * np.maximum(sizes, other_sizes)
    return near & (np.bitwise_count((bits ^ other_bits).view(np.uint64)).sum(axis=-1, dtype=np.int64) <= most)


def _columns(structs: pa.StructArray) -> dict[str, np.ndarray]:
    """Fields of an Arrow struct column; bitmaps have a row each."""
    found = dict(zip([f.name for f in structs.type], structs.flatten()))
    bits = found.pop("bits").flatten().to_numpy(zero_copy_only=False).reshape(-1, BITS // 64)
    return {name: x.to_numpy(zero_copy_only=False) for name, x in found.items()} | {"bits": bits}


def _alike(a: str, b: str, least: float) -> Column:
    """``may_be_alike`` of the two sketches in each row."""
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        x, y = _columns(one), _columns(other)
        return pa.array(may_be_alike(x["size"], x["bits"], y["size"], y["bits"], least))

    return F.arrow_udf(compare, "boolean")(a, b)


def _pairs_of_blocks(a: str, b: str, least: float) -> Column:
    """Pairs between two lists of a bucket's texts that may be alike and aren't in one group.

    Pairs outside the bucket's largest group are found from one side only.
    """
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        x, y = _columns(ones.flatten()), _columns(others.flatten())
        ends = [np.cumsum([0, *pc.list_value_length(lists).to_pylist()]) for lists in (ones, others)]
        first, second, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for i, to_i, j, to_j in zip(ends[0], ends[0][1:], ends[1], ends[1][1:]):
            label, other = x["label"][i:to_i, None], y["label"][j:to_j]
            wanted = (label != other) & (y["central"][j:to_j] | (label < other))
            at, to = np.nonzero(wanted & may_be_alike(x["size"][i:to_i, None], x["bits"][i:to_i, None], y["size"][j:to_j], y["bits"][j:to_j], least))
            first.append(at + i)
            second.append(to + j)
            counts.append(len(at))
        at, to = np.concatenate(first), np.concatenate(second)
        found = pa.StructArray.from_arrays([pa.array(v) for v in (x["a"][at], y["a"][to], x["label"][at], y["label"][to])], ["a", "b", "label", "other"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), found)

    return F.arrow_udf(compare, "array<struct<a: bigint, b: bigint, label: bigint, other: bigint>>")(a, b)


def _sets(column: pa.Array) -> pa.Array:
    sizes, found = [0], []
    for texts in slices(column):
        owner, shingle = shingles(texts)
        sizes += np.bincount(owner, minlength=len(texts)).tolist()
        found.append((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)]), pa.int32()))


def connect(links: DataFrame) -> DataFrame:
    """(node, label) of every node of a written table of links (a, b): the smallest node it is linked to, directly or not.

    Each round takes over the smallest label among the neighbours and then that
    label's own label, until none changes.
    """
    both = store.materialize(links.select("a", "b").union(links.select("b", "a")), "duplicate-links")
    labels = store.materialize(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "duplicate-labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = store.materialize(labels.join(near, labels["node"] == near["a"])
                                   .select("node", F.least("label", "near").alias("label"), F.col("label").alias("old")), "duplicate-labels")
        of = nearer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = store.materialize(nearer.join(of, "label").select("node", F.col("next").alias("label"), "old"), "duplicate-labels")
        if labels.filter(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")


def _each_once(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, text) of the wanted nodes, one row each, however many copies there are."""
    return texts.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the written pairs of nodes a, b whose shingle sets are similar enough, with all their columns."""
    wanted = store.materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "duplicate-candidates")
    to_set = F.arrow_udf(_sets, "array<int>")
    sets = store.materialize(_each_once(texts, wanted).select("node", to_set("text").alias("shingles")), "duplicate-shingles")
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    with_both = with_a.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return store.materialize(with_both.filter(common >= least * (F.size("of_a") + F.size("of_b") - common)).select(*pairs.columns), "duplicate-links")


def _regroup(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups of (node, label) that links (a, b) between labels connect."""
    merged = connect(links).select(F.col("node").alias("label"), F.col("label").alias("next"))
    return store.materialize(groups.join(merged, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "duplicate-groups")


def _apart(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """All texts in buckets that hold several groups, with their labels and the bucket's centre.

    The centre is one of the more typical members of the bucket's largest group,
    another one in each bucket.
    """
    near_the_top = F.col("typical") * (1 + F.pmod(F.xxhash64("bucket", "a"), F.lit(100)) / 400)
    labelled = store.materialize(placed.join(groups.withColumnRenamed("node", "a"), "a"), "duplicate-places")
    sizes = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.max(F.struct(near_the_top, "a", "sketch")).alias("first"))
    centres = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label", "first.a", F.col("first.sketch").alias("sketch"))).alias("top"), F.count("*").alias("groups"), F.sum("n").alias("texts")).filter("groups > 1")
    centres = store.materialize(centres.select("bucket", "texts", F.col("top.a").alias("centre"), F.col("top.label").alias("centre_label"), F.col("top.sketch").alias("centre_sketch")), "duplicate-centres")
    return store.materialize(labelled.join(centres, "bucket"), "duplicate-rest")


def _text_id() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _classes(docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, text_id, label) of every row with an id; rows are alike by their texts alone."""
    rows = docs.select(F.col("doc_id").cast("bigint"), _text_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    groups = _linked_texts(rows.select(F.col("text_id").alias("node"), "text"), least)
    return rows.select("doc_id", "text_id").join(groups.withColumnRenamed("node", "text_id"), "text_id")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) of every row: texts linked by similarity ``least`` or more, directly or not.

    ``class_id`` is the smallest id of the class; a text without duplicates is a
    class of its own. Null texts count as empty, and texts without words are copies
    of each other. Rows that share an id but not their text can be in different
    classes; rows without an id have no class.
    """
    classes = _classes(docs, least)
    first = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    without = docs.filter(F.col("doc_id").isNull()).select(F.col("doc_id").cast("bigint"), F.lit(None).cast("bigint").alias("class_id"))
    return classes.join(first, "label").select("doc_id", "class_id").union(without)


def _linked_texts(docs: DataFrame, least: float) -> DataFrame:
    """(node, label) of every distinct text, where rows of one node have one text."""
    to_sketch = F.arrow_udf(_sketches, "struct<bands: array<bigint>, size: bigint, bits: array<bigint>>")
    texts = store.materialize(docs.select("node", to_sketch("text").alias("sketch")).groupBy("node").agg(F.first("sketch").alias("sketch")), "duplicate-texts")
    placed = texts.select(F.col("node").alias("a"), F.explode("sketch.bands").alias("bucket"))
    shared = store.materialize(placed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "duplicate-buckets")
    placed = store.materialize(placed.join(shared, "bucket"), "duplicate-places")
    # of a group of edited copies, the text nearest to the original shares most buckets with most texts
    typical = placed.groupBy("a").agg(F.sum("n").alias("typical"))
    sketches = texts.select(F.col("node").alias("a"), F.struct("sketch.size", "sketch.bits").alias("sketch"))
    placed = store.materialize(placed.select("bucket", "a").join(store.materialize(typical.join(sketches, "a"), "duplicate-members"), "a"), "duplicate-places")
    centres = store.materialize(placed.groupBy("bucket").agg(F.max(F.struct("typical", "a", "sketch")).alias("top")), "duplicate-centres")
    stars = placed.join(centres.select("bucket", F.col("top.a").alias("b"), F.col("top.sketch").alias("other")), "bucket")
    stars = stars.filter(F.col("a") != F.col("b")).filter(_alike("sketch", "other", least)).select("a", "b").distinct()
    links = _verified(store.materialize(stars, "duplicate-pairs"), docs, least)
    groups = _regroup(texts.select("node", F.col("node").alias("label")), links)
    while True:
        rest = _apart(placed, groups)
        to_centre = rest.filter("label != centre_label").filter(_alike("sketch", "centre_sketch", least)).groupBy("a", F.col("centre").alias("b")).agg(F.min("label").alias("label"), F.min("centre_label").alias("other"))
        links = _verified(store.materialize(to_centre, "duplicate-pairs"), docs, least)
        if links.isEmpty():
            break
        groups = _regroup(groups, links.select(F.col("label").alias("a"), F.col("other").alias("b")))
    member = F.struct("a", "label", (F.col("label") == F.col("centre_label")).alias("central"), "sketch.size", "sketch.bits")
    blocks = rest.withColumn("block", F.pmod(F.xxhash64("a"), F.ceil(F.col("texts") / BLOCK)))
    others = blocks.groupBy("bucket", "block").agg(F.collect_list(member).alias("others")).drop("block")
    # the centre's group has no links among itself to find
    outside = blocks.filter("label != centre_label").groupBy("bucket", "block").agg(F.collect_list(member).alias("outside")).drop("block")
    pairs = (outside.join(others, "bucket").select(F.inline(_pairs_of_blocks("outside", "others", least)))
             .groupBy("a", "b").agg(F.min("label").alias("label"), F.min("other").alias("other")))
    links = _verified(store.materialize(pairs, "duplicate-pairs"), docs, least)
    if not links.isEmpty():
        groups = _regroup(groups, links.select(F.col("label").alias("a"), F.col("other").alias("b")))
    return groups


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Keep one row of each class, one with the smallest id; rows without an id stay."""
    first = _classes(docs, least).groupBy("label").agg(F.min(F.struct("doc_id", "text_id")).alias("first")).select("first.*")
    # both steps go by the same two columns, so texts are shuffled once
    marked = docs.withColumns({"_text_id": _text_id(), "_no_text": F.col("text").isNull()})
    same = (marked["doc_id"] == first["doc_id"]) & (marked["_text_id"] == first["text_id"])
    kept = marked.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_id", "_no_text"]).drop("_text_id", "_no_text")
    return kept.union(docs.filter(F.col("doc_id").isNull()))
