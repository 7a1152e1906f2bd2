"""Packing documents into training sequences by length patterns.

Only document lengths matter for how well sequences fill up, and there are no
more different lengths than a sequence has tokens. So the plan is made from the
histogram of lengths: patterns of up to three documents that fill a sequence get
repeat counts by non-negative least squares, rounded down, and what they leave is
packed best fit, longest first. Spark then numbers the pieces of each length and
gives every one its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from parcelkit import store
from parcelkit.llm.tokens import encode

STEPS = 64


class Places(NamedTuple):
    """Runs of places for pieces of one length, by length and number.

    Piece number ``first + i`` of a length goes to sequence ``sequence + i``.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by accelerated projected gradients."""
    square, target = a.T @ a, a.T @ b
    rate = 1 / max(np.linalg.norm(square, 2), 1e-12)
    x = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(ahead - rate * (square @ ahead - target), 0)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def _patterns(steps: int) -> list[tuple[int, ...]]:
    """All ways to fill a sequence of ``steps`` steps with up to three documents, longest first."""
    return [(steps,), *((a, steps - a) for a in range(steps - 1, (steps - 1) // 2, -1)),
            *((a, b, steps - a - b) for a in range(steps - 2, 0, -1) for b in range(min(a, steps - a - 1), 0, -1) if steps - a - b <= b)]


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of the sequences that hold all pieces; ``histogram[n]`` counts those of length n."""
    left = histogram.astype(np.int64).copy()
    patterns = _patterns(min(STEPS, capacity))
    step = -(-capacity // min(STEPS, capacity))
    bins = np.bincount(-(-np.arange(capacity + 1) // step), weights=left, minlength=min(STEPS, capacity) + 1)[1:]
    table = np.array([np.bincount(p, minlength=len(bins) + 1)[1:] for p in patterns], float).T
    scale = max(bins.max(), 1)
    repeats = np.floor(nonnegative_least_squares(table, bins / scale) * scale + 1e-6).astype(np.int64)
    opened: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by space left

    def longest(most: int, least: int = 1) -> int:
        there = np.flatnonzero(left[max(least, 1) : max(most, 0) + 1])
        return int(there[-1]) + max(least, 1) if len(there) else 0

    for pattern, wanted in zip(patterns, repeats):
        while wanted > 0:
            chosen: list[int] = []
            space = capacity
            for k, part in enumerate(pattern):  # the last one may come from any bin: it fills what is left
                length = longest(min(space, part * step if k < len(pattern) - 1 else space), (part - 1) * step + 1 if k < len(pattern) - 1 else 1)
                if not length:
                    break
                chosen.append(length)
                space -= length
            if len(chosen) < len(pattern):
                break
            times = min(int(wanted), *(int(left[x]) // chosen.count(x) for x in chosen))
            if not times:  # the same length twice, but one piece left
                break
            for x in chosen:
                left[x] -= times
            opened[space].append((times, tuple(chosen)))
            wanted -= times
    for length in range(capacity, 0, -1):
        space = length
        while left[length]:
            while space <= capacity and not opened.get(space):
                space += 1
            group, held = opened[space].pop() if space <= capacity else (None, ())
            room = min(space, capacity) // length
            n = int(left[length])
            full = min(n // room, group) if group else n // room
            if full:
                opened[min(space, capacity) - room * length].append((full, held + (length,) * room))
            if not full or not group and n % room:  # fewer pieces than one sequence has room for
                opened[min(space, capacity) - n % room * length].append((1, held + (length,) * (n % room)))
                left[length] = 0
                full += 1
            else:
                left[length] -= full * room
            if group and group > full:
                opened[space].append((group - full, held))
            space = length
    return [x for groups in opened.values() for x in groups]


def lay_out(sequences: list[tuple[int, tuple[int, ...]]]) -> Places:
    """Number the sequences and say where the pieces of each length go."""
    rows, used, sequence = [], defaultdict(int), 0
    for times, lengths in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Places(*table.T)


def tokenized_pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, part, number) of every document's tokens.

    A document is its ids and ``end_id``; only what is longer than ``capacity``
    is cut. ``ids`` holds little-endian 32-bit integers; ``number`` counts pieces
    of the same length in one task (``part``).
    """
    def cut(batches):
        used = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            at = 0
            for texts, found in encode(batch["text"], tokenizer):
                n = len(texts)
                sizes = found.counts + 1
                ids = memoryview(np.insert(found.ids, np.cumsum(found.counts), end_id).astype("<u4")).cast("B")
                pieces = -(-sizes // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.repeat(sizes, pieces) - start, capacity)
                first = 4 * (np.repeat(np.cumsum(sizes) - sizes, pieces) + start)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                number = np.empty(len(length), np.int64)
                number[order] = used[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
                used += np.bincount(length, minlength=capacity + 1)
                data = [ids[a : a + 4 * k] for a, k in zip(first, length)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(at, n).take(pa.array(np.repeat(np.arange(n), pieces))),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in data], pa.int64()), "ids": pa.array(data, pa.binary()),
                    "part": pa.array(np.broadcast_to(batch["part"][0].as_py(), len(length)), pa.int32()), "number": pa.array(number)})
                at += n
            batch = texts = None  # gone before the next one comes

    return docs.select(F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("part")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, part int, number bigint")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that lie in a written table.

    To the driver come the number of pieces of each length, at most ``capacity``
    figures, and out goes a plan whose size depends on the lengths alone.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("length").orderBy("part")  # a row for each task that has this length
    before = counts.select("part", "length", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(lay_out(plan_sequences(histogram, capacity)))

    @F.arrow_udf("struct<sequence: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        known = places.value
        size, count = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        wide = 1 << 50
        run = np.searchsorted(known.length * wide + known.first, size * wide + count, "right") - 1
        return pa.StructArray.from_arrays([pa.array(known.sequence[run] + count - known.first[run]), pa.array(known.offset[run])], ["sequence", "offset"])

    return (pieces.join(before, ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .withColumn("sequence_id", F.col("place.sequence")).withColumn("offset", F.col("place.offset"))
            .select(*(c for c in pieces.columns if c not in ("part", "number")), "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """Pack every document (null text: empty) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, and ids unless ``with_ids`` is false. Other columns are not kept.
    """
    pieces = tokenized_pieces(docs, tokenizer, end_id, capacity)
    return pack(store.materialize(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """Put packed pieces together: (sequence_id, n_tokens, input_ids, doc_ids, offsets), a row per sequence."""
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    return whole.select("sequence_id", "n_tokens", F.array_join(F.transform("parts", lambda x: F.hex(x["ids"])), "").alias("input_ids"),
                        F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")).withColumn("input_ids", F.unhex("input_ids"))
