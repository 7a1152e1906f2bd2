"""Shards of nearly equal bytes, in key order, by histogram sort.

A row's position is its key and, among equal keys, a hash of its text and of where
it lies; so even a key that holds a third of all rows can be split. To find the
borders, probes are laid over the positions, and Spark counts exactly how many
bytes lie between them. Wherever no probe is close enough to a wanted border, the
next round lays probes between the neighbouring rows. Once all borders are found,
the rows move once.

A shard consists of many parts, each with borders of its own, so that no task has
to hold or number a whole shard.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelkit import store

PROBES = 8
_HALF = 1 << 63


class Interval(NamedTuple):
    """Rows between two probes: bytes before them, their own bytes, and the first and last position."""

    before: int
    size: int
    low: int
    high: int


def _positions(key: pa.Array, tie: pa.Array) -> np.ndarray:
    """Positions as 16 bytes each, which sort as the pairs (key, tie) do."""
    pairs = np.stack([key.to_numpy(zero_copy_only=False), tie.to_numpy(zero_copy_only=False)], axis=1)
    return (pairs.view(np.uint64) ^ np.uint64(_HALF)).astype(">u8").view("S16").ravel()


def _as_bytes(positions: list[int]) -> np.ndarray:
    return np.array([x.to_bytes(16, "big") for x in positions], "S16")


def _between(borders: list[int]):
    """A column function: how many of the borders lie at or before a position."""
    known = _as_bytes(borders)

    @F.arrow_udf("int")
    def number(key: pa.Array, tie: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(known, _positions(key, tie), "right"), pa.int32())

    return number("key", "tie")


def count_bytes(sizes: DataFrame, probes: list[int]) -> list[Interval]:
    """The intervals between probes that hold rows, in order."""
    place = F.struct("key", "tie")
    rows = sizes.groupBy(_between(probes).alias("interval")).agg(F.sum("size").alias("size"), F.min(place).alias("low"), F.max(place).alias("high")).collect()
    found, before = [], 0
    for row in sorted(rows):
        low, high = ((x["key"] + _HALF << 64) + x["tie"] + _HALF for x in (row["low"], row["high"]))
        found.append(Interval(before, row["size"], low, high))
        before += row["size"]
    return found


def find_borders(sizes: DataFrame, parts: int, slack: float) -> list[int]:
    """Positions that cut the rows of (key, tie, size) into ``parts`` of equal bytes.

    A border is off by no more than ``slack`` parts, or else lies as close as whole
    rows allow. The driver handles some probes for each part, whatever the number of rows.
    """
    whole = count_bytes(sizes, [])
    if not whole:
        return []
    total = whole[0].size
    wanted = {k: total * k / parts for k in range(1, parts)}
    borders: dict[int, int] = {}
    found = whole
    while True:
        starts = np.array([x.before for x in found], float)
        ends = [x.low for x in found[1:]] + [found[-1].high + 1]
        crowded: dict[int, int] = {}
        for k, at in list(wanted.items()):
            i = int(np.searchsorted(starts, at, "right")) - 1
            x = found[i]
            left, right = at - x.before, x.before + x.size - at
            if min(left, right) <= slack * total / parts or x.low == x.high:
                borders[k] = x.low if left <= right else ends[i]
                del wanted[k]
            else:
                crowded[i] = crowded.get(i, 0) + 1
        if not wanted:
            return [borders[k] for k in sorted(borders)]
        probes = set()
        for i, many in crowded.items():
            low, high, n = found[i].low, found[i].high, PROBES * many
            probes |= {low + max(1, (high - low) * j // n) for j in range(1, n + 1)} | {low, high + 1}
        found = count_bytes(sizes, sorted(probes))


def write_shards(docs: DataFrame, path: str, shards: int = 16, key: str = "doc_id", slack: float = 0.001) -> None:
    """Write all rows to ``shards`` folders of nearly equal bytes, in ascending order of an integer key.

    A row counts as many bytes as its ``text`` has in UTF-8 (null: none) plus one.
    Rows without a key come first; rows that share one stand in an arbitrary order.
    Each file row holds the given row as a whole in ``document``, so its columns may
    have any names. ``path`` must not exist yet. ``slack`` is the share of a shard by which a border may be off.
    """
    wide = docs.select(F.struct("*").alias("document"))
    place = {
        "key": F.coalesce(F.col(f"document.{key}").cast("bigint"), F.lit(-_HALF)),
        "tie": F.shiftleft(F.xxhash64("document.text"), 24).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << 24) - 1)),
        "size": F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("bigint") + 1,
    }
    sizes = store.materialize(wide.select(*(x.alias(name) for name, x in place.items())), "shard-sizes")
    each = -(-2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)  # parts of a shard
    part = _between(find_borders(sizes, shards * each, slack * each))
    placed = wide.withColumns(place).withColumn("part", part).withColumn("shard", F.floor(F.col("part") / each).cast("int"))
    numbered = placed.withColumn("number", F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "tie")) - 1)
    numbered.select("shard", "part", "number", "size", "document").write.mode("errorifexists").partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, document: StructType) -> DataFrame:
    """(shard, slot, size, document) of written shards; slots count a shard's rows from 0, in key order.

    ``document`` is the schema of the rows that were given.
    """
    columns = StructType().add("part", "integer").add("number", "integer").add("size", "long").add("document", document).add("shard", "integer")
    rows = spark.read.schema(columns).parquet(path)
    parts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    first = parts.select("shard", "part", before.alias("first"))
    return (rows.join(F.broadcast(first), ["shard", "part"])  # a row for each part; their number is fixed when writing
            .select("shard", (F.col("first") + F.col("number")).alias("slot"), "size", "document"))
