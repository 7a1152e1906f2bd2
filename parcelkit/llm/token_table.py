"""Token ids as Parquet lists, from which training jobs read what they need.

Documents lie in ascending order of their id. Token lists are dictionary-encoded,
ids and positions delta-encoded; row groups and pages are small enough that the
page indexes, which Parquet keeps for every column, lead a reader of some
documents or of the metadata alone past nearly all token data.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from parcelkit.llm.tokens import encode

_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, tokens array<int>"


def write_token_table(docs: DataFrame, tokenizer: Broadcast, end_id: int, path: str,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every text (null: empty), append ``end_id``, and write to a folder that doesn't exist yet.

    Documents that share an id stand in the order of their texts. Other columns
    of ``docs`` are not written.
    """
    def encode_part(batches):
        start = 0
        for batch in batches:
            at = 0
            for texts, found in encode(batch["text"], tokenizer):
                n = len(texts)
                ends = np.cumsum(found.counts + 1)
                tokens = np.insert(found.ids, np.cumsum(found.counts), end_id)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(at, n), "part": batch["part"].slice(at, n),
                    "start_in_part": pa.array(start + ends - found.counts - 1), "n_tokens": pa.array(found.counts + 1),
                    "tokens": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(tokens, pa.int32()))})
                at, start = at + n, start + int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    writer = ordered.mapInArrow(encode_part, _SCHEMA).write.mode("errorifexists").option("compression", "zstd")
    for name, value in {"parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, "parquet.writer.version": "v2",
                        **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "part", "start_in_part", "n_tokens")}}.items():
        writer = writer.option(name, str(value))
    writer.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens); ``start`` counts the tokens of all documents before.

    Filters on ``doc_id`` and unread columns are left out of the scan.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (rows.join(F.broadcast(before), "part")  # a row for each part that was written
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens"))


def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned crc32 of each list's ids as little-endian 32-bit integers."""
    ids, ends = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), tokens.offsets.to_numpy()
    view = memoryview(np.ascontiguousarray(ids)).cast("B")
    return pa.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
