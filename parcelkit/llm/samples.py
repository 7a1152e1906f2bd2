"""Bounded samples of documents from which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 24


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` documents that have a label: (doc_id, text, label, n_chars if there).

    Which ones is decided by a hash of the id, so runs agree. Ids without a text
    count as empty texts; an id that is labelled several times counts once, with
    its largest label.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(_STEPS, 1 + int(1.5 * most * _STEPS / max(known.count(), 1)))
    chosen = (known.filter(_place("doc_id") < share).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(_place("doc_id"), "doc_id").limit(most))
    kept = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    return docs.select(*kept).join(F.broadcast(chosen), "doc_id")


def any_documents(docs: DataFrame, about: int) -> DataFrame:
    """About ``about`` documents, chosen by a hash of the id: (doc_id, text)."""
    share = 1 + int(about * _STEPS / max(docs.count(), 1))
    return docs.select("doc_id", "text").filter(_place("doc_id") < share)
