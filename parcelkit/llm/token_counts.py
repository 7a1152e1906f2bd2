"""Token counts of a document's fields or sections.

Encoding sections one by one gives other tokens than the whole document has. So
each document is encoded once, and every token goes to one section by the place
of its characters: a merge of two sorted lists, token places and section ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tokens import encode


def line_lengths(text: Column) -> Column:
    """Lengths, in characters, of a text's lines, each with its line break."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.length(line) + 1)


def joined_fields(*fields: Column) -> tuple[Column, Column]:
    """Fields put together, a line break after each, and their lengths; null fields are empty."""
    filled = [F.coalesce(x.cast("string"), F.lit("")) for x in fields]
    return F.concat(*(F.concat(x, F.lit("\n")) for x in filled)), F.array(*(F.length(x) + 1 for x in filled))


def count_section_tokens(docs: DataFrame, tokenizer: Broadcast, text: Column | None = None, lengths: Column | None = None) -> DataFrame:
    """Add ``section_tokens``: the number of tokens of each section, in order.

    ``lengths`` holds the sections' lengths in characters; by default sections
    are the lines of ``text``. A token that crosses a boundary counts for the
    section in which its first character lies; tokens beyond the last section
    count for that one. A document without sections (null or no lengths) gets an
    empty list.
    """
    text = F.col("text") if text is None else text
    lengths = line_lengths(text) if lengths is None else lengths

    @F.arrow_udf("array<int>")
    def attribute(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        at, found = 0, []
        sections = pc.fill_null(pc.list_value_length(sizes), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        for run, tokens in encode(texts, tokenizer, with_starts=True):
            n = len(run)
            many = sections[at : at + n]
            ends = np.cumsum(sizes.slice(at, n).flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            last = np.cumsum(many)
            # one axis for all texts of the run: each begins where the sections of the one before end
            edge = np.concatenate([[0], ends])
            shift, limit = edge[last - many], edge[last]
            kept = np.repeat(many > 0, tokens.counts)
            place = np.minimum(np.repeat(shift, tokens.counts) + tokens.starts, np.repeat(limit, tokens.counts) - 1)[kept]
            found.append(np.bincount(np.searchsorted(ends, place, "right"), minlength=len(ends)))
            at += n
        edges = pa.array(np.concatenate([[0], np.cumsum(sections)]), pa.int32())
        return pa.ListArray.from_arrays(edges, pa.array(np.concatenate([*found, []]), pa.int32()))

    return docs.withColumn("section_tokens", attribute(text, lengths))
