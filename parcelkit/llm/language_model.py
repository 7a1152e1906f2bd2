"""A hierarchical Pitman-Yor language model over the whole corpus.

Every word is a customer who orders the word in the restaurant of its context, the
word before it. Customers who order the same share tables, and each table is in
turn a customer of the parent restaurant that all contexts share. With c customers
and t tables for a word, C and T in all, discount d and strength s, a restaurant's
prediction is

    (c - d t + (s + d T) * parent's prediction) / (s + C)

How customers sit is drawn by Gibbs sampling, and the predictions are averaged over
the draws. Every context word has a restaurant of its own. Counts and totals
are tables keyed by 64-bit word hashes, which Spark sums and joins; a sweep seats
everyone by the totals of the sweep before. A lone customer always has one table, so
only words seen repeatedly in a context are seated anew. Chance comes from hashes
of word, context and sweep, so results don't depend on how the data is dealt out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.llm.words import hash_words, listed, scramble, slices, split_words

END = np.uint64(0)  # stands before and after every text
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Settings(NamedTuple):
    discount: float = 0.75
    strength: float = 1.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    sweeps: int = 4
    dropped: int = 1  # first sweeps, not averaged


def word_pairs(texts: pa.Array, by_text: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word hash, context hash, occurrences) of lower-case (A-Z) words and an end for each text.

    Unless ``by_text``, all texts count together as number 0.
    """
    words = split_words(texts)
    lower = pc.ascii_lower(words.vocabulary).dictionary_encode()
    hashes = np.append(hash_words(listed(lower.dictionary)), END)
    size = len(hashes)
    codes = lower.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    tokens = np.insert(codes, np.cumsum(words.counts), size - 1)
    keys = tokens * size + np.concatenate([[size - 1], tokens[:-1]])
    if by_text:
        keys += np.repeat(np.arange(len(texts)), words.counts + 1) * size**2
    keys, times = np.unique(keys, return_counts=True)
    return keys // size**2, hashes[keys // size % size], hashes[keys % size], times


def _count(batches):
    for batch in batches:
        for texts in slices(batch["text"]):
            _, word, context, times = word_pairs(texts, False)
            yield pa.record_batch({"word": word.view(np.int64), "context": context.view(np.int64), "n": times})


def _count_by_text(batches):
    """The pairs of each text; the text's end also carries its doc_id and whether it was learned."""
    for batch in batches:
        rows, at = batch["row"].to_numpy(), 0
        for texts in slices(batch["text"]):
            text, word, context, times = word_pairs(texts, True)
            place = pa.array(at + text, mask=word != END)
            yield pa.record_batch({"row": rows[at + text], "doc_id": batch["doc_id"].take(place), "learned": batch["learned"].take(place),
                                   "word": word.view(np.int64), "context": context.view(np.int64), "n": times})
            at += len(texts)


def draw_tables(seeds: np.ndarray, customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Draw the tables that each word's customers take, one after another.

    ``fresh`` weighs a new table. Beyond the 50th customer they come in growing parties.
    """
    tables = np.minimum(customers, 1).astype(float)
    going, seated = np.flatnonzero(customers > 1), 1
    while len(going):
        party = np.minimum(1 + seated // 50, customers[going] - seated)
        chance = fresh[going] / (fresh[going] + np.maximum(seated + (party - 1) / 2 - discount * tables[going], 1e-9))
        of = np.repeat(np.arange(len(going)), party)
        number = seated + np.arange(len(of)) - np.repeat(np.cumsum(party) - party, party)
        luck = (scramble(seeds[going][of] + number.astype(np.uint64) * _STEP) >> np.uint64(11)) * 2.0**-53
        tables[going] += np.bincount(of, weights=luck < chance[of], minlength=len(going))
        seated += 1 + seated // 50
        going = going[customers[going] > seated]
    return tables


def _seating(discount: float):
    @F.arrow_udf("double")
    def seat(seeds: pa.Array, customers: pa.Array, fresh: pa.Array) -> pa.Array:
        return pa.array(draw_tables(seeds.to_numpy().view(np.uint64), customers.to_numpy(), fresh.to_numpy(), discount))
    return seat


def score_texts(docs: DataFrame, learned: str, settings: Settings = Settings()) -> DataFrame:
    """Log10 probability of every text under the model of the texts for which the boolean column ``learned`` is true.

    Returns doc_id, ``learned``, n_tokens (words and the end), n_known (tokens seen
    in learned texts), train_tokens, base_score (unigrams with half a count added)
    and score. Perplexity is 10 to the power of -score / n_tokens. Null texts are
    empty and consist of their end; a null in ``learned`` is false. ``docs`` is read
    twice: to count the learned texts, and to score all.
    """
    s, tables = settings, store.Versions()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    counted = docs.filter(learned).select("text").mapInArrow(_count, "word bigint, context bigint, n bigint")
    pairs = store.materialize(counted.groupBy("word", "context").agg(F.sum("n").alias("customers")), "model-pairs")
    alone = F.count_if(F.col("customers") == 1).alias("alone")
    facts = F.sum("customers").alias("customers"), alone, F.count("*").cast("double").alias("tables")
    no_draws = F.array().cast("array<double>").alias("draws")
    restaurants = tables.write(pairs.groupBy("context").agg(*facts, no_draws), "model-restaurants")
    words = tables.write(pairs.groupBy("word").agg(*facts, no_draws).withColumn("shared", F.lit(1.0)), "model-words")
    seated = pairs.filter("customers > 1").withColumn("kept", F.lit(0.0))
    seat, seat_parent = _seating(s.discount), _seating(s.parent_discount)

    def parent_totals() -> tuple[int, int, float, float]:
        """Tokens, distinct words, and the parent's customers and tables."""
        return tuple(x or 0 for x in words.agg(F.sum("customers"), F.count("*"), F.sum("tables"), F.sum("shared")).first())

    tokens, distinct, orders, shared = parent_totals()
    kept = []  # of each draw that counts: an unseen word's share, and the parent's customers
    for sweep in range(s.sweeps):
        counts = sweep >= s.dropped
        share = float(counts) / (s.sweeps - s.dropped)
        drawn = lambda tables: F.array_append("draws", tables) if counts else F.col("draws")
        unseen = (s.parent_strength + s.parent_discount * shared) / (distinct + 1)
        parent = (F.col("tables") - s.parent_discount * F.col("shared") + unseen) / (s.parent_strength + orders)
        fresh = (s.strength + s.discount * F.col("all_tables")) * F.col("parent")
        seated = tables.write(
            seated.select("word", "context", "customers", "kept")
            .join(restaurants.select("context", F.col("tables").alias("all_tables")), "context").join(words.select("word", parent.alias("parent")), "word")
            .select("word", "context", "customers", "kept", seat(F.xxhash64("word", "context", F.lit(sweep)), "customers", fresh).alias("tables"))
            .withColumn("kept", F.col("kept") + share * F.col("tables")), "model-seated")
        taken = F.sum("tables").alias("taken")
        now = F.col("alone") + F.coalesce("taken", F.lit(0.0))
        restaurants = tables.write(restaurants.join(seated.groupBy("context").agg(taken), "context", "left")
                                        .select("context", "customers", "alone", now.alias("tables"), drawn(now).alias("draws")), "model-restaurants")
        words = words.join(seated.groupBy("word").agg(taken), "word", "left").select("word", "customers", "alone", "draws", now.alias("tables"))
        words = words.withColumn("shared", seat_parent(F.xxhash64("word", F.lit(sweep)), F.col("tables").cast("bigint"), F.lit(unseen) + F.col("tables") * 0))
        words = tables.write(words.withColumn("draws", drawn(F.col("tables") - s.parent_discount * F.col("shared"))), "model-words")
        _, _, orders, shared = parent_totals()
        if counts:
            kept.append(((s.parent_strength + s.parent_discount * shared) / (distinct + 1), orders))

    or_0 = lambda name: F.coalesce(name, F.lit(0.0))
    parents = [(or_0(F.col("left")[k]) + unseen) / (s.parent_strength + orders) for k, (unseen, orders) in enumerate(kept)]
    rest = [(s.strength + s.discount * or_0(F.col("all_tables")[k])) * parent for k, parent in enumerate(parents)]
    chance = (F.col("own") + sum(rest) / len(rest)) / (s.strength + or_0("guests"))
    base = (or_0("seen") + 0.5) / (tokens + 0.5 * (distinct + 1))

    def predict(rows: DataFrame) -> DataFrame:
        """Add the log10 probability of each word after its context (score) and by itself (base), given what is its own there."""
        return (rows.join(restaurants.select("context", F.col("customers").alias("guests"), F.col("draws").alias("all_tables")), "context", "left")
                .join(words.select("word", F.col("customers").alias("seen"), F.col("draws").alias("left")), "word", "left")
                .withColumns({"score": F.log10(chance), "base": F.log10(base)}))

    own = (pairs.filter("customers = 1").select("word", "context", F.lit(1 - s.discount).alias("own"))
           .union(seated.select("word", "context", F.col("customers") - s.discount * F.col("kept"))))
    # learned pairs are worked out once, and each text's are added up at once; only its unseen pairs stay rows of their own
    total = lambda name: F.sum(F.col("n") * F.col(name))
    about = F.max("doc_id").alias("doc_id"), F.bool_or("learned").alias(learned), F.sum("n").alias("n")
    new = F.col("score").isNull()
    parts = store.materialize(
        texts.mapInArrow(_count_by_text, "row bigint, doc_id bigint, learned boolean, word bigint, context bigint, n bigint")
        .join(predict(own).select("word", "context", "score", "base"), ["word", "context"], "left")
        .groupBy("row", F.when(new, F.col("word")).alias("word"), F.when(new, F.col("context")).alias("context"))
        .agg(*about, F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("n_known"), total("base").alias("base_score"), total("score").alias("score")), "model-parts")
    sums = ("row", "doc_id", learned, "n", "n_known", "base_score", "score")
    unseen = (predict(parts.filter("word is not null").select("row", "doc_id", learned, "n", "word", "context", F.lit(0.0).alias("own")))
              .select("row", "doc_id", learned, "n", F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0), F.col("n") * F.col("base"), F.col("n") * F.col("score")))
    return (parts.filter("word is null").select(*sums).union(unseen).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.bool_or(learned).alias(learned), F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.lit(tokens).cast("bigint").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row"))
