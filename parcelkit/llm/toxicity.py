"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic documents are few and confirmed clean ones are not needed: the
classifiers learn from toxic examples and from unlabelled text, in which a known
share (the class prior) is toxic too. With logistic loss l, prior p and decision
function g, each minimises

    p * mean over toxic of l(g)  +  max(0, mean over unlabelled of l(-g)  -  p * mean over toxic of l(-g))

where the second part estimates the loss on clean text and is kept from going
below zero, which would be overfitting.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.samples import any_documents, labelled_documents
from parcelkit.llm.words import Words, character_grams, hash_words, listed, slices, split_words

BUCKETS = 1 << 18
GRAMS = (5,)
MARKS = "#*$%&|<>!?.,;:()[]\"'"


class ToxicityModel(NamedTuple):
    """``column`` leads from a hashed trait to its row of ``weights``, or to -1."""

    column: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _traits(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary number, bucket) of each word itself and its character n-grams, without case and marks."""
    plain = listed(pc.utf8_trim(pc.utf8_lower(words.vocabulary), characters=MARKS))
    owner, bucket = character_grams(plain, GRAMS, BUCKETS)
    whole = (hash_words(plain) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.concatenate([np.arange(len(plain)), owner]), np.concatenate([whole, bucket])


def _by_text(words: Words, word: np.ndarray, trait: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, trait, amount) of each text, given the traits of vocabulary words.

    The amount grows with the share of the text's words that have the trait: a
    word that chance puts into a long text once says little.
    """
    order = np.argsort(word, kind="stable")
    word, trait = word[order], trait[order]
    size = np.bincount(word, minlength=len(words.vocabulary))
    first = np.cumsum(size) - size
    used = np.flatnonzero(size[words.codes] > 0)
    many = size[words.codes[used]]
    place = np.repeat(first[words.codes[used]] - np.cumsum(many) + many, many) + np.arange(many.sum())
    found, times = np.unique(np.repeat(words.owners()[used], many) * BUCKETS + trait[place], return_counts=True)
    text, trait = np.divmod(found, BUCKETS)
    return text, trait, np.log1p(200 * times / words.counts[text])


def _text_traits(column: pa.Array) -> pa.Array:
    sizes, found, amounts = [0], [], []
    for texts in slices(column, 1 << 20):
        words = split_words(texts)
        text, trait, amount = _by_text(words, *_traits(words))
        sizes += np.bincount(text, minlength=len(texts)).tolist()
        found.append(trait)
        amounts.append(amount)
    ends = pa.array(np.cumsum(sizes), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, []]), kind)) for x, kind in ((found, pa.int32()), (amounts, pa.float32()))]
    return pa.StructArray.from_arrays(lists, ["traits", "amounts"])


def _count_traits(batches):
    """How many texts of this task have each trait, and how many texts there are (trait -1)."""
    having, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for texts in slices(batch["text"], 1 << 20):
            words = split_words(texts)
            having += np.bincount(_by_text(words, *_traits(words))[1], minlength=BUCKETS)
            n += len(texts)
    seen = np.flatnonzero(having)
    yield pa.record_batch({"trait": pa.array(np.append(seen, -1), pa.int32()), "n": pa.array(np.append(having[seen], n), pa.int64())})


def count_traits(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Texts with each hashed trait, over all of ``docs``, and the number of texts."""
    counts = docs.select("text").mapInArrow(_count_traits, "trait int, n bigint").groupBy("trait").agg(F.sum("n").alias("n")).toPandas()
    having = np.zeros(BUCKETS + 1, np.int64)
    having[counts["trait"]] = counts["n"]  # trait -1 is the last place
    return having[:-1], int(having[-1])


def _matrix(rows: pa.Table, column: np.ndarray, width: int) -> np.ndarray:
    lists = rows["traits"].combine_chunks()
    places = column[lists.flatten().to_numpy(zero_copy_only=False)]
    owners = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    out = np.zeros((len(lists), width), np.float32)
    out[owners[places >= 0], places[places >= 0]] = rows["amounts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[places >= 0]
    return out


def risk(w: np.ndarray, toxic: np.ndarray, other: np.ndarray, prior: float) -> tuple[float, float, np.ndarray]:
    """Both parts of the risk above, before the second is kept from going below zero, and the slope to follow.

    ``w`` holds the weights and the bias. Where the second part is negative, the
    slope leads back up, out of overfitting.
    """
    odds = lambda rows: rows @ w[:-1].astype(np.float32) + w[-1]
    slope = lambda rows, pull: np.append(rows.T @ pull.astype(np.float32), pull.sum()) / len(rows)
    toxic_odds, other_odds = odds(toxic), odds(other)
    of_toxic, of_other = 1 / (1 + np.exp(-toxic_odds)), 1 / (1 + np.exp(-other_odds))
    missed = prior * np.logaddexp(0, -toxic_odds).mean()
    clean_risk = np.logaddexp(0, other_odds).mean() - prior * np.logaddexp(0, toxic_odds).mean()
    clean = slope(other, of_other) - prior * slope(toxic, of_toxic)
    return missed, clean_risk, prior * slope(toxic, of_toxic - 1) + clean if clean_risk >= 0 else -clean


def _fit(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Minimise the risk by Adam over all rows."""
    w, first, second = (np.zeros(toxic.shape[1] + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        change = risk(w, toxic, other, prior)[2]
        change[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change**2
        w -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None, most_toxic: int = 3_000,
                 unlabelled: int = 8_000, traits: int = 512, classifiers: int = 3, steps: int = 400, seed: int = 7) -> ToxicityModel:
    """Fit on at most ``most_toxic`` toxic documents and about ``unlabelled`` others.

    Both samples are chosen by a hash of the id. ``prior`` is the toxic share of
    all text; by default it is that of the labelled rows. The classifiers see
    different draws of the unlabelled text and the ``traits`` (words and character
    n-grams) that toxic examples have most in excess of all of ``docs``. Without a
    toxic example every text gets 0.
    """
    known, traits_of = labels.filter(F.col(label).isNotNull()), F.arrow_udf(_text_traits, "struct<traits: array<int>, amounts: array<float>>")
    if prior is None:
        prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    found = labelled_documents(docs, known.filter(F.col(label) == 1), label, most_toxic).select(traits_of("text").alias("x")).select("x.*").toArrow()
    if not found.num_rows or not 0 < prior < 1:
        return ToxicityModel(np.full(BUCKETS, -1, np.int32), np.zeros((1, 1)), np.full(1, -np.inf))
    others = any_documents(docs, unlabelled).select(traits_of("text").alias("x")).select("x.*").toArrow()
    n, (u, m) = found.num_rows, count_traits(docs)
    p = np.bincount(found["traits"].combine_chunks().flatten().to_numpy(zero_copy_only=False), minlength=BUCKETS)
    both = (p + u + 1) / (n + m + 2)
    excess = (p / n - u / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m))
    chosen = np.argsort(-np.where(p >= min(2, n), excess, -np.inf), kind="stable")[:traits]
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    toxic, other = _matrix(found, column, len(chosen)), _matrix(others, column, len(chosen))
    random = np.random.default_rng(seed)
    fits = [_fit(toxic, other[random.integers(0, len(other), len(other))] if len(other) else toxic, prior, steps, 0.1, 1e-4) for _ in range(classifiers)]
    return ToxicityModel(column, np.stack([w for w, _ in fits], axis=1), np.array([b for _, b in fits]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score``, the classifiers' mean probability, and ``predicted``: 1 from ``threshold`` on.

    Null and empty texts get the score of a text without any toxic trait.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        known, weights, bias = shared.value
        found = []
        for texts in slices(column):
            words = split_words(texts)
            word, trait = _traits(words)
            used = known[trait] >= 0
            text, trait, amount = _by_text(words, word[used], trait[used])
            odds = np.stack([np.bincount(text, weights=amount * weights[known[trait], k], minlength=len(texts)) for k in range(len(bias))], axis=1) + bias
            found.append((1 / (1 + np.exp(-odds))).mean(axis=1))
        return pa.array(np.concatenate([*found, []]), pa.float64())

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
