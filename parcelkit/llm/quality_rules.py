"""Quality rules: counted facts of a text, then a calibrated classifier's verdict.

The facts catch texts that are too short or repeat themselves. What passes is
judged by logistic regression over hashed words and character n-grams, whose
probability is calibrated on labelled rows that the fit has not seen and compared
with a fixed threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.samples import labelled_documents
from parcelkit.llm.structure import SYMBOLS, count_in_words, repeated_lines, repeated_words, word_characters
from parcelkit.llm.words import Words, character_grams, hash_words, listed, slices, split_words, sums

WORD_BUCKETS, GRAM_BUCKETS, GRAMS = 1 << 16, 1 << 15, (2, 3)
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class RuleModel(NamedTuple):
    """``scale`` and ``shift`` turn the regression's log-odds into calibrated ones."""

    weights: np.ndarray
    scale: float
    shift: float


def _traits(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary number, bucket) of each word itself and its character n-grams."""
    plain = listed(words.vocabulary)
    owner, gram = character_grams(plain, GRAMS, GRAM_BUCKETS)
    whole = (hash_words(plain) & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
    return np.concatenate([np.arange(len(plain)), owner]), np.concatenate([whole, gram + WORD_BUCKETS])


def _odds(words: Words, weights: np.ndarray) -> np.ndarray:
    """Mean over a text's words of the summed weights of their traits."""
    word, trait = _traits(words)
    of_word = sums(weights[trait], word, len(words.vocabulary))
    return sums(of_word[words.codes], words.owners(), len(words.counts)) / np.maximum(words.counts, 1)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset of one-variable logistic regression, by Newton's method with a slight pull to slope 1."""
    w, table = np.array([1.0, 0.0]), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(table @ w, -30, 30)))
        slope = table.T @ (p - y) + 0.1 * (w - [1, 0])
        step = np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + 0.1 * np.eye(2), slope)
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3_000,
              passes: int = 30, rate: float = 0.5, seed: int = 7) -> RuleModel:
    """Fit on three quarters of at most ``most`` labelled documents and calibrate on the rest.

    The sample is chosen by a hash of the id and its texts come to the driver in
    hashed form. Without labelled documents every text gets probability 0.5.
    """
    @F.arrow_udf("struct<traits: array<int>, amounts: array<float>>")
    def traits_of(column: pa.Array) -> pa.Array:
        sizes, traits, amounts = [0], [], []
        for texts in slices(column, 0):  # one text at a time: the sample is small
            words = split_words(texts)
            word, trait = _traits(words)
            times = np.bincount(words.codes, minlength=len(words.vocabulary)) / max(len(words.codes), 1)
            each, where = np.unique(trait, return_inverse=True)
            sizes.append(len(each))
            traits.append(each)
            amounts.append(np.bincount(where, weights=times[word], minlength=len(each)))
        ends = pa.array(np.cumsum(sizes), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, []]), kind)) for x, kind in ((traits, pa.int32()), (amounts, pa.float32()))]
        return pa.StructArray.from_arrays(lists, ["traits", "amounts"])

    weights = np.zeros(WORD_BUCKETS + GRAM_BUCKETS)
    rows = labelled_documents(docs, labels, label, most).select("label", traits_of("text").alias("x")).select("label", "x.*").toArrow()
    if not rows.num_rows:
        return RuleModel(weights, 0.0, 0.0)
    wanted = rows["label"].to_numpy().astype(float)
    lists = rows["traits"].combine_chunks()
    edges, traits = lists.offsets.to_numpy(), lists.values.to_numpy()
    amounts = rows["amounts"].combine_chunks().values.to_numpy()
    random = np.random.default_rng(seed)
    order = random.permutation(len(wanted))
    fitted, held = order[len(order) // 4 :], order[: len(order) // 4]
    bias, seen = np.log((wanted.sum() + 1) / (len(wanted) - wanted.sum() + 1)), np.full(len(weights), 1e-6)

    def pick(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = edges[batch + 1] - edges[batch]
        return np.repeat(np.arange(len(batch)), size), np.repeat(edges[batch] - np.cumsum(size) + size, size) + np.arange(size.sum())

    for _ in range(passes):
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 64)):
            owner, place = pick(batch)
            odds = bias + sums(weights[traits[place]] * amounts[place], owner, len(batch))
            error = (1 / (1 + np.exp(-odds)) - wanted[batch]) / max(len(batch), 1)
            each, where = np.unique(traits[place], return_inverse=True)
            slope = np.bincount(where, weights=error[owner] * amounts[place], minlength=len(each))
            seen[each] += slope**2
            weights[each] -= rate * slope / np.sqrt(seen[each])
    owner, place = pick(held)
    scale, shift = _logistic(bias + sums(weights[traits[place]] * amounts[place], owner, len(held)), wanted[held])
    return RuleModel(weights, scale, shift + scale * bias)


def apply_rules(docs: DataFrame, model: RuleModel, threshold: float = 0.5, fewest_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add the facts, the classifier's ``probability``, ``base_failed`` and ``kept``.

    Facts: ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in runs of eight found twice or more.
    ``base_failed``: fewer than ``fewest_words`` words, or more than
    ``most_repeated`` percent of them repeated. Null texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<" + ", ".join(f"{x}: bigint" for x in FACTS) + ", probability: double>")
    def measure(column: pa.Array) -> pa.Array:
        facts, chances = [], []
        for texts in slices(column):
            words = split_words(texts)
            facts.append(np.stack([words.counts, word_characters(words), count_in_words(words, f"[{SYMBOLS}]"), repeated_lines(texts)[1], repeated_words(words)], axis=1))
            chances.append(1 / (1 + np.exp(-np.clip(shared.value.scale * _odds(words, shared.value.weights) + shared.value.shift, -50, 50))))
        table = np.concatenate([*facts, np.zeros((0, len(FACTS)))]).astype(np.int64)
        return pa.StructArray.from_arrays([*(pa.array(table[:, k]) for k in range(len(FACTS))), pa.array(np.concatenate([*chances, []]), pa.float64())], [*FACTS, "probability"])

    measured = docs.withColumn("probability", measure("text"))
    for name in (*FACTS, "probability"):
        measured = measured.withColumn(name, F.col("probability")[name])
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= threshold))
