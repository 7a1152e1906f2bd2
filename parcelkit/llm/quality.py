"""Document quality by a factorisation machine.

Inputs are the text's hashed words, ratios that describe its structure, and its
declared length. Each input has a weight and a short factor vector; the products
of factors stand for all pairwise interactions, and the identity

    sum over i<j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2

gives their sum in one pass over a text's inputs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.samples import labelled_documents
from parcelkit.llm.structure import shape
from parcelkit.llm.words import hash_words, listed, pairs_by_text, slices, split_words

WORD_INPUTS = 1 << 16
WORDS_LENGTH = 0.3
EDGES = np.array([0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
RATIOS, LENGTHS = 9, 24
INPUTS = WORD_INPUTS + RATIOS * (len(EDGES) + 1) + 2 * LENGTHS
_FIELDS = "struct<inputs: array<int>, amounts: array<float>>"


class FactorModel(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _steps(lengths: np.ndarray) -> np.ndarray:
    """Lengths by powers of two; 0 for unknown ones."""
    return np.clip(np.log2(np.maximum(np.nan_to_num(lengths, nan=0.0), 0) + 1).astype(int), 0, LENGTHS - 1)


def _inputs(texts: pa.Array, declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, input, amount) of every non-zero input, in order of the texts.

    A text's word inputs have length ``WORDS_LENGTH`` together; every other input
    counts 1, so that few labels suffice to learn from structure.
    """
    words, n = split_words(texts), len(texts)
    owner, code, times = pairs_by_text(words)
    amounts = WORDS_LENGTH * np.sqrt(times)
    amounts /= np.sqrt(np.bincount(owner, weights=times, minlength=n))[owner]
    bucket = (hash_words(listed(words.vocabulary)) & np.uint64(WORD_INPUTS - 1)).astype(np.int64)[code]
    bins = np.digitize(shape(texts, words), EDGES) + np.arange(RATIOS) * (len(EDGES) + 1)
    sizes = np.stack([_steps(words.counts), LENGTHS + _steps(declared)], axis=1) + RATIOS * (len(EDGES) + 1)
    traits = np.concatenate([bins, sizes], axis=1) + WORD_INPUTS
    owners = np.concatenate([owner, np.repeat(np.arange(n), traits.shape[1])])
    order = np.argsort(owners, kind="stable")
    return owners[order], np.concatenate([bucket, traits.ravel()])[order], np.concatenate([amounts, np.ones(traits.size)])[order].astype(np.float32)


def _score(model: FactorModel, owners: np.ndarray, inputs: np.ndarray, amounts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of ``n`` texts and their summed factors; every text has inputs."""
    starts = np.searchsorted(owners, np.arange(n))
    scaled = model.factors[inputs] * amounts[:, None]
    summed = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
    linear = np.add.reduceat(model.weights[inputs] * amounts, starts)
    return model.bias + linear + ((summed * summed).sum(axis=1) - squares) / 2, summed


def _declared(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4_000, rank: int = 4,
                passes: int = 16, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorModel:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids.

    Executors turn their texts into inputs; the fit itself runs on this bounded
    sample, by stochastic gradient descent with a rate per parameter. Without
    labelled documents the model gives every text 0.5.
    """
    @F.arrow_udf(_FIELDS)
    def inputs_of(column: pa.Array, declared: pa.Array) -> pa.Array:
        at, sizes, inputs, amounts = 0, [0], [], []
        lengths = declared.to_numpy(zero_copy_only=False).astype(float)
        for texts in slices(column):
            owner, found, amount = _inputs(texts, lengths[at : at + len(texts)])
            at += len(texts)
            sizes += np.bincount(owner, minlength=len(texts)).tolist()
            inputs.append(found)
            amounts.append(amount)
        ends = pa.array(np.cumsum(sizes), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, []]), kind)) for x, kind in ((inputs, pa.int32()), (amounts, pa.float32()))]
        return pa.StructArray.from_arrays(lists, ["inputs", "amounts"])

    sample = labelled_documents(docs, labels, label, most)
    rows = sample.select("label", inputs_of("text", _declared(sample)).alias("x")).select("label", "x.inputs", "x.amounts").toArrow()
    random = np.random.default_rng(seed)
    model = FactorModel(0.0, np.zeros(INPUTS, np.float32), random.normal(0, 0.02, (INPUTS, rank)).astype(np.float32))
    if not rows.num_rows:
        return model
    wanted = rows["label"].to_numpy().astype(np.float32)
    inputs, amounts = (rows[c].combine_chunks() for c in ("inputs", "amounts"))
    edges = inputs.offsets.to_numpy()
    flat, flat_amounts = inputs.values.to_numpy(), amounts.values.to_numpy()
    bias, bias_seen = float(np.log((wanted.sum() + 1) / (len(wanted) - wanted.sum() + 1))), 1e-3
    seen, seen_factors = np.full(INPUTS, 1e-3, np.float32), np.full((INPUTS, rank), 1e-3, np.float32)
    for _ in range(passes):
        for batch in np.array_split(random.permutation(len(wanted)), max(1, len(wanted) // 64)):
            size = edges[batch + 1] - edges[batch]
            owner = np.repeat(np.arange(len(batch)), size)
            place = np.repeat(edges[batch] - np.cumsum(size) + size, size) + np.arange(size.sum())
            x, a = flat[place], flat_amounts[place]
            odds, summed = _score(FactorModel(bias, model.weights, model.factors), owner, x, a, len(batch))
            error = (1 / (1 + np.exp(-odds)) - wanted[batch]) / len(batch)
            each, where = np.unique(x, return_inverse=True)
            pull = error[owner] * a
            slope = np.bincount(where, weights=pull) + decay * model.weights[each]
            turns = pull[:, None] * (summed[owner] - model.factors[x] * a[:, None])
            slopes = np.stack([np.bincount(where, weights=turns[:, f]) for f in range(rank)], axis=1) + decay * model.factors[each]
            seen[each] += slope**2
            seen_factors[each] += slopes**2
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / bias_seen**0.5
            model.weights[each] -= rate * slope / np.sqrt(seen[each])
            model.factors[each] -= rate * slopes / np.sqrt(seen_factors[each])
    return FactorModel(bias, model.weights, model.factors)


def score_quality(docs: DataFrame, model: FactorModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``: 1 from ``threshold`` on.

    Null and empty texts are scored from their structure inputs alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array, declared: pa.Array) -> pa.Array:
        at, found = 0, []
        lengths = declared.to_numpy(zero_copy_only=False).astype(float)
        for texts in slices(column):
            odds, _ = _score(shared.value, *_inputs(texts, lengths[at : at + len(texts)]), len(texts))
            at += len(texts)
            found.append(1 / (1 + np.exp(-odds.astype(float))))
        return pa.array(np.concatenate([*found, []]), pa.float64())

    return docs.withColumn("score", score("text", _declared(docs))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
