"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, n-gram buckets by languages, whose
size depends on neither the corpus nor the vocabulary. Its counts are summed by
Spark over every training document.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.words import character_grams, listed, slices, split_words, sums

SIZES = (1, 2, 3)
BUCKETS = 1 << 15
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _count_grams(batches):
    """Per language of this task: documents (bucket -1) and n-grams by bucket."""
    grams, documents = defaultdict(lambda: np.zeros(BUCKETS)), defaultdict(int)
    for batch in batches:
        at = 0
        languages = np.array(batch["lang"].to_pylist(), dtype=object)
        for texts in slices(batch["text"]):
            words, lang = split_words(texts), languages[at : at + len(texts)]
            at += len(texts)
            owner, bucket = character_grams(listed(pc.utf8_lower(words.vocabulary)), SIZES, BUCKETS)
            of_word = np.repeat(lang, words.counts)
            for name in set(lang):
                times = np.bincount(words.codes[of_word == name], minlength=len(words.vocabulary))
                grams[name] += np.bincount(bucket, weights=times[owner], minlength=BUCKETS)
                documents[name] += int((lang == name).sum())
    for name, counts in grams.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([name] * (len(seen) + 1), pa.string()),
                               "bucket": pa.array(np.append(seen, -1), pa.int32()),
                               "n": pa.array(np.append(counts[seen], documents[name]), pa.float64())})


def fit_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows where ``lang`` is given.

    Brought to the driver: at most one count for each language and bucket.
    """
    known = docs.filter(F.col("lang").isNotNull()).select("text", "lang")
    counts = (known.mapInArrow(_count_grams, "lang string, bucket int, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int)
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counts["bucket"], column] = counts["n"]  # bucket -1 is the last row
    smoothed = table[:-1] + smoothing
    return LanguageModel(languages, np.log(table[-1] / max(table[-1].sum(), 1)), np.log(smoothed / smoothed.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    ``fit`` is the mean log-probability of the text's n-grams in that language, less
    that of n-grams drawn evenly: above 0 the text is more like the language than
    chance. It is 0 where nothing was scored.

    Texts that are null or have no letter, and all texts if nothing was learned,
    get ``und`` with score 0. Ties go to the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, fit: double>")
    def predict(column: pa.Array) -> pa.Array:
        languages, prior, table = shared.value
        names, scores, fits = [], [], []
        for texts in slices(column):
            words, n = split_words(texts), len(texts)
            known_words = listed(pc.utf8_lower(words.vocabulary))
            owner, bucket = character_grams(known_words, SIZES, BUCKETS)
            points = np.frombuffer(" ".join([*known_words, ""]).encode("utf-32-le"), np.uint32)
            lettered = np.add.reduceat(_letters()[points], np.concatenate([[0], np.flatnonzero(points == 32)[:-1]]), dtype=int) > 0 if known_words else np.zeros(0, bool)
            owners = words.owners()
            total = np.empty((n, len(languages)))
            for k in range(len(languages)):
                of_word = sums(table[bucket, k], owner, len(known_words))
                total[:, k] = prior[k] + sums(of_word[words.codes], owners, n)
            known = (sums(lettered[words.codes], owners, n) > 0) & bool(languages)
            best = total.argmax(axis=1) if languages else np.zeros(n, int)
            odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if languages else np.ones(n)
            names += [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores.append(np.where(known, 1 / odds, 0.0))
            grams = sums(np.bincount(owner, minlength=len(known_words))[words.codes], owners, n)
            likely = (total - prior)[np.arange(n), best] if languages else np.zeros(n)
            fits.append(np.where(known, likely / np.maximum(grams, 1) + np.log(BUCKETS), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), *(pa.array(np.concatenate([*x, []]), pa.float64()) for x in (scores, fits))], ["lang", "score", "fit"])

    found = docs.withColumn("lang_pred", predict("text"))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("fit", F.col("lang_pred.fit")).withColumn("lang_pred", F.col("lang_pred.lang"))
