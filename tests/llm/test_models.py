"""Models against plain loops. All texts are made up for the tests."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelkit.llm import language, language_model, quality, toxicity
from parcelkit.llm.words import character_grams

TEXTS = ["Ab cd ab", "", None, "cd, (AB) xyzzyx xyzzyx", "  one\ttwo\n", "zz " * 300]


def frame(spark, texts, more=(), names=""):
    return spark.createDataFrame([(i, t, *(m[i] for m in more)) for i, t in enumerate(texts)], "doc_id bigint, text string" + names).repartition(3)


def grams(word, sizes, buckets):
    return character_grams([word], sizes, buckets)[1].tolist()


def test_unlabelled_traits_are_counted_over_all_texts(spark):
    having, n = toxicity.count_traits(frame(spark, TEXTS))
    wanted = Counter()
    for text in TEXTS:
        column = toxicity._text_traits(pa.array([text], pa.string()))[0].as_py()
        wanted.update(set(column["traits"]))
    assert n == len(TEXTS) and dict(wanted) == {int(k): int(having[k]) for k in np.flatnonzero(having)}
    assert toxicity.count_traits(frame(spark, TEXTS).limit(0))[1] == 0


@pytest.mark.parametrize("push", [0.3, 3.0])
def test_positive_unlabelled_risk_and_slope(push):
    random = np.random.default_rng(3)
    toxic, other, prior = random.random((5, 3)).astype(np.float32), random.random((7, 3)).astype(np.float32), 0.3
    w = np.array([push, push, -0.2, -push if push < 1 else -9.0])

    def parts(w):
        g = lambda x: sum(float(a) * b for a, b in zip(x, w)) + w[-1]
        loss = lambda z: math.log1p(math.exp(-z))
        mean = lambda rows, sign: sum(loss(sign * g(x)) for x in rows) / len(rows)
        return prior * mean(toxic, 1), mean(other, -1) - prior * mean(toxic, -1)

    missed, clean, slope = toxicity.risk(w, toxic, other, prior)
    assert (missed, clean) == pytest.approx(parts(w), abs=1e-5)
    total = (lambda w: sum(parts(w))) if clean >= 0 else (lambda w: -parts(w)[1])
    steps = np.eye(4) * 1e-5
    assert slope == pytest.approx([(total(w + d) - total(w - d)) / 2e-5 for d in steps], abs=1e-4)


def test_naive_bayes_equals_plain_sums(spark):
    known = {"aa": ["ka lo ka", "Lo mi"], "bb": ["shu weg"], None: ["ka ka"]}
    rows = [(t, lang) for lang, texts in known.items() for t in texts]
    model = language.fit_languages(frame(spark, [t for t, _ in rows], [[x for _, x in rows]], ", lang string"))
    asked = ["ka weg", "LO lo mi shu", "weg"]
    counts = {x: Counter(b for t in known[x] for w in t.lower().split() for b in grams(w, language.SIZES, language.BUCKETS)) for x in ("aa", "bb")}
    for row in language.identify_language(frame(spark, asked), model).collect():
        total = {}
        for x, seen in counts.items():
            size = sum(seen.values()) + 0.5 * language.BUCKETS
            total[x] = math.log(len(known[x]) / 3) + sum(math.log((seen[b] + 0.5) / size) for w in row["text"].lower().split() for b in grams(w, language.SIZES, language.BUCKETS))
        best = max(total, key=total.get)
        assert row["lang_pred"] == best and row["score"] == pytest.approx(1 / sum(math.exp(v - total[best]) for v in total.values()))


def test_factorisation_machine_equals_the_sum_over_all_pairs():
    random = np.random.default_rng(1)
    model = quality.FactorModel(0.2, random.normal(size=quality.INPUTS).astype(np.float32), random.normal(size=(quality.INPUTS, 4)).astype(np.float32))
    inputs, amounts = np.array([3, 9, 4, 8, 1]), np.array([1, 0.5, 2, 1, 3], np.float32)
    odds, _ = quality._score(model, np.array([0, 0, 0, 1, 1]), inputs, amounts, 2)
    for text, places in enumerate(([0, 1, 2], [3, 4])):
        wanted = 0.2 + sum(model.weights[inputs[i]] * amounts[i] for i in places)
        wanted += sum(model.factors[inputs[i]] @ model.factors[inputs[j]] * amounts[i] * amounts[j] for i, j in itertools.combinations(places, 2))
        assert odds[text] == pytest.approx(wanted, rel=1e-4)


def test_probabilities_of_all_texts_sum_to_one(spark):
    learned = ["a"] * 9 + ["b"] * 5 + ["", "", "a b", "b b", "a a"]
    asked = [" ".join(words) for n in range(7) for words in itertools.product(("a", "b", "unseen"), repeat=n)]
    docs = frame(spark, learned + asked, [[True] * len(learned) + [False] * len(asked)], ", learned boolean")
    rows = language_model.score_texts(docs, "learned").filter("not learned").collect()
    assert len(rows) == len(asked)
    by_length = [0.0] * 7
    for r in rows:
        by_length[r["n_tokens"] - 1] += 10 ** r["score"]
    fade = by_length[-1] / by_length[-2]  # longer texts get rarer at this rate
    assert sum(by_length) + by_length[-1] * fade / (1 - fade) == pytest.approx(1, abs=1e-3)
