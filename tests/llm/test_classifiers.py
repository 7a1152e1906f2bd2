import random

import pytest

from parcelkit.llm import language, quality, quality_rules, toxicity

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts of two languages; some repeat a word, some hold an insult."""
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        lang = draw.choice(["aa", "bb"])
        syllables = ["ka", "lo", "mi", "ra"] if lang == "aa" else ["shu", "weg", "pfo", "ditz"]
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(30, 120))]
        good, toxic = draw.random() < 0.7, draw.random() < 0.2
        if toxic:
            words[:: len(words) // 3] = ["nastyword"] * len(words[:: len(words) // 3])
        text = " ".join(words) if good else " ".join(w.upper() + "###" for w in words)
        rows.append((i, text, lang, "s", len(text)))
        labels.append((i, int(good), int(toxic)))
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.createDataFrame(rows, names).repartition(3).cache(), spark.createDataFrame(labels, LABELS).cache()


def accuracy(scored, labels, column, wanted):
    rows = scored.join(labels, "doc_id").filter("doc_id % 4 = 0").collect()
    return sum(r[column] == r[wanted] for r in rows) / len(rows)


def test_held_out_language(corpus):
    docs, labels = corpus
    found = language.identify_language(docs, language.fit_languages(docs.filter("doc_id % 4 != 0")))
    assert accuracy(found, labels, "lang_pred", "lang") > 0.98


def test_held_out_quality_and_toxicity(corpus):
    docs, labels = corpus
    known = labels.filter("doc_id % 4 != 0")
    assert accuracy(quality.score_quality(docs, quality.fit_quality(docs, known)), labels, "predicted", "quality") > 0.95
    assert accuracy(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)), labels, "predicted", "toxic") > 0.95
    kept = quality_rules.apply_rules(docs, quality_rules.fit_rules(docs, known)).withColumn("kept", (quality_rules.F.col("kept") | quality_rules.F.col("base_failed")).cast("int"))
    assert accuracy(kept, labels, "kept", "quality") > 0.95


def test_odd_rows_and_no_labels(spark, odd):
    none = spark.createDataFrame([], LABELS)
    assert {r["score"] for r in quality.score_quality(odd, quality.fit_quality(odd, none)).collect()} <= {r["score"] for r in quality.score_quality(odd, quality.fit_quality(odd, none)).collect()}
    assert [r["score"] for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, none)).collect()] == [0.0] * 7
    found = language.identify_language(odd, language.fit_languages(odd)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found][:3] == ["und"] * 3 and found[-1]["lang_pred"] == "und" and found[3]["lang_pred"] == "en"
    empty = odd.limit(0)
    assert language.identify_language(empty, language.fit_languages(empty)).count() == 0
    assert quality.score_quality(empty, quality.fit_quality(empty, none)).count() == 0


def test_counted_facts(spark):
    run = "a b c d e f g h"
    texts = [None, "", f"{run} X# {run}", "l m\n\n l m\nl m\n\n", "é<| $5\n" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = quality_rules.fit_rules(docs, spark.createDataFrame([], LABELS))
    rows = quality_rules.apply_rules(docs, model).orderBy("doc_id").select(*quality_rules.FACTS, "base_failed").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0, 0, True), (0, 0, 0, 0, 0, True), (17, 18, 1, 0, 16, True), (6, 6, 0, 1, 0, True), (4, 10, 6, 1, 0, True)]
