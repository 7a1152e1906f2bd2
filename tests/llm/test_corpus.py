import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.llm import decontamination, language_model, near_duplicates

DOCUMENTS = "doc_id bigint, text string"


def made_up(draw, n):
    return [draw.choice("abcdefgh") + str(draw.randint(0, 400)) for _ in range(n)]


def test_classes_equal_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(12):
        base = made_up(draw, 120)
        for _ in range(draw.randint(1, 14)):
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = "edited" + str(draw.random())
            texts += [" ".join(copy)] * draw.choice([1, 1, 3])
    texts += [None, "", " \n", "a b", "a  b", "c d"]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in ((t or "").split() for t in texts)]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = sorted((label[a], label[b]), reverse=True)
            label = [new if x == old else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS).repartition(3)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(label))
    assert sorted(r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted(set(label))


def test_repeated_passages_do_not_hide_duplicates(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(20):
        shared, passage = made_up(draw, 304), made_up(draw, 60)
        texts += [" ".join(shared), " ".join(shared + passage * 10)]  # 304 words make 300 shingles, the passage 64 more
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(40)}


def test_copies_do_not_multiply_links(spark):
    text = " ".join(f"w{k}" for k in range(100))
    texts = spark.createDataFrame([(1, text)] * 30 + [(2, text + " end")] * 20, "node bigint, text string")
    pairs = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    assert near_duplicates._verified(pairs, texts, 0.8).collect() == [(1, 2)]


def test_strays_are_held_against_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    draw = random.Random(11)
    base, texts = made_up(draw, 200), []
    for _ in range(20):  # too far from the original, and from each other, but each with one close copy
        far = list(base)
        for at in draw.sample(range(0, 200, 5), 6):
            far[at] = "edited" + str(draw.random())
        texts += [" ".join(far), " ".join(far[:-1] + ["end" + str(draw.random())])]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(40)}


def test_texts_are_shuffled_once_when_duplicates_are_dropped(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = near_duplicates.drop_near_duplicates(spark.createDataFrame([(1, "a b"), (2, "c")], DOCUMENTS))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*text#", plan)


@pytest.mark.parametrize("size", [10, 90, 900, 9000])
def test_bitmaps_rule_out_no_similar_sets(size):
    elements = near_duplicates.scramble(np.arange(1, 2 * size, dtype=np.uint64))
    one, at_the_limit, far = elements[:size], elements[: size * 4 // 5], elements[size // 2 : size // 2 + size]
    bits = [near_duplicates._bitmaps(np.zeros(len(x), np.int64), x, 1) for x in (one, at_the_limit, far)]
    assert near_duplicates.may_be_alike(np.array([size]), bits[0], np.array([len(at_the_limit)]), bits[1], 0.8).all()
    assert size > 900 or not near_duplicates.may_be_alike(np.array([size]), bits[0], np.array([size]), bits[2], 0.8).any()


def test_no_text_is_lost_when_ids_are_shared(spark):
    x, y, z = ("same words in a row " + " ".join(c + str(k) for k in range(30)) for c in "xyz")
    rows = [(1, x), (5, x), (5, y), (7, y), (9, z), (9, y + " end"), (9, z)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect())) == [(1, x), (5, y), (9, z)]
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == [(1, 1), (5, 1), (5, 5), (7, 5), (9, 5), (9, 9), (9, 9)]


def test_duplicates_of_odd_rows(odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    a, b = {1: 3.0, 2: 1.0, 3: 1.0}, {1: 3.0, 2: 1.0, 4: 2.0}
    wanted = sum(1 / sum(max(a.get(y, 0) / a[x], b.get(y, 0) / b[x]) for y in a | b) for x in a.keys() & b.keys())
    scrambled = near_duplicates.scramble(np.array([*a, *b], np.uint64))
    found = near_duplicates.signatures(np.array([0, 0, 0, 1, 1, 1]), scrambled, np.array([*a.values(), *b.values()]), 2, 20_000)
    assert abs((found[0] == found[1]).mean() - wanted) < 0.02


def test_benchmark_passages(spark, odd):
    draw = random.Random(4)
    items = [(k, " ".join(made_up(draw, n))) for k, n in enumerate([6, 25, 60, 140])] + [(9, None), (10, "too short")]
    rows = [(k, " ".join(made_up(draw, 40)) + "\n" + (t or "").upper() + ". " + " ".join(made_up(draw, 30))) for k, t in items]
    edited = items[3][1].split()
    edited[70] = "edited"
    rows += [(20, " ".join(edited)), (21, " ".join(items[1][1].split()[:12])), (22, " ".join(made_up(draw, 500))), (23, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for at_once in (20_000, 2):
        found = decontamination.find_benchmark_passages(docs, benchmark, items_at_once=at_once).collect()
        assert {r["doc_id"]: [p["item_id"] for p in r["passages"]] for r in found} == {0: [0], 1: [1], 2: [2], 3: [3], 9: [], 10: [], 20: [3], 21: [], 22: [], 23: []}
    assert found[1]["passages"][0]["first_word"] == 40 and found[1]["passages"][0]["n_words"] == 25
    assert decontamination.remove_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    short = spark.createDataFrame([(1, "Too short!"), (2, "too short a text"), (3, "too")], DOCUMENTS).withColumn("passages", F.lit("mine"))
    kept = decontamination.remove_contaminated(short, benchmark)
    assert kept.columns == short.columns and sorted((r["doc_id"], r["passages"]) for r in kept.collect()) == [(2, "mine"), (3, "mine")]
    assert decontamination.remove_contaminated(short.limit(0), benchmark).count() == 0


def test_benchmark_passages_with_a_word_more_or_less(spark):
    draw = random.Random(5)
    items = [made_up(draw, n) for n in (28, 40, 59) for _ in range(4)]
    rows, wanted = [], {}
    for k, item in enumerate(items):
        # near an end, so that most shingles stay
        for at in (2, len(item) - 2):
            for edited in (item[:at] + ["inserted"] + item[at:], item[:at] + item[at + 1 :]):
                for around in (0, 30):
                    wanted[len(rows)] = [k]
                    rows.append((len(rows), " ".join(made_up(draw, around) + edited + made_up(draw, around))))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(rows, DOCUMENTS), benchmark).collect()
    assert {r["doc_id"]: [p["item_id"] for p in r["passages"]] for r in found} == wanted


def test_best_run_equals_all_runs():
    draw = random.Random(8)
    for _ in range(60):
        item, found = ([draw.randrange(6) for _ in range(n)] for n in (8, 25))
        each, times = np.unique(np.array(item, np.uint64), return_counts=True)
        alike = lambda run: (both := (Counter(item) & Counter(run)).total()) / (len(item) + len(run) - both)
        best = max(alike(found[a:b]) for a in range(10) if found[a] in item for b in range(a + 1, 26))
        got, first, many = decontamination.best_run(decontamination.Shingles(each, times, 8), np.array(found, np.uint64), 10, 0.5)
        assert got == pytest.approx(best if best >= 0.5 else 0) and (not got or alike(found[first : first + many]) == pytest.approx(got))


@pytest.mark.parametrize("size", [5, 28, 113])
def test_fingerprints_are_majorities(size):
    hashes = near_duplicates.scramble(np.arange(1, 200, dtype=np.uint64))
    bits = np.array([[int(x) >> k & 1 for k in range(64)] for x in hashes])
    for start, found in enumerate(decontamination.fingerprints(hashes, size)):
        assert int(found) == sum(int(2 * n > size) << k for k, n in enumerate(bits[start : start + size].sum(axis=0)))


def test_language_model(spark, odd):
    draw = random.Random(6)
    follows = {w: draw.sample(range(50), 3) for w in range(50)}
    texts = []
    for _ in range(300):
        words = [draw.randrange(50)]
        while draw.random() < 0.97:
            words.append(draw.choice(follows[words[-1]]))
        texts.append(" ".join(f"W{w}" for w in words))
    docs = spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)], DOCUMENTS + ", learned boolean").repartition(3)
    rows = language_model.score_texts(docs, "learned").collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for r in rows:
        words = [*texts[r["doc_id"]].lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base)
    held = [r for r in rows if not r["learned"]]
    gain = (sum(r["score"] for r in held) - sum(r["base_score"] for r in held)) / sum(r["n_tokens"] for r in held)
    assert 0.9 < gain < math.log10(50 / 3) + 0.1  # three words follow each instead of fifty
    scored = language_model.score_texts(odd.selectExpr("doc_id", "text", "cast(null as boolean) as learned"), "learned").collect()
    assert len(scored) == 7 and all(r["train_tokens"] == 0 and r["score"] <= 0 for r in scored)
    assert language_model.score_texts(docs.limit(0), "learned").count() == 0


def test_every_context_has_its_own_restaurant(spark):
    # words whose hashes agree in their last 16 bits, each always followed by another word
    names = [f"w{k}" for k in range(400_000)]
    mixed = near_duplicates.scramble(near_duplicates.hash_words(names) + np.uint64(1)) % np.uint64(1 << 16)
    alike = [names[k] for k in np.flatnonzero(mixed == np.bincount(mixed.astype(int)).argmax())]
    assert len(alike) > 10
    docs = spark.createDataFrame([(k, " ".join([f"{w} next{k}"] * 50), True) for k, w in enumerate(alike)], DOCUMENTS + ", learned boolean")
    assert all(r["score"] > -0.1 * r["n_tokens"] for r in language_model.score_texts(docs, "learned").collect())


def test_scores_do_not_depend_on_partitions(spark):
    draw = random.Random(9)
    docs = spark.createDataFrame([(k, " ".join(draw.choice("abcdefgh") for _ in range(60)), True) for k in range(40)], DOCUMENTS + ", learned boolean")
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("2", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        scores.append({r["doc_id"]: r["score"] for r in language_model.score_texts(docs, "learned").collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
