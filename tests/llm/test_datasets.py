"""Shards, manifests and token alignment against plain versions that hold everything in memory."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelkit.llm import alignment, manifest, sharding

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def check_shards(rows, texts, shards, off):
    """Shards hold all rows in key order, with gapless slots and nearly equal bytes."""
    by_shard = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["document"]["text"] or "").encode()) + 1
        by_shard[r["shard"]].append((r["slot"], r["document"]["doc_id"], r["size"]))
    assert Counter((r["document"]["doc_id"], r["document"]["text"]) for r in rows) == Counter(texts)
    assert all([x[0] for x in sorted(s)] == list(range(len(s))) for s in by_shard.values())
    keys = [-1 if x[1] is None else x[1] for k in sorted(by_shard) for x in sorted(by_shard[k])]
    assert keys == sorted(keys) and set(by_shard) <= set(range(shards))
    mean = sum(r["size"] for r in rows) / shards
    assert all(abs(sum(x[2] for x in by_shard[k]) - mean) <= off for k in range(shards))


def test_shards_have_equal_bytes(spark, scratch_dir):
    draw = random.Random(1)
    # keys in distant clusters, and one key with a third of all rows, half of them copies
    keys = [*range(300), *(10**17 + 7 * k for k in range(300)), *[5 * 10**8] * 300]
    texts = [(k, "é" * draw.randint(0, 40) if i < 750 else "copy") for i, k in enumerate(keys)] + [(None, None), (-3, None)]
    texts = [(None if k == -3 else k, t) for k, t in texts]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id bigint, text string, shard int").repartition(5)
    sharding.write_shards(docs, f"{scratch_dir}/shards", 7)
    rows = sharding.read_shards(spark, f"{scratch_dir}/shards", docs.schema).collect()
    check_shards(rows, texts, 7, 81 + 10)
    assert rows[0]["document"].asDict().keys() == {"doc_id", "text", "shard"}  # the caller's column of that name stays


def test_shards_of_odd_tables(spark, odd, scratch_dir):
    sharding.write_shards(odd, f"{scratch_dir}/odd")
    rows = sharding.read_shards(spark, f"{scratch_dir}/odd", odd.schema).collect()
    check_shards(rows, [(r["doc_id"], r["text"]) for r in odd.collect()], 16, float("inf"))
    sharding.write_shards(odd.limit(0), f"{scratch_dir}/none")
    assert sharding.read_shards(spark, f"{scratch_dir}/none", odd.schema).count() == 0


def plain_manifest(docs):
    """(leaf, subroot, root, sibling digests) of each document, one whole tree at a time."""
    digest = lambda x: sha256(x.encode()).hexdigest()

    def leaf(doc):
        return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in doc))

    def tree(nodes):
        proofs, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, k in enumerate(at):
                proofs[i] += [nodes[j] for j in range(k // 3 * 3, min(k // 3 * 3 + 3, len(nodes))) if j != k]
            nodes, at = [digest("".join(nodes[j : j + 3])) for j in range(0, len(nodes), 3)], [k // 3 for k in at]
        return nodes[0], proofs

    first = lambda x: (x is not None, x if isinstance(x, int) else (x or "").encode())
    sources = sorted({d[1] for d in docs}, key=first)
    held = [sorted((first(d[0]), leaf(d), d[0]) for d in docs if d[1] == s) for s in sources]
    trees = [tree([x[1] for x in own]) for own in held]
    root, above = tree([t[0] for t in trees])
    return sorted((x[1], t[0], root, "".join(p + a)) for own, t, a in zip(held, trees, above) for x, p in zip(own, t[1]))


@pytest.mark.parametrize("height", [2, 6])  # low blocks make trees of blocks of blocks
def test_manifest_equals_whole_trees(spark, height):
    sizes = {None: 5, "": 1, "a": 11, "é": 9, "Z": 28}
    docs = [(2**60 + i, s, None if i % 3 else "en", i, f"text {i}\n" * (i % 4)) for s, n in sizes.items() for i in range(n)]
    docs += [(None, "a", None, None, None), docs[20], docs[20]]
    table = spark.createDataFrame([(i, t, lang, s, n) for i, s, lang, n, t in docs], DOCUMENT).repartition(4)
    rows = manifest.prove_documents(table, height=height).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in rows) == plain_manifest(docs)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in rows)
    assert Counter(r["doc_id"] for r in rows) == Counter(d[0] for d in docs)


def test_manifest_finds_altered_texts(spark, odd):
    rows = manifest.prove_documents(odd, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    assert {r["doc_id"]: r["verified"] for r in rows} == {1: True, 2: True, 3: False, 4: True, 5: False, 6: True} and len(rows) == 7
    assert manifest.prove_documents(odd.limit(0)).count() == 0


def plain_alignment(texts):
    """What each text's row holds, from whole encodings and counts over all texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    facts, links = [], []
    for text in texts:
        whole = " " + (text or "")
        found = a.encode(whole, add_special_tokens=False)
        spans = [end for _, end in found.offsets]  # characters are bytes here: all but one text are ASCII, and that one has no tokens
        pieces = b.encode(text or "")
        of_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(pieces, map(b.id_to_piece, pieces))]
        if not text or b"".join(of_b) != whole.encode():
            facts.append((0, 0, ""))
            links.append([])
            continue
        ends = {int(end): m for m, end in enumerate(np.cumsum([len(x) for x in of_b]))}
        own, groups, i, j = [], [], 0, 0
        for k, end in enumerate(spans):
            if end in ends:
                m = ends[end]
                own.append((found.ids[k], pieces[m]))
                groups.append(",".join(map(str, found.ids[i : k + 1])) + "|" + ",".join(map(str, pieces[j : m + 1])))
                i, j = k + 1, m + 1
        facts.append((len(found.ids), len(pieces), sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    count = Counter(x for own in links for x in own)
    held = Counter(x for own in links for x in set(own))
    best = defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    rows = [(*f, len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own)) for f, own in zip(facts, links)]
    return rows, {x: (n, held[x]) for x, n in count.items()}


def test_alignment_equals_whole_encodings(spark, odd):
    draw = random.Random(2)
    parts = [" ", "  ", "   ", "\n", "\n\n", " \n", "\t", "\r\n", "the", "The", "tokenization", "isn't", "3.14", "2048", "(x)", "word", "unlikeliest", "<s>", "<|endoftext|>", ";", "a", "\x1c"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(400)]
    texts += [" ".join(draw.choice(parts[8:]) for _ in range(30)) for _ in range(1200)] + [None, "", " ", "\n", "a▁b"]
    wanted, pairs = plain_alignment(texts)
    files = alignment.share_file(spark, "byte_bpe_50k.json"), alignment.share_file(spark, "piece_bpe_32k.model")
    found = alignment.align_tokenizers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1), *files)
    rows = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups_sha256"], r["n_links"], r["n_best"], r["count_sum"]) for r in found.documents.collect()}
    assert [k for k, x in enumerate(wanted) if rows[k] != x] == []
    assert {(r["a"], r["b"]): (r["links"], r["documents"]) for r in found.pairs.collect()} == pairs
    long = {10: "word " * 10, 20: "word " * 20, 500_000: "word " * 500_000}  # the last has more than 2 MB
    facts = {r["doc_id"]: np.array([r["n_a"], r["n_b"], r["n_links"]]) for r in alignment.align_tokenizers(spark.createDataFrame(list(long.items()), "doc_id bigint, text string"), *files).documents.collect()}
    assert (facts[500_000] - facts[10] == (facts[20] - facts[10]) * 49_999).all()
    assert alignment.align_tokenizers(odd, *files).documents.count() == 7
    assert alignment.align_tokenizers(odd.limit(0), *files).documents.count() == 0
