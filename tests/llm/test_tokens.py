import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelkit.llm import packing, token_counts, token_table, tokens
from parcelkit.llm.tokens import Encoder, share_tokenizer
from parcelkit.llm.words import slices

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain(name):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("with_starts", [False, True])
def test_ids_equal_plain_encoding(name, with_starts):
    draw = random.Random(1)
    parts = ["a", "B", "é", "é", "ß", "İ", "Σ", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", ".", "!", "'s", "'ll", "12", "½", "漢", "😀", "<|endoftext|>", "word"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)]
    encoder = Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read(), with_starts)
    got = []
    for run, tokens in encoder.encode(pa.array(texts)):
        ends = np.cumsum(tokens.counts)
        got += [(tokens.ids[b - n : b].tolist(), tokens.starts[b - n : b].tolist() if with_starts else None) for b, n in zip(ends, tokens.counts)]
    wanted = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert got == [(x.ids, [a for a, _ in x.offsets] if with_starts else None) for x in wanted]


@pytest.mark.parametrize("name", FILES)
def test_common_words_are_encoded_once_and_new_ones_together(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 1000)
    encoder, asked = Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read(), False), []
    plainly = encoder.tokenizer

    class Noted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plainly.encode_batch_fast(texts, **options)

    encoder.tokenizer = Noted()
    for k in range(12):
        text = " ".join(["start", *(f"common{i}x" for i in range(300)), *(f"rare{k}x{i}" for i in range(300))])
        (_, found), = encoder.encode(pa.array([text]))
        assert found.ids.tolist() == plainly.encode(text, add_special_tokens=False).ids
    assert sum(text.count("common7x") for text in asked) == 1
    assert len(asked) < 50


def test_freed_memory_is_given_back():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
    held = [bytes([i % 256]) * 1000 for i in range(200_000)]
    last = held.pop()  # keeps the end of the heap in use
    del held
    before = resident()
    assert len(list(slices(pa.array(["a", None])))) == 1 and last
    assert resident() < before - 100


def test_token_table_round_trip(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_table.write_token_table(odd, share_tokenizer(spark, FILES[0]), 0, path)
    rows = token_table.read_token_table(spark, path).orderBy("start").collect()
    encode = plain(FILES[0])
    wanted = [(r["doc_id"], encode(r["text"]).ids + [0]) for r in odd.orderBy("doc_id").collect()]
    assert [(r["doc_id"], r["tokens"]) for r in rows] == wanted
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(x) for _, x in wanted])[:-1].tolist()


def test_section_tokens(spark, odd):
    counted = token_counts.count_section_tokens(odd, share_tokenizer(spark, FILES[0])).collect()
    encode = plain(FILES[0])
    for row in counted:
        lines = (row["text"] or "").split("\n")
        ends = np.cumsum([len(x) + 1 for x in lines])
        assert row["section_tokens"] == np.bincount([int(np.searchsorted(ends, a, "right")) for a, _ in encode(row["text"]).offsets], minlength=len(lines)).tolist()
    text, lengths = token_counts.joined_fields(F.col("source"), F.col("text"))
    by_field = token_counts.count_section_tokens(odd, share_tokenizer(spark, FILES[0]), text, lengths).collect()
    assert all(len(r["section_tokens"]) == 2 and sum(r["section_tokens"]) == len(encode(f"{r['source'] or ''}\n{r['text'] or ''}\n").ids) for r in by_field)


@pytest.mark.parametrize("lengths", [[], [3] * 5000, [100, 100, 60, 40, 1], list(range(1, 101)) * 3, [51] * 7])
def test_plan_holds_every_piece(lengths):
    plan = packing.plan_sequences(np.bincount(np.array(lengths, int), minlength=101), 100)
    held = Counter()
    for times, sizes in plan:
        assert times > 0 and sum(sizes) <= 100
        held.update({n: times * k for n, k in Counter(sizes).items()})
    assert held == Counter(lengths)
    assert sum(n for n, _ in plan) <= max(1.05 * sum(lengths) / 100 + 1, sum(n > 50 for n in lengths))


def test_packed_documents(spark, odd):
    packed = packing.pack_documents(odd, share_tokenizer(spark, FILES[1]), 1, capacity=64)
    encode = plain(FILES[1])
    whole = {r["doc_id"]: np.array(encode(r["text"]).ids + [1], "<u4").tobytes() for r in odd.collect()}
    places = defaultdict(list)
    for r in packed.collect():
        assert whole[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])] == bytes(r["ids"]) and zlib.crc32(bytes(r["ids"])) == r["ids_crc32"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        assert [a for a, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
    joined = packing.sequences(packed).collect()
    assert sum(len(r["input_ids"]) for r in joined) == sum(map(len, whole.values())) + len(whole[5])  # document 5 is there twice
    assert packing.pack_documents(odd.limit(0), share_tokenizer(spark, FILES[1]), 1).count() == 0
