"""Packed sequences against the tokenizer library and plain best fit. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def content(name):
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        return f.read()


def odd_texts(n=300):
    draw = random.Random(5)
    pieces = ["Word", "don't", "we'LL", "x's", "É", "é", "ß", "İ", "漢字", "ͅ", "Σ", "ΑΣ", "12", "²", "½", "ª", "µ", "'s", "--", "<|endoftext|>",
              " ", "  ", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", " ", "\0", "\x7f", "\U0001f600", "_", "ǅ", "ŉ", "a b c"]
    return ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(name):
    tokenizer, encoder = Tokenizer.from_str(content(name)), packing.WordEncoder(content(name))
    for text in [*odd_texts(), "", "letters " * 3000, "x" * 5000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_equals_a_plain_search():
    """Same places as looking through all open sequences, in far fewer steps."""
    draw = random.Random(3)
    for limit in (1, 3, 1000):
        quick, free, made = packing.OpenSequences(50, limit), {}, 0
        for size in [draw.randint(1, 50) for _ in range(3000)]:
            number, offset = quick.place(size)
            fits = [space for space in free.values() if space >= size]
            if fits:
                assert free[number] == min(fits)
            else:
                assert number == made
                free[number], made = 50, made + 1
            assert offset == 50 - free[number]
            rest = free.pop(number) - size
            if rest:
                if len(free) == limit:
                    # Among equally full ones, the latest closes.
                    [closed] = [n for n in free if n not in {x for xs in quick.by_space.values() for x in xs}]
                    assert free[closed] == min(free.values())
                    del free[closed]
                free[number] = rest


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    texts = odd_texts(250) + ["many words " * n for n in (10, 500, 5000)] + [None, ""]
    rows = [(i if i % 10 else None, t, "x", 1) for i, t in enumerate(texts)] + [(7, "same", "x", 1)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, offset int")
    packed = packing.pack_documents(docs, content("word_bpe_49k.json"), 0, 64, with_tokens=True)
    places = packed.collect()
    tokenizer, expected = Tokenizer.from_str(content("word_bpe_49k.json")), []
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(doc_id, i, at, len(part), zlib.crc32(part.tobytes()))
                     for i, at in enumerate(range(0, len(ids), 64)) for part in [ids[at:at + 64]]]
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    assert sorted((tuple(r)[:5] for r in places), key=key) == sorted(expected, key=key)
    made = {r.sequence_id: r.tokens for r in packing.sequences(packed).collect()}
    used = dict.fromkeys(made, 0)
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
        assert made[r.sequence_id][4 * r.offset:4 * used[r.sequence_id]] == r.tokens
    assert max(used.values()) <= 64
    assert len(used) <= 1.05 * sum(used.values()) / 64 + 5
    assert packing.pack_documents(docs.limit(0), content("word_bpe_49k.json"), 0).isEmpty()
