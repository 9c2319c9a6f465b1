"""Operators on small tables built here, against brute force, exact round trips and
held-out accuracy. All texts and personal data are made up."""

import collections
import os
import random
import re

import numpy as np
import pytest
from conftest import multiset, rows
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from clickflow.llm import (decontamination, language_id, language_model, mixing, near_duplicates, personal_data,
                           quality, signatures, token_counts, token_files, toxicity)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                    T.StructField("size", T.IntegerType()), T.StructField("score", T.StringType())])

ENGLISH = "the quick brown fox jumps over the lazy dog while seven other animals watch from the edge of a quiet wood"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und sieben andere tiere schauen vom rand des waldes zu"


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up rows: nulls, an empty text, repeats, one long word, a long text, and
    extra columns whose names operators use themselves."""
    rows = [(1, ENGLISH, "en", "a", 1, "x"), (1, ENGLISH, "en", "a", 1, "x"), (2, None, None, None, None, None),
            (3, "", "de", "a", 0, ""), (None, GERMAN, "de", None, 2, "y"), (4, GERMAN, "de", "b", 2, "y"),
            (5, "x" * 50_000, "en", "b", 3, "z"), (6, (ENGLISH + "\n") * 500, "en", "b", 4, "z"),
            (7, " \t\n ", "en", "b", 5, "z"), (8, "Ünïcödé 漢字 \U0001f600 a  b", "de", "c", 6, "z")]
    return spark.createDataFrame(rows, ODD)



def table(spark, texts, **more):
    columns = ["doc_id", "text", *more]
    data = list(zip(range(len(texts)), texts, *more.values()))
    return spark.createDataFrame(data, ", ".join(
        f"{c} {'long' if c == 'doc_id' or c == 'toxic' else 'string'}" for c in columns))


def invented(seed, n, words=60):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)) for _ in range(n)]


# ------------------------------------------------------------ personal data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    good = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
            "card": lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
            "phone": lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15}
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(BASE.items())
             for m in re.finditer(p, text or "") if good[kind](m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_equals_plain_search(spark):
    draw = random.Random(1)
    pieces = ["a@b.c", "_d@e.f", "x.y@mail-1.example.com", "1.2.3.4", "256.1.1.1", ".5.6", "0001.2.3.255", "+1 (555) 010-9999",
              "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "79927398713000", "+", "@", " ", "é", "\U0001f600",
              "-", ".", "12", "\n", "+44.20 7946 0958"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(800)] + [None, ""]
    found = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert [(s.kind, s.start, s.end) for s in row.findings if s.kind in BASE] == plain_spans(text), text


def test_added_kinds_need_their_checksum_or_context(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", "ssn 078-05-1120", "part 078-05-1120"]
    found = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.findings] for r in found] == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_where_their_country_says(spark):
    """Published sample numbers, with made-up words after them."""
    ibans = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    after = [" 100 EUR", " PAID", " BE68 5390 0754 7034", ""]
    texts = [f"IBAN {iban}{more}" for iban in ibans for more in after]
    found = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        assert [text[s.start:s.end] for s in row.findings if s.kind == "iban"] == [i for i in re.split(
            "(" + "|".join(ibans) + ")", text) if i in ibans], text


# ------------------------------------------------------------ benchmark passages

def test_passages_with_changed_words_are_found_and_others_left(spark):
    items, other = invented(1, 5, 30), invented(2, 6, 80)
    changed = items[1].split()
    changed[7] = changed[19] = "zzz"
    texts = [other[0] + " " + items[0] + ".", "\n".join([other[1], " ".join(changed).upper()]), other[2],
             " ".join(items[3].split()[:8]) + " " + other[3], None, "", items[4]]
    benchmark = table(spark, [*items, "", None, "two words"]).withColumnRenamed("doc_id", "item_id")
    docs = table(spark, texts)
    found = decontamination.find_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (6, 4)}
    left = decontamination.without_passages(docs, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5] and left.columns == docs.columns


def test_short_items_and_items_without_spaces_are_found(spark):
    benchmark = table(spark, ["Who wrote Faust?", "水在什么温度下会沸腾变成气体", "in the", "name six kinds of trees"]
                      ).withColumnRenamed("doc_id", "item_id")
    docs = table(spark, ["so, who wrote faust", "who then wrote faust", "问题：水在什么温度下会沸腾变成气体？", "水会沸腾",
                         "in the wood name six kinds of trees.", "in the wood"])
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 1), (2, 1, 2), (4, 3, 3)}


def test_a_long_text_with_many_hits_fits_in_memory(spark):
    # Made up for the test: a text that is one passage over and over.
    passage = " ".join(f"word{i}" for i in range(30))
    benchmark = table(spark, [passage]).withColumnRenamed("doc_id", "item_id")
    docs = table(spark, ["so " + " ".join([passage] * 1000)])
    found = decontamination.find_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score, r.first_word) for r in found] == [(0, 0, 30, 1)]


def test_a_benchmark_too_large_to_broadcast_is_found_in_long_texts(spark, monkeypatch):
    items, (long, other) = invented(3, 6, 30), invented(4, 2, 20_000)
    changed = items[2].split()
    changed[9] = "zzz"
    copied = " ".join([long, items[0], items[0], *changed, other])
    benchmark = table(spark, [*items, "name six kinds of trees"]).withColumnRenamed("doc_id", "item_id")
    docs = table(spark, [copied, other, copied, None, items[4], "now name six kinds of trees"])
    docs = docs.union(docs.where("doc_id = 4")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    expected = multiset(decontamination.find_passages(docs, benchmark).toPandas())
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 10)
    found = decontamination.find_passages(docs, benchmark)
    assert multiset(found.toPandas()) == expected
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {
        (0, 0, 20_000), (0, 2, 20_060), (2, 0, 20_000), (2, 2, 20_060), (4, 4, 0), (None, 4, 0), (5, 6, 1)}


def test_filters_take_tables_with_columns_named_like_their_own(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = table(spark, [text, text, "another text"])
    for name in ("text_key", "found_id", "found_key", "dropped_id", "id", "words"):
        docs = docs.withColumn(name, F.lit("x"))
    kept = near_duplicates.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2] and kept.columns == docs.columns
    benchmark = table(spark, [text]).withColumnRenamed("doc_id", "item_id")
    left = decontamination.without_passages(docs, benchmark)
    assert [r.doc_id for r in left.collect()] == [2] and left.columns == docs.columns


def test_no_rows_give_no_passages_and_no_duplicates(spark):
    some = table(spark, ["one two three four"], source=["a"])
    none = some.limit(0)
    items = some.withColumnRenamed("doc_id", "item_id")
    assert decontamination.without_passages(none, items).count() == 0
    assert decontamination.without_passages(some, items.limit(0)).count() == 1
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert mixing.Mix(none).apply(none).count() == 0


# ------------------------------------------------------------ tokens

def test_counts_equal_the_tokenizer_library(spark, odd):
    # Integer scores make ties frequent.
    draw = random.Random(3)
    pieces = {p: float(-draw.randint(1, 4)) for p in {"".join(draw.choices("▁abcé", k=draw.randint(1, 4))) for _ in range(200)}
              if "▁" not in p.lstrip("▁")} | {"▁": -3.0}
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces.items()], 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    texts = ["".join(draw.choices("aabbcé  d漢\n", k=draw.randint(0, 40))).lstrip(" ") for _ in range(500)]
    found = token_counts.count_tokens(table(spark, texts), pieces).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(exact.encode(t).ids) for t in texts]
    assert token_counts.count_tokens(odd, pieces).count() == odd.count()


@pytest.mark.parametrize("limit", [500_000, 3])
def test_word_by_word_ids_equal_whole_texts(limit):
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        content = f.read()
    encoder, plain = token_files.Encoder(content, limit), Tokenizer.from_str(content)
    draw = random.Random(4)
    texts = ["".join(draw.choices(["the", " ", " ", "cat's", "\n", "1234", "é", "\t", " ", "!?", "<|endoftext|>", "\0"],
                                  [9, 9, 9, 5, 2, 2, 2, .1, .1, 2, .1, .1], k=30)) for _ in range(600)] + [""]
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, encoder.dtype).tobytes() for t in texts]
    assert encoder.encode(texts) == want


def test_cuts_between_words_are_those_of_the_tokenizer(monkeypatch):
    monkeypatch.setattr(token_files, "CUT_BYTES", 100)
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        content = f.read()
    encoder, plain, draw = token_files.Encoder(content), Tokenizer.from_str(content), random.Random(5)
    parts = ["a", "the", "é", "漢", "e\u0301", "7", "'s", "'", ",", "”", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\v", "\f"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(2000)]
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, encoder.dtype).tobytes() for t in texts]
    assert encoder.encode(texts) == want


def test_rare_words_are_worked_out_once_for_many_texts():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read(), limit=0)
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    encoder.encode(["zyxomma petiolatum\n\nzyxomma"] * 100)
    assert len(merged) == 2


def test_token_table_round_trip(spark, odd, tmp_path):
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        content = f.read()
    token_files.write_token_files(odd, str(tmp_path / "t"), content, end_id=2)
    found = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    plain, at = Tokenizer.from_str(content), 0
    want = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, source in zip(found, want, strict=True):
        ids = plain.encode(source.text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (source.doc_id, at, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        at += len(ids)
    token_files.write_token_files(odd.limit(0), str(tmp_path / "e"), content, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


# ------------------------------------------------------------ mixing

def test_mix_meets_capped_targets(spark):
    sources = ["a"] * 400 + ["b"] * 100 + [None] * 300
    texts = ["w " * random.Random(i).randint(0, 40) for i in range(800)]
    mix = mixing.Mix(table(spark, texts, source=sources), weights=(3, 1, 2), share=1.5, max_repeats=2)
    found = mix.taken().collect()
    size = collections.Counter()
    for r in found:
        size[r.source] += r.size
        assert 0 <= r.copies <= 2
    targets = {r.source: r.target for r in found}
    total, weights = 1.5 * sum(size.values()), {"a": 3, "b": 1, None: 2}
    level = next(x for x in np.linspace(0, total, 200_001) if sum(min(2 * size[s], w * x) for s, w in weights.items()) >= total)
    for s, w in weights.items():
        assert targets[s] == pytest.approx(min(2 * size[s], w * level), rel=1e-3)
        assert abs(sum(r.size * r.copies for r in found if r.source == s) - targets[s]) <= 40
    assert multiset(mixing.Mix(table(spark, texts, source=sources), (3, 1, 2), 1.5).taken().toPandas()) == multiset(mix.taken().toPandas())


def test_documents_are_taken_as_often_as_their_chances_say(spark):
    # 2,000 documents of each size; a tenth of all words is wanted, or most of them.
    sizes = [1, 4, 16, 64, 256] * 2000
    docs = table(spark, ["w " * n for n in sizes], source=["a"] * len(sizes))
    for share in (0.1, 0.9):
        taken = collections.Counter()
        for r in mixing.Mix(docs, share=share).taken().collect():
            taken[r.size] += r.copies
        wanted = share * sum(sizes)
        pace = next(c for c in np.geomspace(1e-4, 10, 100_000) if 2000 * sum(n * min(1, c * n ** 0.5) for n in sizes[:5]) >= wanted)
        for n in sizes[:5]:
            assert taken[n] / 2000 == pytest.approx(min(1, pace * n ** 0.5), abs=0.05)
        assert sum(n * k for n, k in taken.items()) == pytest.approx(wanted, abs=256)


# ------------------------------------------------------------ near duplicates

def test_groups_equal_all_pairs(spark, odd):
    draw, texts = random.Random(6), invented(6, 12, 90)
    for base in texts[:6]:
        for changes in (0, 0, 1, 1, 2, 3, 6):
            words = base.split()
            for at in draw.sample(range(90), changes):
                words[at] = f"new{draw.random()}"
            texts.append(" ".join(words))
    texts += ["a b", "A  b", "", None, "a b c"]
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else frozenset() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = near_duplicates.group_near_duplicates(table(spark, texts), 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert [r.n_shingles for r in found] == list(map(len, sets))
    left = near_duplicates.without_near_duplicates(odd)
    assert left.columns == odd.columns and left.where("doc_id = 1").count() == 1


def test_sets_just_similar_enough_share_a_bucket():
    signer, draw = signatures.Signer(near_duplicates.bands_for(80), near_duplicates.ROWS), np.random.default_rng(15)
    for _ in range(16):
        # Of 20 shingles, both sets hold 16 and each 2 more.
        values = draw.integers(1 << 63, size=(500, 20), dtype=np.uint64) * np.uint64(2)
        first, second = (signer([np.sort(v) for v in side]) for side in (values[:, 2:], values[:, :-2]))
        assert (first == second).any(axis=1).all()


def test_links_between_groups_of_one_template_are_found(spark):
    draw, template = random.Random(8), invented(9, 1, 300)[0].split()
    texts = []
    for family in range(30):
        words = list(template)
        for place in draw.sample(range(300), 6):
            words[place] = f"own{family}"
        for _ in range(4):
            copy = list(words)
            for place in draw.sample(range(300), draw.randint(1, 5)):
                copy[place] = f"new{len(texts)}"
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < 110
    found = near_duplicates.group_near_duplicates(table(spark, texts), 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group


# ------------------------------------------------------------ models

def test_subword_probabilities_sum_over_all_segmentations():
    from clickflow.llm.lattice import Lattice
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "ab": 0.25, "b": 0.15, "▁ab": 0.2}
    def by_hand(rest):
        return 1.0 if not rest else sum(p * by_hand(rest[len(x):]) for x, p in pieces.items() if rest.startswith(x))
    words = ["a", "ab", "abab", "bb", "aab"]
    lattice = Lattice(list(pieces), np.log(list(pieces.values())))
    assert np.exp(lattice.log_probabilities(words)) == pytest.approx([by_hand("▁" + w) for w in words])
    uses = lattice.expected_counts(["ab"], np.array([2.0]))
    assert uses @ np.array([len(p) for p in pieces]) == pytest.approx(2 * len("▁ab"))


def test_language_model_prefers_the_training_language(spark, odd):
    vocabulary = token_counts.read_vocabulary(f"{TOKENIZERS}/piece_bpe_32k.model")
    model = language_model.SubwordModel(odd.where("lang = 'en'"), vocabulary)
    found = {r.doc_id: r for r in model.score(odd).where("doc_id is not null").collect()}
    assert found[1].score / found[1].n_tokens > found[4].score / found[4].n_tokens
    assert (found[2].n_tokens, found[3].n_tokens) == (1, 1)
    empty = language_model.SubwordModel(odd.limit(0), vocabulary)
    assert empty.tokens == 0 and empty.score(odd).count() == odd.count()


def test_languages_are_told_apart(spark, odd):
    rows_ = odd.where("lang is not null")
    found = {r.doc_id: r for r in language_id.LanguageModel(rows_).predict(odd).collect()}
    assert (found[1].lang_pred, found[4].lang_pred) == ("en", "de")
    assert {found[i].lang_pred for i in (2, 3, 7)} == {"und"}
    assert language_id.LanguageModel(odd.limit(0)).predict(odd).where("lang_pred <> 'und'").count() == 0


def test_texts_stay_where_no_language_can_be_learnt(spark, odd):
    unnamed = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.LanguageModel(unnamed).keep_known(unnamed)
    assert multiset(kept.toPandas()) == multiset(unnamed.where("text is not null and doc_id is null or doc_id in (1, 4, 5, 6, 8)").toPandas())


def test_outlying_texts_are_rejected(spark, odd):
    texts = invented(8, 200, 60) + [" ".join(w + "###" for w in t.split()) for t in invented(9, 5, 60)]
    found = quality.judge_documents(table(spark, texts, lang=["en"] * 205, source=["a"] * 205)).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True] * 200 + [False] * 5
    judged = quality.judge_documents(odd)
    assert judged.count() == odd.count() and judged.where("n_words < 20 and kept").count() == 0
    assert quality.judge_documents(odd.limit(0)).count() == 0


def test_texts_of_small_groups_are_judged_too(spark):
    """A small source beside a large one, and a small language; the junk is made up."""
    texts = invented(13, 170)
    junk = [" ".join(f"{word}#$%" for word in text.split()) for text in invented(14, 2)]
    langs, sources = ["en"] * 150 + ["de"] * 20 + ["en", "de"], ["a"] * 130 + ["b"] * 42
    found = quality.judge_documents(table(spark, texts + junk, lang=langs, source=sources)).orderBy("doc_id").collect()
    assert all(r.distance is not None for r in found)
    assert [r.kept for r in found] == [True] * 170 + [False] * 2


def test_toxic_words_and_misspellings_are_found(spark, odd):
    clean = invented(10, 400, 40)
    bad = [f"{t[:90]} {random.Random(i).choice(['stupidly', 'stupid', 'stupids', 'horrible'])} {t[90:]}" for i, t in enumerate(invented(11, 400, 40))]
    model = toxicity.ToxicityModel(table(spark, clean + bad, toxic=[0] * 400 + [1] * 400))
    held = invented(12, 40, 40)
    tests = table(spark, held + [t + " stupidd" for t in held])
    found = [r.score >= 0.5 for r in model.score(tests).orderBy("doc_id").collect()]
    assert sum(found[:40]) <= 4 and sum(found[40:]) >= 36
    assert rows(model.score(odd.where("doc_id in (2, 3)")).agg(F.max("score"))) == [(0.0,)]
    assert toxicity.ToxicityModel(odd.limit(0).withColumn("toxic", F.lit(1))).score(odd).count() == odd.count()


def test_drawing_labelled_texts_trains_on_the_same_ones(spark, monkeypatch):
    """As many texts of each label, with the lowest hashes, as from the whole joined table."""
    monkeypatch.setattr(toxicity, "TRAIN_PER_LABEL", 10)
    docs = table(spark, invented(4, 200))
    labels = spark.createDataFrame([(i, i % 3 == 0, "x") for i in range(0, 400, 2)] + [(None, None, "x")],
                                   "doc_id long, toxic boolean, text string").withColumn("toxic", F.col("toxic").cast("int"))
    draw = toxicity.draw_labelled(docs, labels)
    lowest = lambda df: [df.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(7).select("doc_id").collect()
                         for label in (0, 1)]
    assert draw.count() < 40
    assert lowest(draw) == lowest(docs.join(labels.drop("text"), "doc_id"))
