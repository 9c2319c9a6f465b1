"""Find benchmark passages in documents with SQL functions only.

Spaced seeds: a mask such as 1101011 picks some of the words in a window and
ignores the others, so a changed word at an ignored place does not hide a match.
Masked windows of benchmark items and documents are hashed and joined; around
each hit the two word sequences are laid side by side, and the stretch with the
best score (matches minus mismatches) decides. Items too short for a mask are looked
up by the hash of all their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("1101011", "110010011")
MIN_SCORE = 10
REACH = 64
BROADCAST_SEEDS = 1_000_000
# Shorter items are everyday phrases, which prove nothing.
LEAST_WORDS = 3

# Scripts written without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
LETTER = r"[\p{L}\p{N}]"
BETWEEN_WORDS = rf"[^\p{{L}}\p{{N}}]++|(?<={UNSPACED})(?={LETTER})|(?={UNSPACED})(?<={LETTER})"


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, as an array. In scripts written without
    spaces every letter is a word."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _seed(words: Column, at: Column, mask: Column, masks: tuple[str, ...]) -> Column:
    """The hash of the words that a mask, given by its number, picks from ``at`` on.

    One expression serves all masks: the generated loop stays small enough to be
    compiled. Places past the end of a text count as no word."""
    picks = [[i for i, bit in enumerate(m) if bit == "1"] for m in masks]
    places = [F.element_at(F.array(*[F.lit(p[k]) for p in picks]), mask + 1) for k in range(len(picks[0]))]
    return F.xxhash64(mask, *[F.get(words, at + place) for place in places])


def _seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """A row for each place of ``words`` and mask: ``at``, ``mask`` and ``seed``.
    Texts shorter than the shortest mask have no rows."""
    steps = (F.size("words") - min(map(len, masks)) + 1) * len(masks)
    rows = (texts.select("*", F.explode(F.when(steps > 0, F.sequence(F.lit(0), steps - 1))).alias("step"))
            .select("*", F.expr(f"int(step / {len(masks)})").alias("at"), (F.col("step") % len(masks)).alias("mask"))
            .drop("step"))
    return rows.withColumn("seed", _seed(F.col("words"), F.col("at"), F.col("mask"), masks))


def _stretch_score(words: Column, at: Column, passage: Column, passage_at: Column) -> Column:
    """The best score of a stretch within REACH words of a hit, without gaps."""
    shift = at - passage_at
    first = F.greatest(passage_at - REACH, -shift, F.lit(0))
    last = F.least(passage_at + REACH, F.size(passage) - 1, F.size(words) - 1 - shift)
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc: Column, i: Column) -> Column:
        same = F.get(words, shift + i) == F.get(passage, i)
        run = F.greatest(acc["run"] + F.when(same, 1).otherwise(-1), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(F.sequence(first, last), zero, step, lambda acc: acc["best"])


def _with_words(texts: DataFrame) -> DataFrame:
    """``texts`` with the array ``words`` in place of ``text``."""
    return texts.withColumn("words", _words(F.col("text"))).drop("text")


def _sifted(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Drop most rows whose ``key``, a hash, is not in ``keys``, and none of the others.

    What is broadcast stays small however many keys there are: a key sets one bit in each
    of the four numbers of its slot, and there are at most BROADCAST_SEEDS slots."""
    names = [f"_marks{k}" for k in range(4)]
    slot = F.expr(f"shiftrightunsigned({key}, 24) % {BROADCAST_SEEDS}").alias("_slot")
    bits = [F.expr(f"shiftleft(1L, int(shiftright({key}, {6 * k}) & 63))") for k in range(4)]
    sieve = keys.groupBy(slot).agg(*[F.bit_or(bit).alias(name) for name, bit in zip(names, bits)])
    marked = reduce(Column.__and__, [F.col(name).bitwiseAND(bit) != 0 for name, bit in zip(names, bits)])
    return rows.withColumn("_slot", slot).join(F.broadcast(sieve), "_slot").where(marked).drop("_slot", *names)


def _hits(texts: DataFrame, items: DataFrame, masks: tuple[str, ...], min_score: int) -> DataFrame:
    """``id``, ``text_key``, ``item``, ``at`` and ``score`` of places where a text and
    an item agree under one of the masks, and well enough around it."""
    before = lambda at: _seed(F.col("words"), F.col(at) - 1, F.col("mask"), masks)
    seeds = _seeds(items, masks).withColumn("item_before", before("at")).select(
        "seed", "item_key", F.col("at").alias("item_at"), "item_before")
    passages = items.select("item_key", "item", F.col("words").alias("passage"))
    # A hit that goes on from one a word earlier adds nothing: the first is scored.
    first = lambda text_before: (
        (F.col("at") == 0) | (F.col("item_at") == 0) | (text_before != F.col("item_before")))
    places = _seeds(_with_words(texts), masks)
    if seeds.count() <= BROADCAST_SEEDS:
        found = places.join(F.broadcast(seeds), "seed").where(first(before("at")))
        passages = F.broadcast(passages)
    else:
        # Places are shuffled without their text, which is read again where there are hits. Spark takes all
        # places of a table for no larger than the table and might broadcast them, hence the hint.
        hits = (_sifted(places, "seed", seeds).select("text_key", "at", "seed", before("at").alias("text_before"))
                .join(seeds.hint("merge"), "seed").where(first(F.col("text_before")))
                .select("text_key", "at", "item_key", "item_at").distinct().checkpoint())
        # Merged too: a broadcast join would split a text anew for each of its hits.
        found = _with_words(_sifted(texts, "text_key", hits)).join(hits.hint("merge"), "text_key")
    # Of a long text with many hits, each takes along only the words that its score can depend on.
    around = F.slice("words", F.greatest(F.col("at") - REACH, F.lit(0)) + 1, 2 * REACH + 1)
    found = (found.select("id", "text_key", "item_key", "at", "item_at", around.alias("around"))
             .join(passages, "item_key"))
    score = _stretch_score(F.col("around"), F.least("at", F.lit(REACH)), F.col("passage"), F.col("item_at"))
    return (found.select("id", "text_key", "item", "at", F.size("passage").alias("length"), score.alias("score"))
            .where(F.col("score") >= F.least(F.lit(min_score), F.col("length"))).drop("length"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  masks: tuple[str, ...] = MASKS, min_score: int = MIN_SCORE) -> DataFrame:
    """Documents that hold a benchmark passage, one row per document and item:
    ``id_col``, ``text_key`` (the text's hash), ``item_col``, ``score``, and
    ``first_word``, where the first hit begins, counted in words from 0.

    A passage counts from ``min_score`` matching words more than changed ones (an
    item of fewer words must match whole). Null and empty texts, and items of fewer
    than LEAST_WORDS words, match nothing. Repeated rows give one row together.

    The hashed benchmark is broadcast while its rows are at most BROADCAST_SEEDS,
    each a few numbers. For a larger one, the places of texts that may match are shuffled
    on the hash, the hits are checkpointed, and texts with hits are read again. Texts are
    read once more for each length of items shorter than the shortest mask, if there are any."""
    if len({mask.count("1") for mask in masks}) != 1:
        raise ValueError("masks must pick equally many words")
    items = (benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words"))
             .withColumn("item_key", F.xxhash64("item", "words")).dropDuplicates(["item_key"]))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                        F.col(text_col).alias("text"))
    size, shortest = F.size("words"), min(map(len, masks))
    lengths = items.select(size.alias("n")).where(F.col("n").between(LEAST_WORDS, shortest - 1)).distinct().collect()
    searches = [(items.where(size >= shortest), masks), *((items.where(size == n), ("1" * n,)) for n, in lengths)]
    return (reduce(DataFrame.union, [_hits(texts, some, by, min_score) for some, by in searches])
            .groupBy("id", "text_key", "item")
            .agg(F.max("score").alias("score"), F.min("at").alias("first_word"))
            .select(F.col("id").alias(id_col), "text_key", F.col("item").alias(item_col),
                    "score", "first_word"))


def without_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    found = (find_passages(docs, benchmark, id_col, text_col, **options)
             .select(F.col(id_col).alias("found_id"), F.col("text_key").alias("found_key")).distinct().checkpoint())
    if found.count() <= BROADCAST_SEEDS:
        found = F.broadcast(found)
    # Through their table, so that docs may have columns of these names.
    same = docs[id_col].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text_col]) == found["found_key"])
    return docs.join(found, same, "left_anti")
