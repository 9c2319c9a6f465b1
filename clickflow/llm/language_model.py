"""Score texts with a subword language model trained on the corpus.

Every way to cut a word into pieces of an existing vocabulary counts: a forward
recursion in log space adds up their probabilities. Piece probabilities start from
the vocabulary's own scores and are re-estimated from all words of the training
texts. Each word's lattice has one arc more, the word in one piece, weighted by how
often training saw it; the rarer the word, the more its subwords count.
"""

from __future__ import annotations

import math
from collections import Counter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.lattice import Lattice
from clickflow.llm.words import LONGEST_WORD, by_batch, lower_words, worker_tool

END = "\n"  # no word holds white space
FREQUENT_WORDS = 200_000
PRIOR_PIECES = 100.0
REMEMBERED_WORDS = 300_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts; every text adds one END."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(lower_words(text))
        words = pa.array([*counts, END.encode()], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array([*counts.values(), batch.num_rows], pa.int64())], ["word", "n"])

    return by_batch(docs.select(text_col), count, "word string, n long", rows=10_000).groupBy("word").agg(F.sum("n").alias("n"))


class SubwordModel:
    """Piece probabilities and word counts learnt from ``docs``.

    ``vocabulary`` maps pieces to scores that fall with their rank; a piece of rank r
    starts with a probability in proportion to 1 / r."""

    def __init__(self, docs: DataFrame, vocabulary: dict[str, float], text_col: str = "text", rounds: int = 1):
        self.counts = count_words(docs, text_col).checkpoint()
        total, distinct, texts = self.counts.agg(
            F.sum("n"), F.count("*"), F.max(F.when(F.col("word") == END, F.col("n")))).first()
        self.tokens, self.distinct, self.texts = total or 0, distinct, texts or 0
        # Every task knows the FREQUENT_WORDS most frequent words, fewer where the last ones tie. The
        # least count comes from how many words have each count, which is a small table.
        sizes = self.counts.groupBy("n").agg(F.count("*").alias("words"))
        more = F.sum("words").over(Window.orderBy(F.col("n").desc()))
        least = sizes.select("n", more.alias("words")).where(F.col("words") <= FREQUENT_WORDS).agg(F.min("n")).first()[0]
        often = self.counts.where((F.col("n") >= (least or 0)) & F.lit(least is not None))
        self.frequent = {row.word.encode(): row.n for row in often.collect()}
        pieces = sorted(vocabulary, key=vocabulary.get, reverse=True)
        ranks = 1 / np.arange(2, len(pieces) + 2)
        start = ranks / ranks.sum()
        self.lattice = Lattice(pieces, np.log(start))
        for _ in range(rounds):
            uses = PRIOR_PIECES * start + self._expected_uses(self.lattice)
            self.lattice = Lattice(pieces, np.log(uses / uses.sum()))

    def _expected_uses(self, lattice: Lattice) -> np.ndarray:
        """How often the distinct words of the training texts use each piece: the
        expectation step. One row per piece reaches the driver."""
        def expect(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = lattice.expected_counts(batch.column(0).to_pylist(), np.ones(batch.num_rows))
            used = np.flatnonzero(found)
            return pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["piece", "n"])

        words = self.counts.where(F.col("word") != END).select("word")
        found = by_batch(words, expect, "piece long, n double", rows=10_000).groupBy("piece").agg(F.sum("n"))
        total = np.zeros(len(lattice.logs))
        for piece, n in found.collect():
            total[piece] = n
        return total

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: its id, ``n_tokens`` (words and one end), ``n_known``
        (those seen in training), ``base_score``, the log10 probability under smoothed
        word counts, and ``score``, that under the subword model.

        A null or empty text is an end alone, and repeated rows are scored each. Words
        of the long tail are joined with their counts by shuffling; the frequent ones
        are known to every task."""
        kind = docs.schema[id_col].dataType.simpleString()
        lattice, texts, frequent = self.lattice, self.texts, self.frequent
        # The subwords' share of all probability is that of new words among the tokens.
        new = self.distinct + 1

        run = uuid4().hex

        def chances(words: list[bytes]) -> dict[bytes, float]:
            """Log10 probabilities of words under the subwords; those of short words are kept for later batches."""
            known = worker_tool(("chances", run), dict)
            new_words = [word for word in words if word not in known]
            logs = lattice.log_probabilities([word.decode() for word in new_words]) / math.log(10)
            found = dict(zip(new_words, logs.tolist(), strict=True))
            found_before = {word: known[word] for word in words if word in known}
            if len(known) < REMEMBERED_WORDS:
                known.update((word, log) for word, log in found.items() if len(word) <= LONGEST_WORD)
            return found | found_before

        def split(batch: pa.RecordBatch) -> pa.RecordBatch:
            """A row for each text, with what its frequent words add, and one for each
            of its other words."""
            bags = [Counter(lower_words(text)) for text in batch.column(2).to_pylist()]
            chance = chances(list(set().union(*bags)))
            numbers = batch.column(0).to_pylist()
            own, rare = [], []
            for number, bag in zip(numbers, bags, strict=True):
                base, known, score = math.log10(texts + 0.5), int(texts > 0), math.log10(texts + 1)
                for word, n in bag.items():
                    if word in frequent:
                        seen = frequent[word]
                        base += n * math.log10(seen + 0.5)
                        score += n * math.log10(seen + new * 10 ** chance[word])
                        known += n
                    else:
                        rare.append((number, word, n, chance[word]))
                own.append((bag.total() + 1, known, base, score))
            row, word, n, log = map(list, zip(*rare, strict=True)) if rare else ([], [], [], [])
            # A text's own row gets a key that no word has, so that these rows spread.
            keys = pa.array([*(f"{END}{i}".encode() for i in numbers), *word], pa.binary()).cast(pa.string())
            blank = pa.nulls(len(row), batch.column(1).type)
            columns = [pa.array(numbers + row, pa.int64()), keys, pa.array([0] * len(own) + n, pa.int64()),
                       pa.concat_arrays([batch.column(1), blank])]
            sizes, knowns, bases, scores = map(list, zip(*own, strict=True))
            none = [None] * len(row)
            columns += [pa.array(sizes + none, pa.int64()), pa.array(knowns + none, pa.int64()),
                        pa.array(bases + none, pa.float64()), pa.array(scores + log, pa.float64())]
            return pa.RecordBatch.from_arrays(columns, ["row", "word", "times", "id", "n_tokens", "known", "base", "score"])

        numbered = docs.select(F.monotonically_increasing_id().alias("row"), id_col, text_col)
        parts = by_batch(numbered, split, f"row long, word string, times long, id {kind}, n_tokens long, "
                                          "known long, base double, score double", rows=2048)
        seen, own = F.coalesce("n", F.lit(0)), F.col("n_tokens").isNotNull()
        # log10(seen + new * 10 ** score), which no small probability takes to log10(0).
        from_subwords = F.col("score") + math.log10(new)
        word_score = F.when(seen > 0, F.log10(seen + F.pow(F.lit(10.0), from_subwords))).otherwise(from_subwords)
        sums = (parts.join(self.counts, "word", "left").groupBy("row")
                .agg(*[F.max(c).alias(c) for c in ("id", "n_tokens", "known", "base")],
                     F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                     F.sum(F.col("times") * F.log10(seen + 0.5)).alias("rare"),
                     F.sum(F.when(own, F.col("score")).otherwise(F.col("times") * word_score)).alias("score")))
        everything = math.log10(self.tokens + new + 1)
        scale = math.log10(self.tokens + 0.5 * (self.distinct + 1))
        return sums.select(F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.col("rare_known")).alias("n_known"),
                           (F.col("base") + F.col("rare") - F.col("n_tokens") * scale).alias("base_score"),
                           (F.col("score") - F.col("n_tokens") * everything).alias("score"))
