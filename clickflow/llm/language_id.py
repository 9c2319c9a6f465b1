"""Tell the language of a text from its character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three characters. A
multinomial logistic regression learns them with the follow-the-regularised-leader
update under elastic-net penalties, which leaves most weights at zero; a
temperature fitted on texts kept aside makes its probabilities honest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.words import by_batch

UNKNOWN = "und"
BUCKETS = 1 << 14
TRAIN_PER_LANGUAGE = 400
MOST_LANGUAGES = 200
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's runs of one to three characters occur in a whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    total, run = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint64)
    for length, factor in enumerate(FACTORS[:len(codes)]):
        run = (run[:len(codes) - length] + codes[length:]) * np.uint64(factor)
        total += np.bincount((run >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    return total


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """A TF-IDF vector of length 1 (0 for an empty text)."""
    vector = np.log1p(counts) * rarity
    return vector / max(np.sqrt(vector @ vector), 1e-12)


class Regression:
    """Sparse multinomial logistic regression, learnt one text at a time."""

    def __init__(self, classes: int, rate: float = 0.5, l1: float = 0.05, l2: float = 0.05):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))
        self.temperature = 1.0

    def _weights(self, rows) -> np.ndarray:
        pull, squares = self.pull[rows], self.squares[rows]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(squares)) / self.rate + self.l2)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        """One follow-the-regularised-leader step on a sparse vector."""
        weights = self._weights(rows)
        error = softmax(values @ weights)
        error[label] -= 1
        slope = values[:, None] * error
        before = self.squares[rows]
        after = before + slope ** 2
        self.pull[rows] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[rows] = after

    def finish(self) -> np.ndarray:
        return self._weights(slice(None))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Learns the values of ``lang_col`` from the texts of ``docs``.

    N-gram rarity is counted over all of ``docs``. The regression learns from the
    TRAIN_PER_LANGUAGE texts of each language whose ids hash lowest, for up to
    MOST_LANGUAGES languages (an error beyond). Rows without a language, a text or a
    letter teach nothing; without any teaching row every text is UNKNOWN."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 passes: int = 4):
        docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        self.rarity = self._count_rarity(docs.select(text_col))
        draw = F.xxhash64(F.col(id_col).cast("string"))
        turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        chosen = (docs.select(F.col(lang_col).alias("lang"), draw.alias("draw"))
                  .withColumn("turn", turn).where(F.col("turn") <= TRAIN_PER_LANGUAGE)
                  .groupBy("lang").agg(F.max("draw").alias("last")).limit(MOST_LANGUAGES + 1).collect())
        if len(chosen) > MOST_LANGUAGES:
            raise ValueError(f"{lang_col} holds more than {MOST_LANGUAGES} languages")
        last = dict(chosen)
        self.languages = sorted(last)
        if not last:
            return
        within = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col(lang_col))
        rows = self._vectors(docs.where(draw <= within).select(lang_col, text_col, draw.alias("draw")))
        self._fit(rows, passes)

    @staticmethod
    def _count_rarity(texts: DataFrame) -> np.ndarray:
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            seen = np.zeros(BUCKETS + 1, np.int64)
            for text in filter(has_letter, batch.column(0).to_pylist()):
                seen[:-1] += gram_counts(text) > 0
                seen[-1] += 1
            used = np.flatnonzero(seen)
            return pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

        seen = np.zeros(BUCKETS + 1)
        for bucket, n in by_batch(texts, count, "bucket long, n long", 10_000).groupBy("bucket").agg(F.sum("n")).collect():
            seen[bucket] = n
        return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    def _vectors(self, chosen: DataFrame) -> list:
        """Sparse vectors of the chosen texts, made on the executors, in order of draw."""
        rarity = self.rarity

        def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [weighted(gram_counts(text), rarity).astype(np.float32) if has_letter(text)
                     else np.zeros(BUCKETS, np.float32) for text in batch.column(1).to_pylist()]
            rows = [np.flatnonzero(v) for v in found]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([r.astype(np.int16).tobytes() for r in rows]),
                 pa.array([v[r].tobytes() for v, r in zip(found, rows)])], ["lang", "draw", "at", "value"])

        made = by_batch(chosen, vectors, "lang string, draw long, at binary, value binary").collect()
        return [(self.languages.index(row.lang), np.frombuffer(row.at, np.int16), np.frombuffer(row["value"], np.float32))
                for row in sorted(made, key=lambda r: (r.draw, r.lang)) if row.at]

    def _fit(self, rows: list, passes: int) -> None:
        aside = rows[::5] if len(rows) >= 50 else rows
        learnt = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
        regression = Regression(len(self.languages))
        for _ in range(passes):
            for label, at, values in learnt:
                regression.learn(at, values, label)
        self.weights = regression.finish()
        if aside:
            scores = np.array([values @ self.weights[at] for _, at, values in aside])
            labels = np.array([label for label, _, _ in aside])
            loss = lambda heat: -np.log(softmax(scores * heat)[np.arange(len(labels)), labels] + 1e-12).mean()
            self.heat = min(2.0 ** np.arange(-3, 6.5, 0.5), key=loss)

    def classifier(self):
        """A function from a text to its language and the probability of that."""
        if not self.languages:
            return lambda text: (UNKNOWN, 0.0)
        languages, weights, rarity, heat = self.languages, self.weights, self.rarity, getattr(self, "heat", 1.0)

        def classify(text: str | None) -> tuple[str, float]:
            if not has_letter(text):
                return UNKNOWN, 0.0
            chances = softmax(weighted(gram_counts(text), rarity) @ weights * heat)
            return languages[chances.argmax()], float(chances.max())

        return classify

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: its id, ``lang_pred`` and ``score`` (0 to 1).

        Only the text counts. A text that is null or has no letter is UNKNOWN with
        score 0; repeated rows give repeated results; other columns are ignored."""
        classify = self.classifier()
        kind = docs.schema[id_col].dataType.simpleString()

        def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [classify(text) for text in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                               pa.array([x[1] for x in found], pa.float64())], [id_col, "lang_pred", "score"])

        return by_batch(docs.select(id_col, text_col), predict, f"`{id_col}` {kind}, lang_pred string, score double")

    def keep_known(self, docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
        """The rows of ``docs``, unchanged, whose language is known with a probability
        of at least ``least``. A model that has learnt no language can't tell texts
        apart and keeps all that have a letter."""
        classify = self.classifier() if self.languages else lambda text: ("", 1.0) if has_letter(text) else (UNKNOWN, 0.0)
        column = docs.columns.index(text_col)

        def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [classify(text) for text in batch.column(column).to_pylist()]
            return batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in found]))

        return by_batch(docs, keep, docs.schema)
