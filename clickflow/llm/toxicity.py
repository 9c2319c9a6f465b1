"""Score texts for toxicity with subword-bag embeddings.

A word is the average of the vectors of its character n-grams, so misspellings and
new forms share most of a known word's vector. A stretch of words is the average of
its words, and a linear softmax tells toxic stretches; a text scores as its most
toxic stretch does, however long it is. Vectors and softmax are trained jointly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import by_batch, lower_words

BUCKETS = 1 << 17
LENGTHS = range(3, 7)
STRETCH = 3
SIZE = 8
TRAIN_PER_LABEL = 1500
TRAIN_BYTES = 10_000
# N-grams of fewer texts keep a weight of zero: they could only be learnt by heart.
LEAST_TEXTS = 8
EDGES = b".,;:!?\"'()[]{}*#$%&|<>-_"


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' character n-grams, their ends marked, and of the whole
    words; and beside each bucket the index of its word."""
    marked = [f"<{word.strip(EDGES).decode()}>" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    sizes = np.array(list(map(len, marked)))
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    whole = np.array([xxhash.xxh32_intdigest(text) % BUCKETS for text in marked], np.int64)
    buckets, owners = [whole], [np.arange(len(words))]
    value = np.zeros(len(letters), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        value = (value[:len(letters) - n + 1] ^ letters[n - 1:]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if n in LENGTHS:
            inside = np.flatnonzero(left[:len(value)] >= n)
            buckets.append((value[inside] % BUCKETS).astype(np.int64))
            owners.append(owner[inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _sizes_to_starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class _Bags:
    """Texts as flat arrays: texts hold stretches, stretches words, words n-grams.
    Every text has a word."""

    def __init__(self, texts: list[list[bytes]]):
        ids: dict[bytes, int] = {}
        self.words = np.array([ids.setdefault(w, len(ids)) for words in texts for w in words], np.int64)
        self.grams, self.word_of_gram = word_grams(list(ids))
        self.gram_sizes = np.bincount(self.word_of_gram, minlength=len(ids))
        per_text = np.array([-(-len(words) // STRETCH) for words in texts])
        self.text_starts = _sizes_to_starts(per_text)
        self.text_of = np.repeat(np.arange(len(texts)), per_text)
        self.sizes = np.array([min(STRETCH, len(words) - at) for words in texts for at in range(0, len(words), STRETCH)])
        self.stretch_of_word = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def texts_per_gram(self) -> np.ndarray:
        """In how many texts each n-gram occurs, give or take words that share it."""
        texts = self.text_of[self.stretch_of_word]
        pairs = np.unique(self.words * len(self.text_starts) + texts) // len(self.text_starts)
        per_word = np.bincount(pairs, minlength=len(self.gram_sizes))
        return np.bincount(self.grams, per_word[self.word_of_gram], BUCKETS)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """For each text, how toxic its most toxic stretch is."""
        words = np.bincount(self.word_of_gram, weights[self.grams], len(self.gram_sizes)) / self.gram_sizes
        stretches = np.bincount(self.stretch_of_word, words[self.words], len(self.sizes)) / self.sizes
        return np.maximum.reduceat(stretches, self.text_starts) + weights[-1]


def train(texts: list[list[bytes]], labels: np.ndarray, steps: int = 60, seed: int = 3) -> np.ndarray:
    """The score that each n-gram bucket adds to a word, last the softmax's constant.

    All texts take part in every step. At first every stretch has its text's label;
    then only the most toxic stretch of each text counts. Steps adapt to each weight."""
    bags, random = _Bags(texts), np.random.default_rng(seed)
    common = bags.texts_per_gram() >= LEAST_TEXTS
    vectors = random.normal(0, 0.1, (BUCKETS, SIZE)) * common[:, None]
    softmax, constant = random.normal(0, 0.1, (SIZE, 2)), np.zeros(2)
    moments = [np.full_like(x, 1e-8) for x in (vectors, softmax, constant)]
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    averages = lambda values, groups, sizes: np.stack(
        [np.bincount(groups, values[:, i], len(sizes)) for i in range(values.shape[1])], axis=1) / sizes[:, None]
    for step in range(steps):
        # Scores are linear in the vectors, so n-grams are projected before they are summed.
        by_word = averages((vectors @ softmax)[bags.grams], bags.word_of_gram, bags.gram_sizes)
        scores = averages(by_word[bags.words], bags.stretch_of_word, bags.sizes) + constant
        margin = scores[:, 1] - scores[:, 0]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        if step < steps // 4:
            share = weight[bags.text_of] / np.bincount(bags.text_of)[bags.text_of]
        else:
            top = np.maximum.reduceat(margin, bags.text_starts)
            share = weight[bags.text_of] * (margin == top[bags.text_of])
        error = share * (toxic - labels[bags.text_of])
        of_word = np.bincount(bags.words, (error / bags.sizes)[bags.stretch_of_word], len(bags.gram_sizes))
        of_gram = np.bincount(bags.grams, (of_word / bags.gram_sizes)[bags.word_of_gram], BUCKETS)
        of_gram *= common
        sides = np.array([-1.0, 1.0])
        slopes = (of_gram[:, None] * (softmax @ sides)[None, :] + 1e-7 * vectors,
                  (vectors.T @ of_gram)[:, None] * sides[None, :] + 1e-5 * softmax, error.sum() * sides)
        for value, slope, moment in zip((vectors, softmax, constant), slopes, moments, strict=True):
            moment *= 0.95
            moment += 0.05 * slope ** 2
            value -= 0.05 * slope / (np.sqrt(moment) + 1e-6)
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), constant[1] - constant[0])


def draw_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> DataFrame:
    """Labelled texts enough to train on, without moving the others.

    Twice TRAIN_PER_LABEL ids are drawn for each label from ``labels`` alone, those whose
    hashes are lowest; only their texts are fetched, as too long ones are dropped later."""
    spark, draw = docs.sparkSession, F.xxhash64(F.col(id_col))
    drawn = [row for label in (0, 1) for row in labels.where(F.col(label_col) == label).select(id_col, label_col)
             .orderBy(draw, id_col).limit(2 * TRAIN_PER_LABEL).collect()]
    chosen = spark.createDataFrame(drawn, labels.select(id_col, label_col).schema)
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)


class ToxicityModel:
    """Learns the 0/1 column ``label_col`` of ``labelled`` from its texts.

    Training takes the TRAIN_PER_LABEL texts of each label whose ids hash lowest, of up
    to TRAIN_BYTES bytes each. Rows without a label or without words teach nothing;
    unless both labels are there, every text scores 0."""

    def __init__(self, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"):
        usable = labelled.where(F.octet_length(text_col) <= TRAIN_BYTES).select(
            F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(F.col(id_col)).alias("draw"))
        rows = [r for label in (0, 1) for r in
                usable.where(F.col("label") == label).orderBy("draw", "text").limit(TRAIN_PER_LABEL).collect()]
        rows = [(words, r.label) for r in rows if (words := lower_words(r.text))]
        self.weights, self.slope, self.shift = None, 1.0, 0.0
        if len({label for _, label in rows}) == 2:
            aside, learnt = (rows[::5], [r for i, r in enumerate(rows) if i % 5]) if len(rows) >= 50 else (rows, rows)
            if len({label for _, label in learnt}) == 2:
                self.weights = train([w for w, _ in learnt], np.array([x for _, x in learnt]))
                self._calibrate(aside)

    def _calibrate(self, rows: list[tuple[list[bytes], int]]) -> None:
        """Fit the scores of texts kept aside to their labels, by Newton's method."""
        margins = _Bags([words for words, _ in rows]).margins(self.weights)
        scores = np.stack([margins, np.ones(len(rows))], axis=1)
        labels, fit = np.array([label for _, label in rows]), np.zeros(2)
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(scores @ fit, -30, 30)))
            bend = (scores * (chance * (1 - chance))[:, None]).T @ scores + 0.01 * np.eye(2)
            fit += np.linalg.solve(bend, scores.T @ (labels - chance) - 0.01 * fit)
        self.slope, self.shift = float(max(fit[0], 0.0)), float(fit[1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance of each text to be toxic; 0 for a text without words."""
        words, scores = list(map(lower_words, texts)), np.zeros(len(texts))
        spoken = [i for i, text in enumerate(words) if text]
        if spoken and self.weights is not None:
            odds = _Bags([words[i] for i in spoken]).margins(self.weights) * self.slope + self.shift
            scores[spoken] = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        return scores

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: its id and ``score`` (0 to 1, higher: likelier toxic).

        Only the text counts, the whole of it. A text without words, null or empty,
        scores 0; repeated rows give repeated results; other columns are ignored."""
        model, kind = self, docs.schema[id_col].dataType.simpleString()

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], [id_col, "score"])

        return by_batch(docs.select(id_col, text_col), score, f"`{id_col}` {kind}, score double", rows=256)
