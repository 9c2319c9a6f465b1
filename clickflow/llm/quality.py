"""Reject documents whose text statistics lie far from those of their group.

The minimum-covariance-determinant estimate finds, for every language and source,
the mean and covariance of its most concentrated three quarters. Each
concentration step is an aggregation over all documents: measure distances, keep
the nearest, estimate again. Documents at a large Mahalanobis distance go.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import Memo, by_batch, signed_hash

WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_stutters")
SYMBOLS, MARKS = b"#*$%&|<>", b"!\"'(),-./:;=?@[]^_{}~"
UPPER = bytes(range(65, 91))
NEAREST = 0.75
STEPS = 4
LEAST_ROWS = 100
# Variance added to each axis: what an ordinary text may differ by where a whole
# group is alike, say by one repeated line in ten.
SLACK = (0.01, 0.0025, 0.01, 0.01, 0.01, 0.01, 0.01)
# The median of a chi-squared variable with as many degrees of freedom as AXES.
MEDIAN = 6.35
# Its 99.9th percentile.
LIMIT = 24.3


def repeated_words(words: list, hashes: Memo) -> int:
    """Words inside runs of WINDOW words that occur twice or more, each word once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    values = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words)).astype(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + values[i:i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def text_statistics(text: str | None, hashes: Memo) -> tuple[int, ...]:
    """STATISTICS of a whole text; all 0 for a null one."""
    if not text:
        return (0,) * len(STATISTICS)
    data = text.encode()
    words = data.split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (len(words), len(text) - spaces, without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words, hashes), len(lines), without(UPPER), without(MARKS),
            sum(map(operator.eq, words, words[1:])))


def _axes() -> list[Column]:
    """Ratios, so that ordinary texts of any length form one cloud."""
    words, chars, lines = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.col("n_dup_lines") / lines,
            F.col("n_repeat_words") / words, F.col("n_upper") / chars, F.col("n_marks") / chars,
            F.col("n_stutters") / words]


AXES = 7
PAIRS = [(i, j) for i in range(AXES) for j in range(i + 1)]


def _estimates(points: DataFrame) -> DataFrame:
    """Mean and inverse covariance of each group's points, one row per group."""
    sums = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(AXES)]
    sums += [F.avg(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i, j in PAIRS]
    moments = points.groupBy("group").agg(*sums)

    def invert(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        means = np.stack([column(f"m{i}") for i in range(AXES)], axis=1)
        spread = np.zeros((batch.num_rows, AXES, AXES))
        for i, j in PAIRS:
            spread[:, i, j] = spread[:, j, i] = column(f"s{i}_{j}") - means[:, i] * means[:, j]
        inverse = np.linalg.inv(spread + np.diag(SLACK)).reshape(batch.num_rows, -1)
        return pa.RecordBatch.from_arrays(
            [batch.column("group"), pa.array(list(means)), pa.array(list(inverse))], ["group", "mean", "inverse"])

    return by_batch(moments, invert, "group string, mean array<double>, inverse array<double>")


def _distance() -> Column:
    """The squared Mahalanobis distance of ``x`` from its group's centre."""
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(AXES)]
    return sum((off[i] * off[j] * F.col("inverse")[i * AXES + j] * (1 if i == j else 2) for i, j in PAIRS), F.lit(0.0))


def _distances(points: DataFrame, estimates: DataFrame) -> DataFrame:
    return points.join(estimates, "group").select(*points.columns, _distance().alias("distance"))


def _nearest(measured: DataFrame, share: float) -> DataFrame:
    """The limit distance within which a group holds ``share`` of its points."""
    return measured.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit"))


def _groups(passed: DataFrame) -> DataFrame:
    """For each language and source, the ``group`` whose estimate judges its texts and
    the groups that its texts may teach."""
    name = lambda level, key: F.concat(F.lit(level), key)
    cells = (passed.groupBy("cell", F.to_json(F.struct("lang")).alias("language")).agg(F.count("*").alias("n"))
             .withColumn("small", F.col("n") < LEAST_ROWS))
    languages = cells.groupBy("language").agg(
        F.sum("n").alias("n_language"), F.sum(F.when(F.col("small"), F.col("n"))).alias("n_small"))
    source, rest, language, every = (name("source ", F.col("cell")), name("small sources ", F.col("language")),
                                     name("language ", F.col("language")), F.lit("all"))
    return cells.join(languages, "language").select(
        "cell", F.when(~F.col("small"), source).when(F.col("n_small") >= LEAST_ROWS, rest)
        .when(F.col("n_language") >= LEAST_ROWS, language).otherwise(every).alias("group"),
        F.array(F.when(F.col("small"), rest).otherwise(source), language, every).alias("teaches"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """One row per input row: its id, STATISTICS, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated runs. Such
    texts, null and empty ones among them, go without a distance and teach nothing.
    A language's sources with fewer than LEAST_ROWS texts are judged together; where
    that isn't enough either, by the estimate of the whole language, and in a language
    with fewer than LEAST_ROWS texts by that of all documents. Null languages and sources
    are values of their own, and repeated rows count each."""
    kinds = [docs.schema[c].dataType.simpleString() for c in (id_col, lang_col, source_col)]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = measure.hashes
        rows = [text_statistics(text, hashes) for text in batch.column(3).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                          ["id", "lang", "source", *STATISTICS])

    measure.hashes = Memo(signed_hash)
    schema = ", ".join(f"{n} {k}" for n, k in zip(("id", "lang", "source"), kinds)) + "".join(f", {s} long" for s in STATISTICS)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = (by_batch(docs.select(id_col, lang_col, source_col, text_col), measure, schema)
            .withColumn("base_failed", failed)
            .withColumn("cell", F.to_json(F.struct("lang", "source"))).checkpoint())

    cells = _groups(rows.where(~F.col("base_failed"))).checkpoint()
    used = cells.select("group").distinct()
    taught = cells.select("cell", F.explode("teaches").alias("group")).join(used, "group", "left_semi")
    points = (rows.where(~F.col("base_failed")).join(taught, "cell")
              .select("group", F.array(*_axes()).alias("x")).checkpoint())
    # Start from each axis's median and the spread around it.
    middle = points.groupBy("group").agg(F.array(*[
        F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(AXES)]).alias("mean"))
    unit = F.array(*[F.lit(float(i == j)) for i in range(AXES) for j in range(AXES)])
    estimates = middle.select("group", "mean", unit.alias("inverse")).checkpoint()
    for _ in range(STEPS):
        measured = _distances(points, estimates)
        near = measured.join(_nearest(measured, NEAREST), "group").where("distance <= limit")
        estimates = _estimates(near).checkpoint()
    # The nearest texts alone may understate the spread; the median distance tells by how much.
    scale = _nearest(_distances(points, estimates), 0.5).select(
        "group", (MEDIAN / F.greatest("limit", F.lit(MEDIAN))).alias("scale"))
    estimates = estimates.join(scale, "group").checkpoint()
    grouped = rows.join(cells.select("cell", "group"), "cell", "left").withColumn("x", F.array(*_axes()))
    distance = F.when(~F.col("base_failed"), _distance() * F.col("scale"))
    return (grouped.join(estimates, "group", "left")
            .select(F.col("id").alias(id_col), "lang", "source", *STATISTICS, "base_failed", distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT)))
