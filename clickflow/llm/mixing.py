"""Mix sources to target weights with SQL functions only.

A source whose target is r times its size contributes every document floor(r)
times for certain; the rest is a Pareto order sample: documents are ranked by
their random odds divided by their inclusion odds, and the lowest ranks are
taken until the source's remaining words are filled. The sample is therefore of
fixed size in words, and one cut-off rank per source decides every document.
Inclusion chances grow with the square root of a document's words, up to 1, so that
luck with a few very long documents does not decide what the sample holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.enrich import broadcast_if_bounded

MAX_BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights in turn.

    The order is a window over one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by weight, no source above
    ``max_repeats`` times its size; what is above goes to the others by weight.

    Filling up to a common level per weight unit gives the same result as
    resharing round after round: sources are capped in order of cap / weight.
    Rows are one per source."""
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    # The first source that its level does not fill sets the level of all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    return (levels.withColumn("open_level", open_level)
            .withColumn("target", F.coalesce(F.least("cap", F.col("open_level") * F.col("weight")), "cap"))
            .drop("cap", "budget", "level", "open_level"))


def _draw(id_col: Column, text_key: Column, seed: int) -> Column:
    """A random number in (0, 1) that depends on the document and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col.cast("string"), text_key), 11)
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 53))


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, brought from (0, infinity) to (0, 1)."""
    odds = (draw / (1 - draw)) * ((1 - chance) / chance)
    return F.when(chance > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def _chance(size: Column, pace: Column) -> Column:
    """The chance of a document to be taken once more than for certain."""
    return F.least(F.lit(1.0), pace * F.sqrt(size))


def chance_paces(sized: DataFrame, missing: DataFrame) -> DataFrame:
    """For each source the ``pace`` at which its documents' chances, times their sizes,
    add up to its missing words.

    Documents are taken for certain from the longest down, until the pace that the
    others then need gives none of them a chance above 1. Windows run over one row per
    source and size."""
    sizes = (sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).alias("d")
             .join(missing.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
             .select("p.source", "size", "missing", (F.col("size") * F.col("n")).alias("words")))
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    longer = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_words = F.sum(F.col("words") * F.sqrt("size")).over(down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    paces = sizes.withColumn("pace", (F.col("missing") - longer) / open_words)
    return (paces.where(F.col("pace") * F.sqrt("size") <= 1)
            .groupBy("source").agg(F.max_by("pace", "size").alias("pace")))


def mixing_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: how often each document is taken for certain, the pace
    that sets the chances of one copy more, and the highest rank that gets it.

    ``sized``: source, size, draw. Ranks are summed in sqrt(rows) bins, and only
    the bin where a source's words run out is put in order, so neither step
    gathers a source in one task."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("ratio", ratio).withColumn("certain", F.floor("ratio"))
            .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size")))
    paces = chance_paces(sized, plan.select("source", "missing"))
    plan = (plan.alias("p").join(paces.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .select("p.*", F.coalesce("pace", F.lit(0.0)).alias("pace")).checkpoint())
    plan = broadcast_if_bounded(plan, plan.count(), MAX_BROADCAST_SOURCES)
    bins = max(1, math.isqrt(sized.count()))
    ranked = (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .select("p.source", "size", "missing", _rank(F.col("draw"), _chance(F.col("size"), F.col("pace"))).alias("rank"))
              .where(F.col("missing") > 0)
              .withColumn("bin", F.floor(F.col("rank") * bins)))
    by_bin = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
                .withColumn("before", F.coalesce(F.sum("words").over(by_bin), F.lit(0)))
                .where(F.col("before") < F.col("missing"))
                .groupBy("source").agg(F.max_by(F.struct("bin", "before"), "bin").alias("last"))
                .select("source", "last.bin", "last.before"))
    in_bin = (Window.partitionBy("source").orderBy("rank")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    edge = (ranked.alias("r").join(last_bin.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))
                                   & (F.col("r.bin") == F.col("b.bin")))
            .select("r.source", "size", "missing", "rank", "before")
            .withColumn("through", F.col("before") + F.sum("size").over(in_bin))
            # The document that crosses the target counts where half of it fits.
            .where(F.col("through") - F.col("size") / 2 <= F.col("missing"))
            .groupBy("source").agg(F.max("rank").alias("last_rank")))
    cut = (last_bin.alias("b").join(edge.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
           .select("b.source", F.coalesce("last_rank", F.col("bin") / bins).alias("cutoff")))
    return (plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .select("p.source", "source_size", "target", "certain", "pace",
                    F.coalesce("cutoff", F.lit(-1.0)).alias("cutoff")))


class Mix:
    """How often a mix takes each document of ``docs``.

    Sizes are words. Sources get ``weights`` in turn by code point order, null
    last, unless ``weigh`` maps the table (source, source_size) to one with a
    ``weight``. Reruns with one ``seed`` agree. A null or empty text has size 0
    and is never taken; a null source is a source of its own; repeated rows are
    taken together; no document is taken more than ceil(``max_repeats``) times.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0,
                 max_repeats: float = 2.0, seed: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", weigh=None):
        self.seed, self.id_col, self.text_col, self.source_col = seed, id_col, text_col, source_col
        # The texts are read once; all later steps work on this small table.
        self.sized = docs.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"), self._draw(docs).alias("draw")).checkpoint()
        sources = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        weighed = weigh(sources) if weigh else repeating_weights(sources, weights)
        plan = mixing_plan(self.sized, source_targets(weighed, share, max_repeats)).checkpoint()
        # One row per source, sent to every task as long as sources are few enough.
        self.plan = broadcast_if_bounded(plan, plan.count(), MAX_BROADCAST_SOURCES)

    def _draw(self, docs: DataFrame) -> Column:
        return _draw(docs[self.id_col], F.xxhash64(docs[self.text_col]), self.seed)

    @staticmethod
    def _copies(size: Column, draw: Column, plan) -> Column:
        extra = (_rank(draw, _chance(size, plan("pace"))) <= plan("cutoff")).cast("int")
        return F.when(size > 0, plan("certain") + extra).otherwise(0).cast("int")

    def taken(self) -> DataFrame:
        """id, source, size, source_size, target, copies: one row per document."""
        p = lambda c: F.col(f"p.{c}")
        return (self.sized.alias("d").join(self.plan.alias("p"), F.col("d.source").eqNullSafe(p("source")))
                .select("d.id", "d.source", "d.size", "p.source_size", "p.target",
                        self._copies(F.col("d.size"), F.col("d.draw"), p).alias("copies")))

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: rows of ``docs``, each as often as it is taken.

        Only the plan, one row per source, is joined; texts are not shuffled."""
        names = docs.columns
        fields = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
        keyed = docs.select(fields, F.col(self.source_col).cast("string").alias("source"),
                            word_count(F.col(self.text_col)).alias("size"), self._draw(docs).alias("draw"))
        p = lambda c: F.col(f"p.{c}")
        copies = self._copies(F.col("d.size"), F.col("d.draw"), p)
        return (keyed.alias("d").join(self.plan.alias("p"), F.col("d.source").eqNullSafe(p("source")))
                .select("d.row", copies.alias("copies")).where(F.col("copies") > 0)
                .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                .select(*[F.col("row")[c].alias(c) for c in names]))
