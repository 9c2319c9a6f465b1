"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (conversation_trie, decontamination, language_id, language_model, mixing, near_duplicates,
                           packing, personal_data, quality, token_counts, token_files, toxicity, whitening)
from clickflow.session import work_path


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")
    of = lambda *kinds: F.filter("findings", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(personal_data.span_list(of(*basic)), 256).alias("base_sha256"),
        personal_data.span_list(F.col("findings")).alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document by a mix of 150% of all words, weighted 3, 1, 2
    over the sources in turn, with no source above twice its size."""
    mix = mixing.Mix(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)
    return mix.taken().select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                              (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a public 32,000-piece vocabulary."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), token_counts.read_vocabulary(path))


def token_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as a token table in the shared work folder, and list what
    it holds: place, length and checksum of every document's ids."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = work_path(spark, "token-table")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a shingle similarity of 0.85."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), percent=85).drop("text_key")


def text_likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log probabilities of all documents under a subword model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_model.SubwordModel(docs.where(~_in_fold(5, 1)), token_counts.read_vocabulary(path))
    return (model.score(docs).withColumn("held_out", _in_fold(5, 1))
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language_id.LanguageModel(docs.where(~_in_fold(4, 2)))
    return model.predict(docs).select("doc_id", _in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_in_fold(3, 1)).select("doc_id", "toxic")
    model = toxicity.ToxicityModel(toxicity.draw_labelled(docs, labels))
    return (model.score(docs).withColumn("held_out", _in_fold(3, 1))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that each start like the first of their five."""
    return conversation_trie.prefix_trie(
        _table(spark, folder, "conversations"), base=lambda c: c - c % 5,
        head=lambda c: F.crc32(c.cast("string")) % 9, longest_head=8)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, end_id=0, length=2048)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on the eight strongest components, one row per component."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.Whitening(vectors, components=8)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return (model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
