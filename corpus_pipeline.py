"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written as Parquet in the shared work folder and read again for the next one. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import decontamination, language_id, mixing, near_duplicates, token_files
from clickflow.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language cannot be told."""
    return language_id.LanguageModel(docs).keep_known(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take 150% of all words, weighted 3, 1, 2 over the sources in turn; documents
    repeat up to twice."""
    return mixing.Mix(docs, weights=(3, 1, 2), share=1.5, max_repeats=2).apply(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as a token table and list the documents it holds."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = work_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
