"""Helpers for operators that read texts in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.session import ship_package


def by_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
             rows: int = 1024) -> DataFrame:
    """Apply ``function`` on the executors to Arrow batches of up to ``rows`` rows."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield function(batch.slice(at, rows))

    return df.mapInArrow(run, schema)


@contextmanager
def batches_of(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside hand texts to Python ``rows`` at a time, which both sides hold in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split() if text else []


_TOOL: dict = {}


def worker_tool(key, make: Callable):
    """What ``make`` gives, kept by the Python worker for its next task with this key.

    A worker keeps one tool at a time: where operators follow each other, the words
    that the last one remembered go before the next one starts to gather its own."""
    if _TOOL.get("key") != key:
        _TOOL.clear()
        _TOOL.update(key=key, tool=make())
    return _TOOL["tool"]


LONGEST_WORD = 64


class Memo(dict):
    """Remembers what ``function`` gives for a word, for up to ``limit`` words.

    Frequent words come early and stay; once full, rare words are worked out anew. So are
    words of more than LONGEST_WORD characters or bytes: where nothing divides a text, a
    word is a whole paragraph. Memory is bounded whatever the texts."""

    def __init__(self, function: Callable, limit: int = 200_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, word):
        value = self.function(word)
        if len(self) < self.limit and len(word) <= LONGEST_WORD:
            self[word] = value
        return value


def signed_hash(word: bytes) -> int:
    """A 64-bit hash of a word that fits a signed integer."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >= 1 << 63 else value
