"""Word jobs over landed text lines: tokens, final counts, running counts, windows.

Tokens are split on the space U+0020 only, with the JDK's rule for empty tokens
(see ``functions.text.tokens``). Counting uses ``groupBy`` with map-side partial
aggregation, so the hot word costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import tokens
from clickflow.operators import heavy_hitters as hh
from clickflow.operators import scan
from clickflow.plans.topic_jobs import decode_utf8
from clickflow.session import work_path
from clickflow.sources.tables import read_table


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(line)).alias("pos", "word"))


def count_words(words: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Final occurrences per word."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(n))


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line split into its tokens, with position."""
    return tokenize(read_table(spark, base, "text_lines", "line_id", "line"))


# Tokens of a line in SQL: the JDK split on one space, trailing empties dropped.
_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
), tok AS (
  SELECT line_id, CAST(p.i - 1 AS INTEGER) AS pos, toks[p.i] AS word
  FROM t, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) AS p
)
"""

LINE_TOKENS_SQL = _TOKENS_SQL + "SELECT line_id, pos, word FROM tok"


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final number of occurrences of each word over all landed lines."""
    return count_words(line_tokens(spark, base))


WORD_TOTALS_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM tok GROUP BY ALL"


def running_word_counts(spark: SparkSession, base: str,
                        bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """For every token in (line_id, pos) order, its word's occurrences so far."""
    toks = line_tokens(spark, base)
    out = scan.running(toks, ["word"], ["line_id", "pos"], [scan.count("n")],
                       bucket_rows=bucket_rows)
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "n")


RUNNING_WORD_COUNTS_SQL = _TOKENS_SQL + """
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tok
"""


def word_count_sequence(spark: SparkSession, base: str,
                        bucket_rows: int = scan.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The (word, n) pairs a running word count emits, one per token."""
    return running_word_counts(spark, base, bucket_rows).select("word", "n")


WORD_COUNT_SEQUENCE_SQL = _TOKENS_SQL + """
SELECT word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM tok
"""


def arrival_window_word_counts(spark: SparkSession, base: str,
                               window: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of arrival time (``received_at``)."""
    lines = read_table(spark, base, "text_lines", "received_at", "line")
    toks = lines.select("received_at", F.explode(tokens("line")).alias("word"))
    return (toks.groupBy(F.window("received_at", window).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


ARRIVAL_WINDOW_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT epoch_us(received_at) // 5000000 * 5000000 AS ws,
         unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       word, count(*) AS n
FROM t GROUP BY ALL
"""


def frequent_words(spark: SparkSession, base: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, with estimates within 0.01%.

    A bounded summary per task replaces exact counting, so the shuffle carries a
    fixed number of rows per task however large the vocabulary grows.
    """
    toks = line_tokens(spark, base).select("word")
    return hh.heavy_hitters(toks, "word", min_share=0.001, max_error=0.0001)


# ---------------------------------------------------------------- whole files

def file_lines(files: DataFrame, content: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines of text files held as bytes: the ``keep`` columns and ``line``.

    Bytes are read as UTF-8, each maximal ill-formed part as one U+FFFD. Lines end at a line
    feed; one carriage return before it, or before the end of the file, is dropped. Nothing
    follows the last line feed, so an empty file has no lines."""
    parts = F.split(decode_utf8(content), "\n", -1)
    lines = files.select(*keep, F.posexplode(F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1))
                                             .otherwise(parts)).alias("line_index", "line"))
    return lines.select(*keep, F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, length(line) - 1)"))
                        .otherwise(F.col("line")).alias("line"))


def landed_file_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Occurrences of each word over all landed text files, written to a result table at
    ``out`` (by default a new folder among the session's work files) and read from it."""
    out = out or work_path(spark, "file_word_counts")
    lines = file_lines(read_table(spark, base, "landed_files", "content"), "content")
    count_words(lines.select(F.explode(tokens("line")).alias("word"))).write.parquet(out)
    return spark.read.parquet(out)


def file_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Each word of each landed text file with its occurrences ``n`` and ``score``: n times
    the log of how many files there are for each file that has the word.

    Where a file landed twice, the later line counts."""
    landed = read_table(spark, base, "text_lines", "file_name", "line_no", "line_id", "line")
    lines = landed.groupBy("file_name", "line_no").agg(F.max_by("line", "line_id").alias("line"))
    words = lines.select("file_name", F.explode(tokens("line")).alias("word")).groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("n"))
    files = landed.select("file_name").distinct().agg(F.count(F.lit(1)).alias("files"))
    having = words.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    # A word that all files have is a hot key here; adaptive execution splits it.
    return words.join(having, "word").join(F.broadcast(files)).select(
        "file_name", "word", "n", (F.col("n") * F.log(F.col("files") / F.col("having"))).alias("score"))


FILE_KEYWORDS_SQL = """
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line FROM text_lines ORDER BY file_name, line_no, line_id DESC),
     w AS (SELECT file_name, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l),
     c AS (SELECT file_name, word, count(*) AS n FROM w GROUP BY ALL),
     d AS (SELECT word, count(*) AS having_word FROM c GROUP BY word)
SELECT file_name, word, n, n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / having_word) AS score
FROM c JOIN d USING (word)
"""
