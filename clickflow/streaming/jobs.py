"""Streaming jobs over landed tables, each a function of (spark, folder of tables).

Each job starts a Structured Streaming query that reads the landed files as a
stream, runs it until everything available is processed (``availableNow``), and
returns what it wrote, read back as a table. Checkpoints and outputs live in a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so a restarted run resumes where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.text import event_text, tokens, url_count_text
from clickflow.operators import scan
from clickflow.plans.topic_jobs import decode_utf8
from clickflow.session import use_rocksdb, work_path
from clickflow.sources.tables import read_table
from clickflow.streaming import dimension as dim
from clickflow.streaming import closing, io, keyed
from clickflow.streaming import windows as sw
from clickflow.streaming.running import global_running_stage, running_in_batches
from clickflow.streaming.versioned import VersionedBuckets, latest_values_stream

PAGE_VIEW_COLUMNS = ["ingest_seq", "view_id", "user_name", "url", "ts_ms", "received_at"]
# Columns a page view must have, in the order a missing one is reported.
REQUIRED = ["user_name", "url", "ts_ms"]


def _landed(spark: SparkSession, base: str, table: str, max_files: int | None = None,
            file_glob: str | None = None) -> DataFrame:
    """The table ``<table>.parquet`` in ``base``, one file or a folder of part files, as
    a stream; with ``file_glob``, the files in ``base`` whose names match it.

    All files there at the start form one batch unless ``max_files`` limits it: a table's
    rows may be dealt out to its files in any order."""
    if file_glob:
        return io.landing_stream(spark, base, table, max_files, file_glob=file_glob)
    return io.landing_stream(spark, f"{base}/{table}.parquet", table, max_files)


# ---------------------------------------------------------------- ingest

def split_bad_rows(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): a row is bad when user, URL or time is missing; the
    reason names the first missing column in that order."""
    reason = F.lit(None).cast("string")
    for col in reversed(REQUIRED):
        reason = F.when(F.col(col).isNull(), F.lit(f"missing {col}")).otherwise(reason)
    tagged = batch.withColumn("__reason", reason)
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, bad


def ingest_page_views(spark: SparkSession, base: str, out: str | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Land the raw page-view feed into a clean table, quarantining incomplete rows.

    Good rows are appended unchanged (replays included); bad rows go to
    ``quarantine`` with a reason. Each micro-batch writes its own folder in
    overwrite mode, so a retried batch neither loses nor repeats rows.
    """
    out = out or work_path(spark, "page_view_ingest")
    stream = _landed(spark, base, "page_views", None, file_glob).select(*PAGE_VIEW_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_bad_rows(batch)
        good.write.mode("overwrite").parquet(f"{out}/clean/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    io.finish(stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())
    return spark.read.parquet(f"{out}/clean").select(*PAGE_VIEW_COLUMNS)


INGEST_PAGE_VIEWS_SQL = """
SELECT ingest_seq, view_id, user_name, url, ts_ms, received_at FROM page_views
WHERE user_name IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
"""


# ---------------------------------------------------------------- files

def page_views_to_rolling_files(spark: SparkSession, base: str, out: str | None = None,
                                file_glob: str | None = None) -> DataFrame:
    """Write every page view as one text line to rolling files, then read them back."""
    out = out or work_path(spark, "events_to_rolling_files")
    stream = _landed(spark, base, "page_views", None, file_glob).select("user_name", "url", "ts_ms")
    io.finish(io.rolling_text_files(stream, f"{out}/files", f"{out}/_checkpoint",
                                  trigger={"availableNow": True}))
    return io.read_rolled_lines(spark, f"{out}/files")


ROLLING_FILE_LINES_SQL = """
SELECT 'Event{user=' || coalesce(user_name, 'null') || ', url=' || coalesce(url, 'null')
       || ', timestamp=' || coalesce(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.')
       || CASE WHEN ts_ms % 1000 = 0 THEN '0'
               ELSE rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') END, 'null')
       || '}' AS line
FROM page_views
"""


# ---------------------------------------------------------------- words

def spread_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, pos, word`` of every token. A landed file is often one task; its lines are
    dealt out to all cores before they are split."""
    dealt = lines.select("line_id", "line").repartition(lines.sparkSession.sparkContext.defaultParallelism)
    return dealt.select("line_id", F.posexplode(tokens("line")).alias("pos", "word"))


def stream_word_counts(spark: SparkSession, base: str, out: str | None = None,
                       max_files_per_trigger: int = 1, file_glob: str | None = None) -> DataFrame:
    """Running word counts over landed lines read as a stream, restartable.

    One ``(word, n)`` row per token, ``n`` the word's count so far. Each
    micro-batch runs as a table seeded with the word counts the batches before
    left (a bucketed, versioned state table), so restarts neither lose nor
    repeat lines and a frequent word is split like any other.
    """
    out = out or work_path(spark, "stream_word_count")
    lines = _landed(spark, base, "text_lines", max_files_per_trigger, file_glob)
    toks = spread_tokens(lines)
    io.finish(running_in_batches(toks, ["word"], ["line_id", "pos"], [scan.count("n")],
                               f"{out}/counts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/counts/rows").select("word", "n")


# ---------------------------------------------------------------- fan-out

def page_view_fan_out(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The page-view stream sent to three labelled outputs per batch (the raw events,
    their text form and views per URL), and the topic's messages as text to a fourth.
    Returns ``label, rows``: what each output holds, views of a URL added up over
    all batches."""
    out = out or work_path(spark, "fan_out")
    stream = _landed(spark, base, "page_views").select(*PAGE_VIEW_COLUMNS)
    outputs = {
        "events": lambda b: b,
        "text": lambda b: b.select(event_text("user_name", "url", "ts_ms").alias("line")),
        "url_views": lambda b: b.groupBy("url").agg(F.count(F.lit(1)).alias("views")),
    }
    messages = _landed(spark, base, "topic_messages")
    as_text = {"topic": lambda b: b.select("topic_partition", "msg_offset", decode_utf8("msg_value").alias("value"))}
    io.finish(io.fan_out(stream, outputs, f"{out}/outputs", f"{out}/_checkpoint"))
    io.finish(io.fan_out(messages, as_text, f"{out}/outputs", f"{out}/_checkpoint_topic"))
    received = {label: io.read_fan_out(spark, f"{out}/outputs", label) for label in outputs | as_text}
    received["url_views"] = received["url_views"].groupBy("url").agg(F.sum("views").alias("views"))
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("label"), "rows")
              for label, rows in received.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- keyed timers

def keyed_top_url_reports(spark: SparkSession, base: str, out: str | None = None,
                          size_ms: int = 3_600_000, slide_ms: int = 1_800_000) -> DataFrame:
    """Top-two URL reports per hour-long window sliding by 30 minutes, from keyed state,
    counting every page view.

    The counts are keyed by window end, buffered in list state and, when the
    watermark passes the window end, sorted, reported and cleared. All files landed
    by the start form one batch, so their order does not matter; the end of the
    input closes the last windows. The per-key logic runs in Python once per window
    end, so long windows keep the key count low.
    """
    out = out or work_path(spark, "keyed_process")

    def start(end: DataFrame) -> StreamingQuery:
        views = _landed(spark, base, "page_views").unionByName(end, allowMissingColumns=True)
        counts = sw.windowed_counts(views, "ts_ms", "url", size_ms, slide_ms, 0)
        return io.append_to_table(keyed.top_n_reports(counts, 2), f"{out}/reports", f"{out}/_checkpoint")

    closing.run_to_end(spark, out, closing.EVENT_SCHEMA, closing.LAST_EVENT, start)
    return spark.read.parquet(f"{out}/reports")


def on_time_url_reports(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                        size_ms: int = 3_600_000, slide_ms: int = 1_800_000) -> DataFrame:
    """The printed report of the two most viewed URLs of every hour-long window sliding by
    30 minutes, with zero allowed disorder: a view counts in the windows that no earlier
    view, by ``ingest_seq``, had closed.

    Counts wait in state keyed by window end. A timer at the end reports them once and
    clears them; the end of the input closes the last windows. Late views are kept in
    ``late``. ``max_files`` splits the input into batches, for files that land in order.
    """
    out = out or work_path(spark, "url_reports")
    views = _landed(spark, base, "page_views", max_files).select("ingest_seq", "url", "ts_ms")
    counts = closing.window_counts_on_time(views, "ingest_seq", "ts_ms", "url", size_ms, slide_ms, out)
    closing.run_to_end(spark, out, closing.COUNT_SCHEMA, closing.LAST_COUNT, lambda end: io.append_to_table(
        keyed.top_n_reports(counts(end), 2), f"{out}/reports", f"{out}/_checkpoint_reports"))
    return spark.read.parquet(f"{out}/reports")


def stream_late_pairs(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                      size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """The (page view, window) pairs that come after their 10-second window has closed, set
    aside from a stream with zero allowed disorder. The pairs that are in time go to the
    main output, ``on_time``. ``max_files`` is as in ``on_time_url_reports``."""
    out = out or work_path(spark, "late_pairs")
    views = _landed(spark, base, "page_views", max_files).select("ingest_seq", "view_id", "url", "ts_ms")
    as_is = lambda pairs: pairs.select(*views.columns, "window_start", "window_end", "watermark_ms")
    io.finish(closing.split_late(views, "ingest_seq", "ts_ms", size_ms, slide_ms, out, as_is, as_is))
    return closing.read_split(spark, out, "late")


def _url_view_record(url, start, end, values):
    return [url.alias("url"), values[0].alias("view_count"), start.alias("window_start"),
            end.alias("window_end"),
            url_count_text(url, values[0], start, end).alias("line")]


def url_views_by_window_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Views per URL and 10-second window sliding by 5 s, through a caller-given
    incremental aggregate (a count) and a finisher that builds the record."""
    views = read_table(spark, base, "page_views", "url", "ts_ms")
    return keyed.window_aggregate(views, "url", "ts_ms", 10_000, 5_000,
                                  [F.count(F.lit(1))], _url_view_record)


def stream_running_word_counts(spark: SparkSession, base: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """For every token of the landed lines, read as a stream that stops at the end
    of the files, the word's count so far in (line_id, pos) order.

    All files landed by the start form one batch, so the order holds across files
    whatever order they landed in. ``max_files_per_trigger`` splits them into
    batches, for files that land in line order."""
    out = out or work_path(spark, "bounded_stream_word_count")
    lines = _landed(spark, base, "text_lines", max_files_per_trigger)
    toks = spread_tokens(lines)
    io.finish(running_in_batches(toks, ["word"], ["line_id", "pos"], [scan.count("n")],
                               f"{out}/counts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/counts/rows").select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word", "n")


# ---------------------------------------------------------------- user table

def upsert_profile_changes(spark: SparkSession, base: str, out: str | None = None,
                           buckets: int = 16) -> DataFrame:
    """The user table with the change feed merged in, one micro-batch at a time.

    The table starts as the landed user table; each micro-batch of the change
    stream is merged by ``user_id`` into the buckets it touches. Returns the
    table's final state.
    """
    out = out or work_path(spark, "profile_change_upsert")
    table = dim.UpsertTable(spark, f"{out}/table", buckets)
    if not table.exists():
        table.initialize(read_table(spark, base, "user_profiles",
                                    "user_id", "user_name", "user_sex", "user_age"))
    changes = _landed(spark, base, "profile_changes")
    io.finish(dim.upsert_stream(changes, table, f"{out}/_checkpoint"))
    return table.read().select("user_id", "user_name", "user_sex", "user_age")


def poll_user_table(spark: SparkSession, base: str, out: str | None = None,
                    interval: str = "5 seconds", polls: int = 2) -> DataFrame:
    """Snapshots of the user table re-read every ``interval``; ``poll`` numbers them.

    Each snapshot is the whole table as read at that moment (here its landed
    copy; ``sources.jdbc.read_user_table`` reads the database itself), with a
    missing age read as 0.
    """
    from clickflow.plans.enrich_jobs import user_snapshot

    out = out or work_path(spark, "user_info_poll")

    def read_snapshot(session: SparkSession) -> DataFrame:
        return user_snapshot(read_table(session, base, "user_profiles",
                                        "user_id", "user_name", "user_sex", "user_age"))

    dim.poll_snapshots(spark, read_snapshot, f"{out}/snapshots", f"{out}/_checkpoint",
                       interval=interval, polls=polls)
    return spark.read.parquet(f"{out}/snapshots").select(
        "poll", "user_id", "user_name", "user_sex", "user_age")


# ---------------------------------------------------------------- windowed top-N

def stream_sliding_top_urls(spark: SparkSession, base: str, out: str | None = None,
                            max_files: int | None = None, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Top two URLs per sliding event-time window, as a stream with zero allowed disorder.

    One query prints the raw events to a labelled output (``events``). Another counts per
    window and URL the views that are in time, and ranks and reports each window once when
    it closes (``top``, ``report``); the end of the input closes the last ones. Late views
    are kept in ``late``. ``max_files`` is as in ``on_time_url_reports``.
    """
    out = out or work_path(spark, "sliding_top_urls_stream")
    views = _landed(spark, base, "page_views", max_files)
    raw = io.append_to_table(views.select(*PAGE_VIEW_COLUMNS), f"{out}/events",
                             f"{out}/_checkpoint_events")
    counts = closing.window_counts_on_time(views.select("ingest_seq", "url", "ts_ms"), "ingest_seq", "ts_ms", "url",
                                           size_ms, slide_ms, out)
    io.finish(raw)
    closing.run_to_end(spark, out, closing.COUNT_SCHEMA, closing.LAST_COUNT, lambda end: sw.rank_batches(
        counts(end).drop("end_time"), "url", 2, out, f"{out}/_checkpoint_top"))
    return spark.read.parquet(f"{out}/top").select("window_start", "window_end", "rank", "url",
                                                   "view_count")


def stream_topic_top_urls(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Top two URLs per hour-long window sliding by 30 minutes, from the topic as a stream.

    Records that do not parse go to ``quarantine`` with partition, offset, raw
    bytes and a reason; parsed clicks are counted per window, and each window is
    ranked once when the watermark closes it, the last ones at the end of the
    input. All messages there at the start form one batch, in any order.
    """
    from clickflow.plans.topic_jobs import split_parsed

    out = out or work_path(spark, "topic_top_urls_stream")
    clicks, bad = split_parsed(_landed(spark, base, "topic_messages"))
    io.finish(io.append_to_table(bad, f"{out}/quarantine", f"{out}/_checkpoint_quarantine"))

    def start(end: DataFrame) -> StreamingQuery:
        counts = sw.windowed_counts(clicks.unionByName(end, allowMissingColumns=True), "ts_ms", "url",
                                    3_600_000, 1_800_000, 0).drop("end_time")
        return sw.rank_batches(counts, "url", 2, out, f"{out}/_checkpoint_top")

    closing.run_to_end(spark, out, closing.EVENT_SCHEMA, closing.LAST_EVENT, start)
    return spark.read.parquet(f"{out}/top").select("window_start", "window_end", "rank", "url",
                                                   "view_count")


# ---------------------------------------------------------------- arrival windows

def arrival_window_counts(lines: DataFrame, arrival: str = "received_at",
                          window: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of arrival time, each window emitted once,
    when the watermark on ``arrival`` (zero delay) passes its end."""
    use_rocksdb(lines.sparkSession)
    toks = lines.select(arrival, F.explode(tokens("line")).alias("word"))
    timed = toks.withWatermark(arrival, "0 seconds")
    counts = timed.groupBy(F.window(arrival, window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "word", "n")


def stream_arrival_window_word_counts(spark: SparkSession, base: str,
                                      out: str | None = None) -> DataFrame:
    """Word counts per 5-second arrival window over the landed lines read as a
    stream, each window emitted once when it ends, the last ones at the end of the
    input. All files landed by the start form one batch, so their order does not matter."""
    out = out or work_path(spark, "processing_time_word_count")

    def start(end: DataFrame) -> StreamingQuery:
        lines = _landed(spark, base, "text_lines").select("received_at", "line").unionByName(
            end.select(F.timestamp_millis("ts_ms").alias("received_at"), F.lit("").alias("line")))
        return io.append_to_table(arrival_window_counts(lines), f"{out}/counts", f"{out}/_checkpoint")

    closing.run_to_end(spark, out, closing.EVENT_SCHEMA, closing.LAST_EVENT, start)
    return spark.read.parquet(f"{out}/counts")


def page_view_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Page views that ingest sets aside, each with the first missing column as reason."""
    views = read_table(spark, base, "page_views", *PAGE_VIEW_COLUMNS)
    return split_bad_rows(views)[1]


PAGE_VIEW_QUARANTINE_SQL = """
SELECT ingest_seq, view_id, user_name, url, ts_ms, received_at,
       CASE WHEN user_name IS NULL THEN 'missing user_name'
            WHEN url IS NULL THEN 'missing url' ELSE 'missing ts_ms' END AS reason
FROM page_views WHERE user_name IS NULL OR url IS NULL OR ts_ms IS NULL
"""


# ---------------------------------------------------------------- keyed running state

def stream_url_view_counts(spark: SparkSession, base: str, out: str | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """For every page view read as a stream, the views of its URL so far.

    The count per URL lives in a bucketed, versioned state table and never
    expires; rows of one micro-batch are taken in ``ingest_seq`` order. The raw events also go, per
    batch, to a second labelled output (``events``).
    """
    out = out or work_path(spark, "per_url_state_count_stream")
    views = _landed(spark, base, "page_views", None, file_glob)
    raw = io.append_to_table(views.select(*PAGE_VIEW_COLUMNS), f"{out}/events",
                             f"{out}/_checkpoint_events")
    counts = running_in_batches(views.select("ingest_seq", "url"), ["url"], ["ingest_seq"],
                                [scan.count("n")], f"{out}/counts", f"{out}/_checkpoint_counts")
    io.finish(raw)
    io.finish(counts)
    return spark.read.parquet(f"{out}/counts/rows").select("ingest_seq", "url", "n")


def stream_user_click_counts(spark: SparkSession, base: str, out: str | None = None,
                             file_glob: str | None = None) -> DataFrame:
    """For every page view read as a stream, its user's clicks so far and first event.

    One row per view. Count and first event carry over from batch to batch and across
    restarts; views are taken in ``ingest_seq`` order within a batch."""
    out = out or work_path(spark, "user_click_counts_stream")
    views = _landed(spark, base, "page_views", None, file_glob).select("ingest_seq", "user_name", "url", "ts_ms")
    io.finish(running_in_batches(views, ["user_name"], ["ingest_seq"], [
        scan.count("n"), scan.first("url", "first_url"), scan.first("ts_ms", "first_ts_ms")],
        f"{out}/clicks", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/clicks/rows").select("ingest_seq", "user_name", "n", "first_url", "first_ts_ms")


# ---------------------------------------------------------------- latest totals

def stream_totals(spark: SparkSession, base: str, key: str, out: str | None = None,
                  file_glob: str | None = None) -> DataFrame:
    """Current page views per ``key``, kept up to date as page views stream in.

    A streaming ``groupBy(key).count()`` in update mode; each micro-batch's
    changed counts replace the old ones in a bucketed, versioned result table,
    whose final state is returned.
    """
    out = out or work_path(spark, f"{key}_totals_stream")
    views = _landed(spark, base, "page_views", None, file_glob)
    totals = views.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    store = VersionedBuckets(spark, f"{out}/totals", [key])
    io.finish(latest_values_stream(totals, store, f"{out}/_checkpoint"))
    return store.read(store.state(2**62)).select(key, "n")


def stream_user_click_totals(spark: SparkSession, base: str, out: str | None = None,
                             file_glob: str | None = None) -> DataFrame:
    """Current clicks per user, kept up to date as page views stream in."""
    return stream_totals(spark, base, "user_name", out, file_glob)


def stream_url_view_totals(spark: SparkSession, base: str, out: str | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """Current views per URL, kept up to date as page views stream in."""
    return stream_totals(spark, base, "url", out, file_glob)


def stream_latest_profiles(spark: SparkSession, base: str, out: str | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """The latest sex and age per user, kept current while changes stream in.

    Spark's state holds each user's change with the greatest ``change_id``; the users that
    a batch changed are merged into the result table, whose final state is returned."""
    out = out or work_path(spark, "latest_profiles_stream")
    values = ["user_sex", "user_age", "changed_ms", "change_id"]
    latest = _landed(spark, base, "profile_changes", None, file_glob).groupBy("user_id").agg(
        F.max_by(F.struct(*values), "change_id").alias("latest")).select(
        "user_id", *[F.col("latest")[c].alias(c) for c in values])
    store = VersionedBuckets(spark, f"{out}/profiles", ["user_id"])
    io.finish(latest_values_stream(latest, store, f"{out}/_checkpoint"))
    return store.read(store.state(2**62)).select("user_id", *values)


# ---------------------------------------------------------------- running state streams

PAIR_AGGS = [scan.total("pair_value", "running_sum"), scan.maximum("pair_value", "running_max"),
             scan.minimum("pair_value", "running_min"), scan.first("tag", "first_tag"),
             scan.min_by("pair_value", ["pair_id", "pair_value", "tag"], "lo"),
             scan.max_by("pair_value", ["pair_id", "pair_value", "tag"], "hi")]


def stream_pair_running(spark: SparkSession, base: str, out: str | None = None,
                        file_glob: str | None = None) -> DataFrame:
    """For every keyed pair read as a stream, its key's running sum, maximum and
    minimum, first tag, and the pairs holding the smallest and largest value so
    far; per-key state carries across micro-batches and restarts."""
    out = out or work_path(spark, "keyed_pairs_stream")
    pairs = _landed(spark, base, "key_values", None, file_glob)
    io.finish(running_in_batches(pairs, ["pair_key"], ["pair_id"], PAIR_AGGS, f"{out}/running",
                               f"{out}/_checkpoint"))
    rows = spark.read.parquet(f"{out}/running/rows")
    return rows.select("pair_id", "pair_key", "running_sum", "running_max", "running_min",
                       "first_tag", F.col("lo_pair_id").alias("min_pair_id"),
                       F.col("lo_pair_value").alias("min_value"), F.col("lo_tag").alias("min_tag"),
                       F.col("hi_pair_id").alias("max_pair_id"),
                       F.col("hi_pair_value").alias("max_value"), F.col("hi_tag").alias("max_tag"))


PAIR_RUNNING_SQL = """
SELECT pair_id, pair_key, CAST(sum(pair_value) OVER w AS BIGINT) AS running_sum,
       max(pair_value) OVER w AS running_max, min(pair_value) OVER w AS running_min,
       first(tag) OVER w AS first_tag,
       lo.pair_id AS min_pair_id, lo.pair_value AS min_value, lo.tag AS min_tag,
       hi.pair_id AS max_pair_id, hi.pair_value AS max_value, hi.tag AS max_tag
FROM (SELECT *,
        arg_min({'pair_id': pair_id, 'pair_value': pair_value, 'tag': tag}, (pair_value, pair_id))
          FILTER (WHERE pair_value IS NOT NULL) OVER w AS lo,
        arg_min({'pair_id': pair_id, 'pair_value': pair_value, 'tag': tag},
                (-CAST(pair_value AS BIGINT), pair_id))
          FILTER (WHERE pair_value IS NOT NULL) OVER w AS hi
      FROM key_values
      WINDOW w AS (PARTITION BY pair_key ORDER BY pair_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WINDOW w AS (PARTITION BY pair_key ORDER BY pair_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def stream_top_user_counts(spark: SparkSession, base: str, out: str | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """For every page view read as a stream, the highest per-user count so far over
    all users, with the first user seen and the leader.

    Each micro-batch counts per user (state per user) and then takes the running
    maximum over all rows (a one-row state), both seeded by the batch before and
    stored per batch version, so a retried batch gets the same carry.
    """
    out = out or work_path(spark, "top_user_counts_stream")
    views = _landed(spark, base, "page_views", None, file_glob).select("ingest_seq", "user_name")
    overall = global_running_stage(
        f"{out}/overall", ["ingest_seq", "user_count"],
        [scan.maximum("user_count", "max_count"), scan.first("user_name", "first_user"),
         scan.max_by("user_count", ["user_name"], "leader")])
    io.finish(running_in_batches(views, ["user_name"], ["ingest_seq"], [scan.count("user_count")],
                               f"{out}/running", f"{out}/_checkpoint", then=overall))
    rows = spark.read.parquet(f"{out}/running/rows")
    return rows.select("ingest_seq", "user_name", "user_count", "max_count", "first_user",
                       F.col("leader_user_name").alias("leader"))


def stream_visits_with_user_table(spark: SparkSession, base: str, out: str | None = None
                                  ) -> DataFrame:
    """Visits read as a stream, each micro-batch enriched from a fresh read of the
    user table (its landed copy here; ``sources.jdbc.read_user_table`` in a
    deployment), unknown users getting an empty sex and age 0."""
    from clickflow.plans.enrich_jobs import DEFAULTS, DIM_VALUES, user_snapshot
    from clickflow.operators.enrich import lookup_latest

    out = out or work_path(spark, "enrich_from_user_table_stream")
    visits = _landed(spark, base, "visits").select("visit_id", "user_id", "user_name", "ts_ms")

    def read_users(session: SparkSession) -> DataFrame:
        return read_table(session, base, "user_profiles",
                          "user_id", "user_name", "user_sex", "user_age")

    def enrich(batch: DataFrame, users: DataFrame) -> DataFrame:
        return lookup_latest(batch, user_snapshot(users), "user_id", DIM_VALUES, DEFAULTS,
                             row_bound=users.count()).select(
            "visit_id", "user_id", "user_name", *DIM_VALUES)

    io.finish(dim.enrich_with_fresh_table(visits, read_users, enrich, f"{out}/enriched",
                                        f"{out}/_checkpoint", interval=None))
    return spark.read.parquet(f"{out}/enriched").select(
        "visit_id", "user_id", "user_name", *DIM_VALUES)


# ---------------------------------------------------------------- enrichment in event time

def stream_enriched_visits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every visit once, with its user's sex and age as known at its time or, failing that,
    5 seconds later, from the change feed read as a stream beside the visits.

    All files landed by the start form one batch, so no change is read too late for its
    visits; the end of the input answers the last visits."""
    from clickflow.streaming.enrich import enrich_stream

    out = out or work_path(spark, "enriched_visits_stream")

    def start(end: DataFrame) -> StreamingQuery:
        visits, changes = _landed(spark, base, "visits"), _landed(spark, base, "profile_changes")
        return io.append_to_table(enrich_stream(visits, changes.unionByName(end, allowMissingColumns=True)),
                                  f"{out}/visits", f"{out}/_checkpoint")

    closing.run_to_end(spark, out, "user_id string, changed_ms long, change_id long", ("~end", closing.END_MS, 0), start)
    return spark.read.parquet(f"{out}/visits").select(
        "visit_id", "user_id", "user_name", "user_sex", "user_age", "deferred")


def stream_deferred_visits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The visits of ``stream_enriched_visits`` whose user was not known at their time."""
    from clickflow.streaming.enrich import only_deferred

    out = out or work_path(spark, "deferred_visits_stream")
    stream_enriched_visits(spark, base, out)
    return only_deferred(spark.read.parquet(f"{out}/visits"))


# ---------------------------------------------------------------- corrections

def late_view_corrections(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                          size_ms: int = 3_600_000, slide_ms: int = 1_800_000) -> DataFrame:
    """Views per hour-long window and URL as published when the window closed, and as
    corrected by the views that came late; only what changed is returned.

    The stream writes timely counts to ``on_time`` and late ones to ``late``. Their sum
    replaces the published table in ``corrected``. ``max_files`` splits the input into
    batches, for files that land in order."""
    out = out or work_path(spark, "late_view_corrections")
    views = _landed(spark, base, "page_views", max_files).select("ingest_seq", "url", "ts_ms")
    keys = ["window_start", "window_end", "url"]
    count = lambda pairs: pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    io.finish(closing.split_late(views, "ingest_seq", "ts_ms", size_ms, slide_ms, out, count, count))
    timely, late = (closing.read_split(spark, out, label) for label in ("on_time", "late"))
    none = F.lit(0).cast("long")
    both = timely.withColumn("late", none).unionByName(late.select(*keys, none.alias("n"), F.col("n").alias("late")))
    (both.groupBy(*keys).agg(F.sum("n").alias("published_count"), (F.sum("n") + F.sum("late")).alias("corrected_count"))
     .write.mode("overwrite").parquet(f"{out}/corrected"))
    return spark.read.parquet(f"{out}/corrected").where(F.col("corrected_count") > F.col("published_count"))


LATE_VIEW_CORRECTIONS_SQL = """
WITH m AS (SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY ingest_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM page_views WHERE ts_ms IS NOT NULL),
     p AS (SELECT *, ts_ms - (ts_ms % 1800000 + 1800000) % 1800000 - i * 1800000 AS window_start FROM m, range(0, 2) AS r(i))
SELECT window_start, window_start + 3600000 AS window_end, url,
       count(*) FILTER (WHERE seen IS NULL OR seen < window_start + 3600000) AS published_count, count(*) AS corrected_count
FROM p GROUP BY ALL HAVING corrected_count > published_count
"""
