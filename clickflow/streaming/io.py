"""Stream sources and sinks: landing folders, rolling text files, labelled fan-out.

Every sink writes under a checkpoint location, so a restarted query resumes from
its last committed micro-batch without losing or repeating rows. ``foreachBatch``
writers are made idempotent by writing each batch to a folder named by its batch
id in overwrite mode: a retried batch replaces its own output and nothing else.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.text import event_text
from clickflow.sources.tables import SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str,
                   max_files_per_trigger: int | None = None,
                   file_glob: str = "*.parquet") -> DataFrame:
    """New Parquet files of ``table`` landing in ``folder`` (and its subfolders),
    read as a stream with the table's declared schema. A stream source takes a
    folder, never a single file; ``file_glob`` picks this table's files by name."""
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def finish(query: StreamingQuery, timeout_s: int = 3600) -> None:
    """Wait until a query has read everything available. A query that fails, that is
    still running after ``timeout_s``, or that dropped rows because its watermark had
    passed them, raises, so no partial output is taken for the whole."""
    if not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query still running after {timeout_s} s; its output is partial")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    dropped = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress
                  for state in progress["stateOperators"])
    if dropped:
        raise RuntimeError(f"streaming query dropped {dropped} rows that came after their window had closed")


def text_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files landing in ``folder``: ``file_name, line``.

    The stream form of an endless line feed: files replace the socket, and the
    checkpoint remembers which files were read. Lines end at a line feed only.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a table: ``file_name, line``.

    Lines end at a line feed only, so a carriage return before it stays in the
    line, as the landed line tables keep it.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").alias("line"))


def append_to_table(stream: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly once."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def rolling_text_files(events: DataFrame, path: str, checkpoint: str,
                       roll_interval: str = "15 minutes", max_records_per_file: int = 10_000_000,
                       writers: int = 4, trigger: dict | None = None) -> StreamingQuery:
    """Write every event as one UTF-8 text line into hourly folders of rolling files.

    A file closes at every micro-batch, so the trigger interval stands for the
    roll age (and idleness: no batch, no file), and ``max_records_per_file``
    stands for the size limit. Folders are named by the hour of writing time,
    ``bucket=yyyy-MM-dd--HH``. Files become visible only through the sink's
    commit log, so readers never see a half-written file, and a restart resumes
    after the last committed batch.

    A writer keeps the files of two hours open, instead of sorting its share of the
    batch by hour first: its memory does not grow with the batch.
    """
    lines = events.select(
        event_text("user_name", "url", "ts_ms").alias("value"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd--HH").alias("bucket"))
    # The sink reads this session setting at every batch.
    if events.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":
        events.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
    return (lines.repartition(writers).writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy("bucket").outputMode("append")
            .trigger(**(trigger or {"processingTime": roll_interval})).start())


def read_rolled_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines written by ``rolling_text_files``, through the sink's commit log."""
    return spark.read.option("lineSep", "\n").schema(T.StructType([T.StructField("value", T.StringType()),
                                           T.StructField("bucket", T.StringType())])
                             ).text(path).select(F.col("value").alias("line"))


def fan_out(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], path: str,
            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send one stream and results derived from it to several labelled outputs.

    Each micro-batch is persisted once, then every label's function runs on it
    and its result is written to ``path/label=<label>/batch=<id>`` in overwrite
    mode, so a retried batch rewrites exactly its own files.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for label, derive in outputs.items():
                (derive(batch).write.mode("overwrite")
                 .parquet(f"{path}/label={label}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_fan_out(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Everything one label of ``fan_out`` received, over all batches."""
    return spark.read.parquet(f"{path}/label={label}")
