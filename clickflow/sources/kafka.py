"""The message topic ``clicks`` through Spark's Kafka connector.

``read_topic`` subscribes and maps the connector's columns to this library's
record frame (``topic_partition, msg_offset, msg_key, msg_value, msg_ts, topic``);
offsets live in the query's checkpoint, and with no stored position the stream
starts at the latest offset. ``write_topic`` publishes a frame with ``msg_key``
and ``msg_value`` columns. The connector jar (``spark-sql-kafka-0-10``) must be
on the classpath; ``kafka_available`` tells whether it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_available(spark: SparkSession) -> bool:
    """Whether the Kafka data source can be loaded in this session."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def from_kafka_frame(raw: DataFrame) -> DataFrame:
    """Connector columns (``key, value, topic, partition, offset, timestamp``) as records."""
    return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                      F.col("offset").cast("bigint").alias("msg_offset"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.col("timestamp").alias("msg_ts"), F.col("topic"))


def to_kafka_frame(records: DataFrame) -> DataFrame:
    """Records (``msg_key``, ``msg_value``) as the connector's ``key, value``."""
    return records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "clicks",
               starting_offsets: str = "latest", options: dict[str, str] | None = None
               ) -> DataFrame:
    """Records of ``topic`` as a stream; the caller supplies all broker settings."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_kafka_frame(reader.load())


def write_topic(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                topic: str = "clicks", options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a record stream to ``topic``; the checkpoint tracks what was sent, so
    a restart resends at most the last unfinished batch and loses nothing."""
    writer = (to_kafka_frame(records).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
