"""clickflow: click-stream and keyed-stream analytics on Spark.

Plain functions from DataFrame to DataFrame that compose with ``df.transform``:
word counts, per-record running aggregates, sliding event-time windows with
watermarks and top-N, enrichment from a changing dimension, custom partitioning,
and text, JDBC and Kafka connections. Every function declares its plan with the
DataFrame API and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
