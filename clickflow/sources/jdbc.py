"""Reading the user table over JDBC, in parallel key ranges.

The caller supplies every connection setting (URL, driver, credentials); nothing
is hard-coded. A numeric key is split with Spark's column partitioning
(``partitionColumn``, bounds, ``numPartitions``); a text key such as ``user_id``
is split into explicit ranges, one ``WHERE`` predicate per partition, so every
executor reads its own slice of the table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of the user table as the database stores them, and ours.
USER_TABLE_COLUMNS = {"userId": "user_id", "userName": "user_name",
                      "userSex": "user_sex", "userAge": "user_age"}


def key_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """``WHERE`` clauses covering every value of ``column`` (nulls included) once:
    ``< b0``, ``[b0, b1)``, ..., ``>= bn``."""
    def q(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"
    preds, low = [], None
    for b in boundaries:
        preds.append(f"{column} < {q(b)}" if low is None
                     else f"{column} >= {q(low)} AND {column} < {q(b)}")
        low = b
    preds.append(f"{column} >= {q(low)}" if low is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              columns: Sequence[str] | None = None, predicates: Sequence[str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table read over JDBC, split by ``predicates`` or by a numeric column."""
    source = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) AS t"
    if predicates:
        return spark.read.jdbc(url, source, predicates=list(predicates), properties=properties)
    if partition_column:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, source, properties=properties)


def read_user_table(spark: SparkSession, url: str, properties: dict[str, str],
                    table: str = "user_info", key_boundaries: Sequence[str] = ()) -> DataFrame:
    """The user table as ``user_id, user_name, user_sex, user_age``, read in the
    key ranges that ``key_boundaries`` cut."""
    preds = key_range_predicates("userId", key_boundaries) if key_boundaries else None
    raw = read_jdbc(spark, url, table, properties, list(USER_TABLE_COLUMNS), predicates=preds)
    return raw.select(*[F.col(src).alias(dst) for src, dst in USER_TABLE_COLUMNS.items()])
