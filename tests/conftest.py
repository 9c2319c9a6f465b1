import collections
import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from clickflow.session import build_session, ensure_checkpoint_dir

TABLES = ["page_views", "text_lines", "user_profiles", "profile_changes", "visits",
          "key_values", "int_feed", "topic_messages", "user_polls", "landed_files"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=8)
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def multiset(pdf: pd.DataFrame) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in pdf.itertuples(index=False))


def rows(df) -> list[tuple]:
    """Collected rows as plain tuples."""
    return [tuple(r) for r in df.collect()]
