"""Session settings and the shared working folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every clickflow job expects. Times are rendered in UTC, windows are
# re-planned at runtime and skewed shuffle partitions are split by AQE.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Keyed stream state can outgrow memory; RocksDB keeps it on local disk and
# checkpoints it incrementally (event-time timers require it). Changelog
# checkpointing uploads only what changed, and not tracking the total row count
# saves a read for every write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
RECOMMENDED_CONF.update(STATE_STORE_CONF)


def use_rocksdb(spark: SparkSession, required: bool = False) -> None:
    """Run stream state on RocksDB, with the settings above where none are set.

    ``required`` (stateful processors with timers) replaces another provider;
    otherwise a provider the caller chose is kept. These are session settings
    read when a query starts; a query restarted from a checkpoint must keep the
    provider it was started with.
    """
    for key, value in STATE_STORE_CONF.items():
        current = spark.conf.get(key, None)
        if current is None or (required and key.endswith("providerClass") and current != value):
            spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Raises if neither the setting nor ``SparkContext.setCheckpointDir`` names one:
    a machine-local default would not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        # spark.checkpoint.dir is a static setting; the context still takes one.
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s application.

    Operators that run Python on executors (sketches, keyed state, hooks) call
    this; the package's source is zipped once per application and handed to
    ``SparkContext.addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="clickflow-code-"), "clickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def ship_by_value(module_name: str) -> None:
    """Serialize the code of ``module_name`` with the functions and processors that
    use it, for Python runners that do not see files added with ``addPyFile``
    (the stateful stream processors)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
