"""Session construction and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach. On a cluster that is
the folder named by ``spark.checkpoint.dir``; the library reads it from the session and only sets
one itself when the session has none and runs in local mode (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

_RUNS = threading.Lock()
_last_run = 0

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "panelspark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``shuffle_partitions`` should be sized so one shuffle partition stays within a few hundred MB
    at the target data size; AQE coalesces partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set and
    the session is local, a fresh temporary folder is created and registered; on a cluster an
    unset folder is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="panelspark-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Root under which published tables are written.

    ``spark.panelspark.output.dir`` overrides the default ``<shared_dir>/panelspark-tables``.
    """
    configured = spark.conf.get("spark.panelspark.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/panelspark-tables"


def run_id() -> str:
    """A unique name for one run's output folder; names sort in the order in which a process makes them."""
    global _last_run
    with _RUNS:
        _last_run = max(time.time_ns(), _last_run + 1)
        now = _last_run
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
