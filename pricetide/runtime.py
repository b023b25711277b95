"""Spark runtime helpers for sessions, shared scratch space, partitioning and concurrency."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 6
PARTITIONS_PER_LARGE_TASK = 5

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Pickle the few functions that run in Python workers by value, so executors need
# numpy, pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results with any other session."""
    builder = SparkSession.builder.appName("pricetide").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and ensure a checkpoint directory is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary folder when none is set.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pricetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a compute-heavy stage on small data.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce these into a few
    long tasks. It respects an explicit partition count only if that count differs from the
    default; otherwise an earlier shuffle on the same keys is reused and still coalesced.
    """
    spark = rows.sparkSession
    default_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(2 * spark.sparkContext.defaultParallelism, default_count + 1), *keys
    )


def repartition_for_large_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition like ``repartition_across_cores``, for stages with high per-task overhead.

    The partition count is sized to run full waves of tasks across the cores, and still scales
    with ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    default_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    count = cores * max(2, math.ceil(default_count / PARTITIONS_PER_LARGE_TASK / cores))
    return rows.repartition(count - 1 if count == default_count else count, *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Actions inherit the caller's job group and context, including any open store transaction.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]
