"""Spark session setup, shared scratch storage, and helpers for materializing intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.errors import StudyError
from wardlens.sources.files import Location

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_LOCAL_ROWS = 50_000
MAX_BROADCAST_ROWS = 250_000
MAX_CONCURRENT_JOBS = 10
MAX_TASK_ROWS = 500_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression would dominate the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which projections over dozens of features would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_PROCESS_SCRATCH_NAME = f"scratch-{uuid.uuid4().hex}"


def build_session(
    app_name: str = "wardlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Values from ``spark-submit`` or ``settings`` override :data:`SQL_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise StudyError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return spark.sparkContext.getCheckpointDir()


def get_process_folder(spark: SparkSession) -> Location:
    """Get or create this process's scratch folder in shared storage. It is deleted on exit."""
    process_folder = Location(spark, get_shared_folder(spark)) / _PROCESS_SCRATCH_NAME
    process_folder.create_temporary()
    return process_folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under :func:`get_process_folder`."""
    return f"{get_process_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table. Unlike a checkpoint, it is compressed and has size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if it has at most ``max_rows`` rows."""
    stored_df = store(df)
    return F.broadcast(stored_df) if stored_df.count() <= max_rows else stored_df


def materialize_summary(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize a summary table.

    A result of at most ``max_rows`` rows is collected into a local relation, whose exact size lets Spark
    broadcast it in joins. A larger result is checkpointed and stays distributed.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


def create_local_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of known size via Arrow. Python workers would re-read a plain list on every use."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and averages at most :data:`MAX_TASK_ROWS` rows per task.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that narrow, repetitive rows need
    once they are hashed or sorted.
    """
    return max(math.ceil(rows / MAX_TASK_ROWS), get_parallelism(spark))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly across all cores, before per-row work that costs far more than the shuffle.

    Spark sizes partitions by bytes, so an input with few row groups would otherwise use only a few cores. A scan
    that already has more partitions than cores is returned unchanged.
    """
    num_cores = get_parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession,
    calls: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order. A failure cancels pending calls."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
