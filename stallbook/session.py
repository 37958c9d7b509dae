"""Spark session defaults, the shared scratch directory, and concurrent execution of independent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
SINGLE_MACHINE_SETTINGS = {
    # Smaller tasks keep all cores busy, whether the input is many small date partitions or one large one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Listing partition directories on a local disk is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Resource sizing is left to `settings` or spark-submit."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults to a running session without overriding explicit settings."""
    defaults = RUNTIME_SETTINGS | (
        SINGLE_MACHINE_SETTINGS if _is_single_machine(spark) else {}
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that adaptive execution must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the partition count after adaptive execution coalesces a shuffle of `n_bytes`."""
    min_size = _parse_size_bytes(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    )
    advisory_size = _parse_size_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    target_size = max(
        min(n_bytes / spark.sparkContext.defaultParallelism, advisory_size), min_size
    )
    return min(math.ceil(n_bytes / target_size), get_shuffle_partitions(spark))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast join threshold."""
    spark = df.sparkSession
    threshold = _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    # The no-op filter keeps Spark from uncaching the caller's DataFrame when it drops the temporary view.
    (plan,) = spark.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=df.filter("true")
    ).first()
    return (
        _parse_size_bytes(re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)[1])
        <= threshold
    )


def _parse_size_bytes(size: str) -> float:
    """Parse a Spark size string, such as `1.5 MiB`, `2.1E+22 B` or `256k`, into bytes."""
    number, unit = re.fullmatch(
        r"(.*\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stallbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_dir(spark)}/stallbook-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    _get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which allows column pruning and gives the planner the actual size.

    This improves join planning, since a checkpoint inherits its plan's size estimate, which each upstream join inflates.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that is much smaller than its input to avoid writing one small file per input split."""
    return df.hint("rebalance")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
