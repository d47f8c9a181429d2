"""SparkSession utilities and the shared directory for intermediate job data."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Maximum row count to broadcast, assuming narrow rows of a few numeric columns.
BROADCAST_ROWS = 1_000_000
# Applied while writing intermediate data: delete shuffle files right after the write, and keep Arrow batches small.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    app_name: str = "ledgerline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any externally created session."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder inside ``spark.checkpoint.dir``, which every executor can reach.

    It is the one that Spark makes for checkpoints, so all that a run leaves behind can expire together. Only a local
    session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_root and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="ledgerline-"))
    app_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_root.rstrip('/')}/{app_dir.rpartition('/')[2]}"
        if checkpoint_root
        else app_dir
    )


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    work_dir = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("working in %s", work_dir)
    return work_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialise`, but write compressed Parquet so that Spark has size statistics and column pruning."""
    spark = frame.sparkSession
    work_dir = new_work_folder(spark, purpose)
    with _temporary_conf_defaults(spark, WRITE_SETTINGS):
        frame.write.option("parquet.block.size", 16 << 20).parquet(
            work_dir, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(work_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame of fixed-width rows if it is small enough.

    Above ``BROADCAST_ROWS`` it is returned unchanged, for a shuffle join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse by multiple outputs, and unpersist it on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
