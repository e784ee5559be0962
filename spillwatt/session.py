"""Spark session setup, scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spillwatt.errors import SpillwattError
from spillwatt.sources.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Performance tuning only: these settings do not affect job results.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The first-level map hashes strings byte by byte, which costs more than it saves on long keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A single job can generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming aggregation state grows with plant count and is never evicted, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site takes several milliseconds for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs; master and resources come from the environment."""
    builder = SparkSession.builder.appName("spillwatt")
    return builder.config(
        map=_DEFAULT_SPARK_CONF | (conf_overrides or {})
    ).getOrCreate()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_fallback_dir(spark)
    return Storage(spark).make_temporary(
        base_dir, f"spillwatt-{purpose}-{uuid.uuid4().hex}"
    )


def _get_fallback_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise SpillwattError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
            )
        dir_name = f"spillwatt-{uuid.uuid4().hex}"
        sc.setCheckpointDir(
            Storage(spark).make_temporary(tempfile.gettempdir(), dir_name)
        )
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner
    accurate size statistics for choosing join strategies.
    """
    return _materialize_to_parquet(
        frame, create_scratch_dir(frame.sparkSession, "step")
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark, "steps")
    try:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        Storage(spark).remove_temporary(scratch_dir)


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    On failure, running actions finish, pending actions are cancelled and the error is re-raised.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
