"""Spark session helpers for running safely on a cluster: shared storage, size limits and concurrency."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 8 * 2**20
MAX_COLLECTED_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.RLock()
_SOURCES_LOCK = threading.Lock()


class TooLargeError(RuntimeError):
    """Raised when data that must fit in one process, such as a model or a CSV header, is too large."""


def format_error(error: Exception) -> str:
    """Format an exception as ``Type: message``, escaping invalid Unicode so it is safe for a string column."""
    return f"{type(error).__name__}: {error}".encode(errors="backslashreplace").decode()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution, the UTC time zone and the web UI disabled."""
    builder = SparkSession.builder.appName("classgauge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Reduce per-plan overhead, since each job builds and compiles many small query plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="classgauge-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    checkpointed = checkpoint(rows)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame (e.g. one row per class), raising rather than truncating if it exceeds ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooLargeError(f"There are more than {limit:,} {description}.")
    return collected


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values needed to spread a hot key across nearly all shuffle partitions."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions or buckets to create, which cannot be changed later.

    Each writes one file per batch, so local mode defaults to one per core instead of Spark's 200.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    use_local_default = sc.master.startswith("local") and not spark.conf.get(
        conf_key, None
    )
    return sc.defaultParallelism if use_local_default else int(spark.conf.get(conf_key))


def register_data_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a Python data source for use from this thread. Spark resolves these through the active session."""
    jvm_session = spark._jsparkSession
    jvm_session.setActiveSession(jvm_session)
    with _SOURCES_LOCK:
        if (
            not jvm_session.sessionState()
            .dataSourceManager()
            .dataSourceExists(source.name())
        ):
            spark.dataSource.register(source)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if it has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    A lock serializes these blocks across threads so they don't overwrite each other's settings.
    """
    with _SETTINGS_LOCK if settings else nullcontext():
        previous = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
