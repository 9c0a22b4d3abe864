"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load writes valid and malformed lines together; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # The JVM does not JIT-compile larger methods, and parsing 31 columns can generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every Column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streams share most of their generated code; these settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the ``spark-submit`` master, or locally if ``local_cores`` is set."""
    conf = dict(SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Allow files of a few megabytes to be split across cores.
            "spark.sql.files.openCostInBytes": "256k",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("flightlake").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL setting for the duration of a ``with`` block, holding the settings lock."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first failure.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
