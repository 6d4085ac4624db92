"""Spark session helpers, library configuration, and concurrent execution of independent actions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job that loops over deliveries compiles more classes per iteration than fit in the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a class loader per session, every stream and isolated session would recompile the same classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

# By default, Spark splits skewed join partitions only if that adds no shuffle. Its default skew threshold
# also suits wide rows; the rows joined here are narrow, so the same byte size means many times the work.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}


@dataclass(frozen=True)
class Threshold:
    """A group size at which an operator switches strategy. It affects performance, never results."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        size = int(spark.conf.get(self.setting, str(self.default)))
        if size < 2:
            raise ValueError(f"{self.setting} must be at least 2, not {size}")
        return size


GROUP_ROWS = Threshold("spark.martwright.groupRows", 250_000)
PROBED_VERSIONS = Threshold("spark.martwright.probedVersions", 64)
BASKET_ITEMS = Threshold("spark.martwright.basketItems", 256)
TASK_ROWS = Threshold("spark.martwright.taskRows", 500_000)


def build_session(
    app_name: str = "martwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    enable_skew_join_optimization(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Configure AQE to split skewed join partitions more aggressively, without overriding user settings.

    :func:`build_session` calls this but jobs do not, so call it once on any session you create yourself.
    """
    for name, value in _SKEW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's configuration plus ``settings``, leaving the caller's session unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # getOrCreate() records startup settings on an existing session, although they can no longer apply.
                if name in settings or not (error.getCondition() or "").startswith(
                    "CANNOT_MODIFY"
                ):
                    raise
    return session


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, its error is raised after the others finish.
    """
    # Wrap each action separately, as threads that share a wrapper would also share Spark's local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]
