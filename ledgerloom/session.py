"""Spark session setup and parallel job execution. The library works with any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Account and customer joins rely on adaptive query execution to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "ledgerloom", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the launcher."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, submitting them and returning results in input order.

    This lets the cluster process one table while another finishes its last tasks or commits. If
    a job fails, the others finish before its error is raised.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]
