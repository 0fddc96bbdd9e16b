"""Spark session utilities: configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_OPTIONS = {
    # Joins on hot keys rely on adaptive execution to split skewed partitions. Above 2,000 partitions Spark
    # averages block sizes, which would hide the skew unless outliers are recorded exactly.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Fact rows and quarantined rows are written together. Concurrent writers avoid sorting every row first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs generate more classes than the default cache holds, and each miss costs a recompile and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12
# Parquet codec for full tables. Snappy compresses their ids, timestamps and amounts poorly.
TABLE_COMPRESSION = "zstd"


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the tuned Spark options. The caller sets the master and resource sizing."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_OPTIONS)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder accessible to all executors. It exists until the application ends."""
    folder = Location(spark, _checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary_folder()
    return str(folder)


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(folder, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_observe(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one aggregate over them in the same pass.

    A retried task may be observed twice, so the aggregate must be insensitive to duplicates (e.g. ``max``).
    """
    observation = Observation()
    materialized = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small jobs don't leave the cluster idle.

    On the first failure, queued actions are cancelled and the error is raised once the running actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        for future in pending:
            future.cancel()
        for future in done:
            future.result()
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
