"""Spark session configuration, the shared working directory, and helpers for checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from switchboard.errors import ConfigError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These affect results even after a job has returned its lazy DataFrame, so jobs set them on the caller's session.
JOB_SETTINGS = {
    # Dates, hours and timestamps without an offset are all interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning, applied only to sessions created by build_session.
STARTUP_SETTINGS = {
    # Size estimates do not grow when a compressed file is exploded into rows, so broadcast based on runtime sizes only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM also has the full Unicode case mappings, and avoids ICU's seconds-long table build on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike INT96, these timestamps carry statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression slows down building the larger plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single execution of run events compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A row can hold a whole file, so the default batch size of 4096 rows could use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. ``master`` defaults to the spark-submit configuration."""
    builder = SparkSession.builder.appName("switchboard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**STARTUP_SETTINGS, **JOB_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply the settings that the jobs rely on."""
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local mode may run without a checkpoint directory, in which case a temporary one is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ConfigError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="switchboard-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse in a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Checkpoint ``df`` and return it followed by the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    named_aggregates = {
        f"value{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    staged_df = stage(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in named_aggregates.items()),
        )
    )
    metrics = observation.get
    return staged_df, *(metrics[name] for name in named_aggregates)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
