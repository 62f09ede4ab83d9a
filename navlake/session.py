"""Spark session setup and helpers for scratch paths, checkpointing and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

# Settings that streaming queries need even when the session was created externally.
STREAM_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SETTINGS = {
    **STREAM_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics are delivered through this queue, which must not overflow in stages with many tasks.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A daily job has more distinct plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("navlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, object],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with extra ``settings`` that have no reader option, leaving the config of ``spark`` unchanged.

    A file scan is always planned by the session that created it, so the scan is built in a cloned session and
    shared through a global temp view.
    """
    cloned_session = spark.newSession()
    view_name = f"navlake_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - cloned_session.conf.getAll.items():
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, str(value))
    read_fn(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="navlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{_get_checkpoint_dir(spark)}/navlake-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Return the :func:`checkpoint` of ``df`` and the values of small ``aggregates``, observed without an extra job."""
    observation = Observation()
    metric_exprs = {
        f"value_{position}": aggregate for position, aggregate in enumerate(aggregates)
    }
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in metric_exprs]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that jobs on small tables do not queue behind those on large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
