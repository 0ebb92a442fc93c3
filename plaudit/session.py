"""SparkSession setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plaudit.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than many small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

Item = TypeVar("Item")
Result = TypeVar("Result")

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    app_name: str = "plaudit", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``SQL_DEFAULTS`` apply unless overridden by ``settings`` or the cluster config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="plaudit-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, enabling column and partition pruning downstream."""
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so tasks can import it on executors where it is not installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    zip_path = f"{scratch_path(spark, 'package')}.zip"
    Location(spark, zip_path).create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(
    func: Callable[[Item], Result],
    items: Iterable[Item],
    spark: SparkSession,
    at_a_time: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool to run Spark jobs concurrently. A failure cancels pending calls."""
    with ThreadPoolExecutor(at_a_time) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
