"""Utilities for materializing intermediate results and running concurrent jobs.

Data that must survive executor loss is written to the shared directory configured by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import NamedTuple, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.filesystem import FileSystem

T = TypeVar("T")

SHARED_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Maximum input size per batch for long-running jobs.
MAX_BATCH_BYTES = 32 * 2**30


class _ScratchSpace(NamedTuple):
    folder: str
    cleanup: ExitStack


_scratch_spaces: dict[tuple[str, str], _ScratchSpace] = {}
_scratch_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary one."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tripmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch space under the shared directory."""
    return f"{_get_or_create_scratch(spark).folder}/{prefix}-{uuid.uuid4().hex}"


def register_cleanup(spark: SparkSession, callback: Callable[[], object]) -> None:
    """Register a ``release_scratch`` callback to clean up a resource that references scratch files."""
    _get_or_create_scratch(spark).cleanup.callback(callback)


def release_scratch(spark: SparkSession) -> None:
    """Delete the session's scratch files and warehouses before exit, invalidating results that read them."""
    with _scratch_lock:
        for key in [
            key for key in _scratch_spaces if key[0] == spark.sparkContext.applicationId
        ]:
            _scratch_spaces.pop(key).cleanup.close()


def _get_or_create_scratch(spark: SparkSession) -> _ScratchSpace:
    with _scratch_lock:
        key = (spark.sparkContext.applicationId, get_shared_dir(spark))
        if key not in _scratch_spaces:
            cleanup = ExitStack()
            scratch_dir = cleanup.enter_context(
                FileSystem(spark).work_folder(get_shared_dir(spark))
            )
            _scratch_spaces[key] = _ScratchSpace(scratch_dir, cleanup)
            atexit.register(_try_cleanup, cleanup)
        return _scratch_spaces[key]


def _try_cleanup(cleanup: ExitStack) -> None:
    """Run best-effort cleanup, since the session or JVM may already be stopped when Python exits."""
    with suppress(Py4JError, PySparkException, OSError):
        cleanup.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also replaces Spark's size
    estimate with the actual size, so a join broadcasts the result if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running jobs do not leak files."""
    with FileSystem(rows.sparkSession).work_folder(
        _get_or_create_scratch(rows.sparkSession).folder
    ) as work_dir:
        yield _write_and_reload(rows, f"{work_dir}/rows")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def sql_with_inputs(statement: str, **inputs: DataFrame) -> DataFrame:
    """Run a SQL statement that references its input DataFrames as ``{placeholders}``."""
    spark = next(iter(inputs.values())).sparkSession
    # Spark drops an input's cache along with its temporary view, unless the view's plan differs.
    return spark.sql(
        statement,
        **{placeholder: df.where("true") for placeholder, df in inputs.items()},
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation of known size that needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def batch_by_size(
    items: Iterable[T], get_size: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield items in order, in batches totalling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + get_size(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += get_size(item)
    if batch:
        yield batch
