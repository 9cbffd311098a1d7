"""Utilities for running jobs safely on a cluster: shared checkpoints, size-checked broadcasts."""

import atexit
import math
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
WORD_BYTES = 8

T = TypeVar("T")

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_local_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reviewtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is smaller and allows column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` (scalars, strings and numeric arrays) fit the broadcast threshold."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in rows.schema),
        F.lit(ROW_OVERHEAD_BYTES),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return WORD_BYTES + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return WORD_BYTES * (1 + F.coalesce(F.array_size(field.name), F.lit(0)))
    return F.lit(WORD_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fit the threshold; larger inputs use a shuffle join.

    The size check executes the plan, so pass a stored or materialized DataFrame.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored_df`` before a join, keeping at least the rows with a key in ``batch_df``.

    For a small batch, a broadcast semi join filters the stored table during its scan, so an
    incremental load never shuffles the history. For a large batch, the table is left unfiltered.
    """
    keys_df = batch_df.select(*key)
    if not fits_broadcast(keys_df):
        return stored_df
    return stored_df.join(F.broadcast(keys_df), list(key), "left_semi").select(
        *stored_df.columns
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores, limiting the rows per task.

    Spark sizes partitions by bytes and would assign such rows to only a few tasks. Counting
    executes the plan, so pass a stored or materialized DataFrame.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, math.ceil(rows.count() / rows_per_task)))


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent Spark actions concurrently and wait for all of them to finish."""
    actions = list(actions)
    with_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
