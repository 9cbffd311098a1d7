"""Sync a store's four tables, typed or untyped, to a typed warehouse and reconcile the two."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import run_concurrently
from reviewtide.operators.quality import normalize_types, diff_tables
from reviewtide.schemas import TIMESTAMP, STORE_TABLES
from reviewtide.sources import files
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_WAIT_SECONDS = 5.0


def sync_tables(
    source_tables: Mapping[str, DataFrame],
    warehouse: Store,
    retry_wait: float = RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Overwrite each warehouse table with its source and return a load summary per table.

    Empty source tables are skipped so that they do not truncate their targets.
    """
    files.make_directory(warehouse.spark, warehouse.root)
    summaries = []
    for load_order, (name, schema) in enumerate(STORE_TABLES.items(), start=1):
        df = normalize_types(source_tables[name], schema)
        table = getattr(warehouse, name)
        if not df.isEmpty():
            _with_retries(partial(table.replace, df), retry_wait)
            df = table.read()
        summaries.append(_describe_load(name, load_order, df))
    return reduce(DataFrame.unionByName, summaries)


def copy_store(store: Store, target_path: str, file_format: str) -> Store:
    """Overwrite the warehouse at ``target_path`` with all four tables, including empty ones."""
    warehouse = Store(store.spark, target_path, file_format=file_format)
    tables = store.read_all().items()
    run_concurrently(
        partial(getattr(warehouse, name).replace, df) for name, df in tables
    )
    return warehouse


def reconcile(store: Store, warehouse: Store, output_path: str) -> DataFrame:
    """Publish the rows that differ between a store and a warehouse, without modifying either."""
    store_tables = store.read_all()
    warehouse_tables = warehouse.read_all()
    diffs = (
        diff_tables(store_tables[name], warehouse_tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STORE_TABLES
    )
    return publish(reduce(DataFrame.unionByName, diffs), output_path)


def register_tables(warehouse: Store, namespace: str) -> None:
    """Register a catalog view over each table's latest version, creating the namespace if needed.

    SQL tools can then query the tables by name, and each view switches to a new load atomically.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    for name, schema in STORE_TABLES.items():
        if versions := getattr(warehouse, name).versions.current():
            select_list = ", ".join(
                f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in schema
            )
            source = (
                f"{versions[-1].file_format}.{_quote_identifier(versions[-1].folder)}"
            )
            view = f"{_quote_identifier(namespace)}.{name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {source}"
            )


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def _with_retries(write_fn: Callable[[], None], wait_seconds: float) -> None:
    for attempt in range(1, MAX_ATTEMPTS):
        try:
            return write_fn()
        except Exception:
            log.warning("write %d of %d failed", attempt, MAX_ATTEMPTS, exc_info=True)
            time.sleep(wait_seconds)
    return write_fn()


def _describe_load(table_name: str, load_order: int, df: DataFrame) -> DataFrame:
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TIMESTAMP
    ]
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(load_order).alias("load_order"),
        F.when(F.count("*") > 0, "loaded").otherwise("skipped").alias("status"),
        F.count("*").alias("rows_loaded"),
        sum(F.count_if(F.isnull(column)) for column in timestamp_columns).alias(
            "null_times"
        ),
        F.array_min(F.array(*map(F.min, timestamp_columns))).alias("earliest_time"),
        F.array_max(F.array(*map(F.max, timestamp_columns))).alias("latest_time"),
    )
