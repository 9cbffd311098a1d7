"""Exact ranks, running totals and top-N queries that are robust to data skew.

A plain window sorts each group in a single task, which fails once one game dominates a table.
Here rows are range-partitioned into *slices*, contiguous ranges of the sort order. Each slice is
processed locally, and only one summary row per group and slice is combined across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.cluster import (
    broadcast_if_small,
    materialize,
    create_local_df,
    materialize_as_parquet,
)

SortOrder = Sequence[Column | str]

SLICE_COL = "_slice"
ROW_INDEX_COL = "_row"
# Maximum number of tasks that share the first stage of one group's top-N selection.
NUM_SALT_BUCKETS = 256


def assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` into similarly sized slices, numbered in ``SLICE_COL``.

    Slice IDs are non-decreasing along ``order``. Range boundaries are resampled on every
    evaluation, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(SLICE_COL, F.spark_partition_id())


def materialize_sorted_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and materialize rows with ``SLICE_COL`` and ``ROW_INDEX_COL`` (consecutive per slice)."""
    return materialize(_sort_into_slices(rows, order))


def _sort_into_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_columns = {
        SLICE_COL: F.spark_partition_id(),
        ROW_INDEX_COL: F.monotonically_increasing_id(),
    }
    return sorted_rows.withColumns(index_columns)


def spans(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count and first ``ROW_INDEX_COL`` of each group in each sorted slice."""
    return slices.groupBy(*by, SLICE_COL).agg(
        F.count("*").alias("_size"), F.min(ROW_INDEX_COL).alias("_first")
    )


def add_global_position(slices: DataFrame) -> tuple[DataFrame, int]:
    """Replace the slice and row index columns with a global ``position``, 1 to n; also return n."""
    offsets, total = [], 0
    # Only one row per partition is collected and broadcast, regardless of input size.
    for slice_id, size, first_index in sorted(spans(slices, []).collect()):
        offsets.append((slice_id, total + 1 - first_index))
        total += size
    offsets_df = create_local_df(
        slices.sparkSession, offsets, f"{SLICE_COL} INT, _shift BIGINT"
    )
    position = F.col(ROW_INDEX_COL) + F.col("_shift")
    numbered = slices.join(F.broadcast(offsets_df), SLICE_COL).withColumn(
        "position", position
    )
    return numbered.drop(SLICE_COL, ROW_INDEX_COL, "_shift"), total


def number_rows(
    rows: DataFrame, order: SortOrder, compressed: bool = False
) -> tuple[DataFrame, int]:
    """Add a global ``position``, 1 to n; also return n.

    The sorted rows are materialized in shared storage. For large inputs, set ``compressed`` to
    write them as Parquet.
    """
    slices = (
        materialize_as_parquet(_sort_into_slices(rows, order), "sorted")
        if compressed
        else materialize_sorted_slices(rows, order)
    )
    return add_global_position(slices)


def add_group_position(
    rows: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` within each group, and ``group_size``. Keys must be non-null."""
    slices = materialize_sorted_slices(rows, [*by, *order])
    group_window = Window.partitionBy(*by)
    offsets = spans(slices, by).select(
        *by,
        SLICE_COL,
        (sum_preceding("_size", by, [SLICE_COL]) + 1 - F.col("_first")).alias("_shift"),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    return slices.join(
        broadcast_if_small(materialize(offsets)), [*by, SLICE_COL]
    ).select(
        *rows.columns,
        (F.col(ROW_INDEX_COL) + F.col("_shift")).alias("position"),
        "group_size",
    )


def sum_preceding(value_col: str, by: Sequence[str], order: SortOrder) -> Column:
    """Sum ``value_col`` over a group's preceding rows. Each group must fit in one task."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def add_running_totals(
    rows: DataFrame, by: Sequence[str], order: SortOrder, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_before`` (sum of preceding rows) and ``<name>_total`` per value column and group.

    ``rows`` must have non-null keys and a stable ``SLICE_COL``, non-decreasing along ``order``.
    """
    slice_keys = [*by, SLICE_COL]
    subtotals = rows.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *slice_keys,
        *(
            sum_preceding(name, by, [SLICE_COL]).alias(f"{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    return rows.join(offsets, slice_keys).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before")
            + sum_preceding(name, slice_keys, order)
            for name in value_cols
        }
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their ``position``, in one shuffle.

    Each map task emits only its local top rows per group, which is enough for small limits and
    for small groups. For large limits on large groups, use :func:`salted_top_n_per_group`.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def salted_top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their ``position``, for groups of any size.

    Input partitions are assigned to salt buckets that each select their own top rows, so the
    final task for a group processes at most ``NUM_SALT_BUCKETS * limit`` rows.
    """
    salted = rows.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    candidates = top_n_per_group(salted, [*by, "_lane"], order, limit)
    return top_n_per_group(candidates.select(*rows.columns), by, order, limit)


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key. Map tasks emit one row per key, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_turn", row_number)
        .filter(F.col("_turn") == 1)
        .select(*rows.columns)
    )
