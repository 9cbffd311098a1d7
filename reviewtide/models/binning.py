"""Bin training rows to one byte per feature so they stay in memory across tree training passes."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reviewtide.cluster import create_local_df
from reviewtide.models.trees import MAX_BINS

# As in MLlib, bin edges are quantiles of a sample of this many rows. All rows are then binned.
QUANTILE_SAMPLE_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000
# Sized so that a block's row masks fit in the CPU cache.
BLOCK_ROWS = 200_000


class BinnedBlock(NamedTuple):
    """``cells`` holds ``2 * bin + label`` by feature and row; ``keys`` holds the hashed row IDs."""

    cells: np.ndarray
    keys: np.ndarray


class BinnedRows(NamedTuple):
    """Cached blocks, each feature's upper bin edges, and the class weights (negative, positive)."""

    blocks: RDD[BinnedBlock]
    edges: Sequence[np.ndarray]
    weights: np.ndarray


@contextmanager
def binned(
    train: DataFrame, total: int, inputs: Sequence[str], weight: Column, seed: int
) -> Iterator[BinnedRows]:
    """Bin and cache the raw features of ``train``, a materialized DataFrame of ``total`` rows.

    ``weight`` must depend only on the label.
    """
    spark = train.sparkSession
    labels_df = create_local_df(spark, [(False,), (True,)], "voted_up BOOLEAN")
    weight_by_label = dict(labels_df.select("voted_up", weight).collect())
    class_weights = np.array([weight_by_label[False], weight_by_label[True]])

    key = F.xxhash64(F.lit("tree draws"), F.lit(seed), "recommendation_id").alias("key")
    keyed_df = train.select(key, F.col("voted_up").cast("byte").alias("label"), *inputs)
    sample = keyed_df.orderBy("key").limit(QUANTILE_SAMPLE_ROWS).toArrow()
    sample_weights = class_weights[sample["label"].to_numpy()]
    edges = [
        _compute_bin_edges(sample[name].to_numpy(), sample_weights) for name in inputs
    ]

    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(total / num_cores / MAX_PARTITION_ROWS)
    packed_df = keyed_df.mapInArrow(
        partial(_encode_blocks, inputs, edges), "cells BINARY, keys BINARY"
    )
    blocks = packed_df.repartition(num_partitions).rdd.mapPartitions(
        partial(_blocks, len(inputs))
    )
    try:
        yield BinnedRows(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), edges, class_weights
        )
    finally:
        blocks.unpersist()


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values: all if few, else those near weighted quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edges = []
    for midpoint, cum_weight in zip(
        midpoints, (cum_weights[:-1] + cum_weights[1:]) / 2, strict=True
    ):
        if cum_weight > (len(edges) + 1) * cum_weights[-1] / MAX_BINS:
            edges.append(midpoint)
    return np.array(edges)


def _encode_blocks(
    inputs: Sequence[str],
    edges: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([batch[name].to_numpy() for name in inputs])
        if np.isnan(values).any():
            raise ValueError("trees cannot learn from an input that is NaN")
        bins = np.array(list(map(np.searchsorted, edges, values)))
        cells = (2 * bins + batch["label"].to_numpy()).astype(np.uint8)
        keys = batch["key"].to_numpy()
        yield pa.record_batch({"cells": [cells.tobytes()], "keys": [keys.tobytes()]})


def _blocks(width: int, packed: Iterable[Row]) -> Iterator[BinnedBlock]:
    if not (packed := list(packed)):
        return
    cells = np.hstack(
        [np.frombuffer(row["cells"], np.uint8).reshape(width, -1) for row in packed]
    )
    keys = np.hstack([np.frombuffer(row["keys"], np.uint64) for row in packed])
    num_blocks = math.ceil(len(keys) / BLOCK_ROWS)
    cell_blocks = map(np.ascontiguousarray, np.array_split(cells, num_blocks, axis=1))
    yield from map(BinnedBlock, cell_blocks, np.array_split(keys, num_blocks))
