"""Corpus-wide aggregation over hashes that are too numerous to shuffle as individual rows.

Documents are hash-partitioned into *blocks* of a few megabytes. Each block emits its distinct
hashes, packed into one row per hash range. The task that owns a range reduces its hashes and
replies only for those with a non-zero result, which are usually few. A hash that occurs in every
document therefore costs one record per block, and no task holds more than one block or one range.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reviewtide.cluster import get_shuffle_partitions
from reviewtide.llm.arrays import to_binary_array, flatten_bytes, find_run_bounds
from reviewtide.llm.sizes import estimate_corpus_bytes

BLOCK_BYTES = 8 * 1024 * 1024
SMALLEST_BLOCK_BYTES = 256 * 1024
REPLY = np.dtype([("key", "<u4"), ("answer", "<i8")])

ReportFn = Callable[[pa.Table], tuple[np.ndarray, dict[str, np.ndarray]]]
DecideFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Census:
    """The partitioning for one aggregation: the block count and the derived hash range count.

    Rows with equal values in the ``dealt_by`` columns are assigned to the same block.
    """

    n_blocks: int
    dealt_by: tuple[str, ...] = ("doc_id", "text")

    @classmethod
    def of(cls, docs: DataFrame, weight: Column | None = None) -> "Census":
        corpus_bytes = estimate_corpus_bytes(docs, weight)
        bytes_per_task = max(
            corpus_bytes / get_shuffle_partitions(docs.sparkSession),
            SMALLEST_BLOCK_BYTES,
        )
        return cls(max(1, round(corpus_bytes / min(bytes_per_task, BLOCK_BYTES))))

    @property
    def n_ranges(self) -> int:
        """The number of hash ranges: the largest power of two not exceeding ``n_blocks``."""
        return 1 << self.n_blocks.bit_length() - 1

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group rows by their ``block`` column, with one partition per block."""
        return df.repartitionById(self.n_blocks, "block").groupBy("block")

    def blocks(self, docs: DataFrame) -> GroupedData:
        """Assign each document a ``block`` and group by it. Uses in one action share a shuffle."""
        block_id = F.pmod(F.xxhash64(*self.dealt_by), F.lit(self.n_blocks))
        return self.by_block(docs.withColumn("block", block_id.cast("int")))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to their range id plus 32 bits.

        The collision rate stays below 0.1% at any corpus size. Callers must remain correct when
        two hashes collide.
        """
        return hashes.view(np.int64) & (self.n_ranges << 32) - 1

    def take(
        self,
        docs: DataFrame,
        value_fields: list[tuple[str, str]],
        report_fn: ReportFn,
        decide_fn: DecideFn,
    ) -> GroupedData:
        """Run the aggregation and return the replies grouped by ``block``.

        Cogroup the result with the blocks and read it with :func:`lookup_replies`.

        ``report_fn(block)`` returns a block's distinct keys in ascending order, and an array for
        each of the ``value_fields`` (name and numpy dtype). ``decide_fn(records, block_ids,
        starts)`` receives a range's records sorted by key, the source block of each, and the start
        offset of each key. It returns one result per key, or 0 for no reply.
        """
        record_dtype = np.dtype([("key", "<u4"), *value_fields])

        def map_block(group_key: tuple, block: pa.Table) -> pa.Table:
            keys, values = report_fn(block)
            records = np.empty(len(keys), record_dtype)
            for name, column in {"key": keys.astype(np.uint32), **values}.items():
                records[name] = column
            return _pack_messages(records, "range", keys >> 32, "block", group_key[0])

        def reduce_range(group_key: tuple, messages: pa.Table) -> pa.Table:
            records, block_ids = _unpack_messages(messages, record_dtype, "block")
            order = np.argsort(records["key"])
            starts, ends = find_run_bounds(records["key"][order])
            replies = np.empty(len(records), REPLY)
            replies["key"] = records["key"]
            results = decide_fn(records.take(order), block_ids[order], starts)
            replies["answer"][order] = np.repeat(results, ends - starts)
            nonzero_indices = np.flatnonzero(replies["answer"])
            return _pack_messages(
                replies.take(nonzero_indices),
                "block",
                block_ids[nonzero_indices],
                "range",
                group_key[0],
            )

        schema = "block int, range int, records binary"
        reports = self.blocks(docs).applyInArrow(map_block, schema)
        by_range = reports.repartitionById(self.n_ranges, "range").groupBy("range")
        return self.by_block(by_range.applyInArrow(reduce_range, schema))


def lookup_replies(replies: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up each of ``keys`` in a block's replies, returning 0 for keys without a reply."""
    records, range_ids = _unpack_messages(replies, REPLY, "range")
    indices = pc.index_in(keys, pa.array(range_ids << 32 | records["key"])).fill_null(
        -1
    )
    return np.append(records["answer"], 0)[indices.to_numpy()]


def _pack_messages(
    records: np.ndarray,
    dest_col: str,
    dest_ids: np.ndarray,
    source_col: str,
    source_id: pa.Scalar,
) -> pa.Table:
    starts, _ = find_run_bounds(dest_ids)
    packed = to_binary_array(records, np.append(starts, len(records)))
    source_ids = pa.repeat(source_id, len(starts))
    return pa.table(
        {
            dest_col: dest_ids[starts].astype(np.int32),
            source_col: source_ids,
            "records": packed,
        }
    )


def _unpack_messages(
    messages: pa.Table, record: np.dtype, source_col: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(messages["records"])
    source_ids = messages[source_col].to_numpy().astype(np.int64)
    return data.view(record), np.repeat(source_ids, np.diff(offsets) // record.itemsize)
