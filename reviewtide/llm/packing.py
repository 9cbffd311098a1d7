"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (2006). The algorithm keeps windows (bins) open at all fill levels, so a later document
often fills one exactly. It is sequential, so each partition is packed locally, without a shuffle,
in independent chunks of bounded size called *lanes*.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches_by_size,
)
from reviewtide.llm.tokens import ID_BYTES, Encoder

# Only windows still open at the end of a lane are padded or split, so longer lanes pack better.
LANE_TOKENS = 4 * 1024 * 1024
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class OpenWindows:
    """Tracks partially filled windows and their count at each fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign ``size`` tokens to a window and return its index and previous fill level."""
        level = self._best_level(size)
        if level:
            window = self._at_level[level].pop()
            self._counts[level] -= 1
        else:
            window, self._opened = self._opened, self._opened + 1
        if level + size < self._capacity:
            self._at_level[level + size].append(window)
            self._counts[level + size] += 1
        return window, level

    def _best_level(self, size: int) -> int:
        """Return the fill level minimizing the sum of squared counts; ties go to the fullest."""
        max_level = self._capacity - size
        source_counts = self._counts[: max_level + 1]
        removal_cost = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        insertion_cost = 2 * self._counts[size:] + 1
        # Empty and full windows are excluded from the sum.
        removal_cost[0] = insertion_cost[max_level] = 0
        return max_level - int(np.argmin((removal_cost + insertion_cost)[::-1]))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    slack: float = 0.03,
    lane_tokens: int = LANE_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document has ``doc_tokens`` token ids ending in ``end_id``; a null text has only that id.
    A piece holds ``length`` of these ``ids`` (little-endian 32-bit) starting at ``start``, and is
    placed at ``offset`` in ``sequence_id``. Long documents are split every ``capacity`` tokens. At
    the end of a lane, windows whose unused fraction exceeds ``slack`` are concatenated and
    re-split, which splits at most one more piece per window. A ``slack`` of 1 disables this.

    All rows are packed, including duplicates and rows with a null id. Other columns are ignored.
    Rows are sorted by hash within each partition, so task retries are deterministic.
    Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def tokenize_into_lanes(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
        lane, n_tokens = [], 0
        for batch in split_batches_by_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            # Copy the key columns, since a view would keep the whole text batch in memory.
            keys = batch.drop_columns("text").take(np.arange(len(batch)))
            lane.append(
                (keys, np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
            )
            n_tokens += len(ids) + len(batch)
            if n_tokens >= lane_tokens:
                yield lane
                lane, n_tokens = [], 0
        if lane:
            yield lane

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_offset = 0
        for lane in tokenize_into_lanes(batches):
            keys, ids, doc_tokens = zip(*lane)
            doc_tokens = np.concatenate(doc_tokens)
            doc_indices, starts, lengths, slots = _assign_slots(
                doc_tokens, capacity, slack
            )
            piece_keys = pa.concat_batches(keys).take(doc_indices)
            yield pa.record_batch(
                {
                    "doc_id": piece_keys["doc_id"],
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "sequence_id": piece_keys["first_sequence"].to_numpy()
                    + sequence_offset
                    + slots // capacity,
                    "offset": slots % capacity,
                    "ids": to_binary_array(
                        np.concatenate(ids, dtype="<u4"), sizes_to_offsets(lengths)
                    ),
                }
            )
            sequence_offset += slots.max() // capacity + 1

    first_sequence = F.shiftleft(F.spark_partition_id().cast("long"), 32).alias(
        "first_sequence"
    )
    texts = docs.select(F.col("doc_id").cast("long"), first_sequence, "text")
    return texts.sortWithinPartitions(F.xxhash64("doc_id", "text")).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def _assign_slots(
    doc_tokens: np.ndarray, capacity: int, slack: float
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, start, length and slot in the concatenated windows."""
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = offsets_to_parent_indices(sizes_to_offsets(n_pieces))
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    windows = OpenWindows(capacity)
    slots = np.empty_like(doc_indices)
    for piece, length in enumerate(lengths.tolist()):
        window, offset = windows.place(length)
        slots[piece] = window * capacity + offset

    fill_levels = np.bincount(slots // capacity, lengths)
    to_repack = np.flatnonzero(fill_levels[slots // capacity] < capacity * (1 - slack))
    to_repack = to_repack[np.argsort(slots[to_repack])]
    slots[to_repack] = (
        len(fill_levels) * capacity + sizes_to_offsets(lengths[to_repack])[:-1]
    )

    head_lengths = np.minimum(lengths, capacity - slots % capacity)
    split_lengths = np.column_stack([head_lengths, lengths - head_lengths])
    piece, part = np.nonzero(split_lengths)
    split_offsets = part * head_lengths[piece]
    return (
        doc_indices[piece],
        starts[piece] + split_offsets,
        split_lengths[piece, part],
        slots[piece] + split_offsets,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and ``offsets``.

    ``n_tokens`` excludes padding. A sequence whose length is a power of two is not padded,
    since it can be batched with others of that length.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    ids = F.rpad(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        (padded_length * ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
