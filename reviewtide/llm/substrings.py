"""Exact substring deduplication: remove passages that already occur in an earlier document.

A suffix array over the whole corpus does not fit in a single task, so the corpus is partitioned
such that all occurrences of any window of ``min_length`` bytes land in the same small partition:

1. A ``Census`` pass finds the anchors that occur in multiple documents. A window with any other
   anchor cannot occur in a second document, which prunes most of the corpus.
2. Each shared anchor is assigned a *route*, its shuffle key. Adjacent windows with the same route
   are shuffled as one passage.
3. Each task builds a Burrows-Wheeler index over a few routes at a time, expands intervals up to
   ``min_length``, and flags each window whose interval contains an earlier document.
4. The flagged byte ranges (*cuts*) are shuffled back to their source blocks and removed.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.llm.anchors import (
    find_anchor_runs,
    hash_byte_windows,
    valid_window_mask,
)
from reviewtide.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    split_batches_by_size,
)
from reviewtide.llm.bwt import min_label_per_window
from reviewtide.llm.census import Census, lookup_replies

# To bound the data per route, the route depends on the total bytes in the anchor's windows. Up to
# LIGHT_BYTES it is the first corpus segment containing the anchor, so that a duplicated page stays
# in one passage. Up to HEAVY_BYTES it is the anchor itself, and beyond that each window's own hash.
SEGMENT_BYTES = 2048
LIGHT_BYTES = 16 * 1024
HEAVY_BYTES = 256 * 1024
BY_ANCHOR, BY_WINDOW = -1, -2
WEIGHT_UNIT = 32
ANCHOR_FACTS = [("segment", "<u2"), ("weight", "<u2"), ("shared", "?")]
# Routes are indexed in batches of about this size so that the index fits in the CPU cache.
INDEX_BYTES = 128 * 1024

CUTS = "block int, starts array<long>, ends array<long>"
PASSAGES = f"route long, passage binary, doc_id long, {CUTS}"
FINDINGS = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def find_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    Texts are read as UTF-8 bytes, with null treated as empty. A byte is removed if it is part of a
    substring of ``min_length`` bytes that occurs in a document with a smaller ``doc_id``. Spans are
    maximal, half-open and sorted. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are ignored.
    """
    return _with_repeat_spans(
        docs.select(*_id_and_text_columns()), min_length, whole_characters=False
    )


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``. Null texts stay null.

    A partially matched multi-byte character is removed entirely. Other columns are unchanged.
    """
    passthrough = F.struct(
        F.col("text").isNull().alias("text"), docs.colRegex("`(?!text$).*`")
    )
    deduplicated_df = _with_repeat_spans(
        docs.select(*_id_and_text_columns(), passthrough.alias("others")),
        min_length,
        whole_characters=True,
    )
    text = F.when(~F.col("others.text"), F.col("kept").cast("string"))
    return deduplicated_df.select(
        [
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _id_and_text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.col("text").cast("binary")]


def _with_repeat_spans(
    docs: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    if length < 2:
        raise ValueError("min_length must be at least 2")
    census = Census.of(docs)

    def extract_block_passages(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _extract_passages(block, replies, census, length)

    def apply_block_cuts(block: pa.Table, cuts: pa.Table) -> pa.Table:
        return _apply_cuts(block, cuts, whole_characters)

    routes = census.take(
        docs, ANCHOR_FACTS, partial(_report, census, length), _choose_routes
    )
    cuts = (
        census.blocks(docs)
        .cogroup(routes)
        .applyInArrow(extract_block_passages, PASSAGES)
        .repartition(census.n_blocks, "route")
        .sortWithinPartitions("route", "passage", "doc_id")
        .mapInArrow(partial(_find_cuts, length), CUTS)
    )
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL(FINDINGS)])
    return (
        census.blocks(docs)
        .cogroup(census.by_block(cuts))
        .applyInArrow(apply_block_cuts, schema)
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that byte offsets are consistent across passes. Null ids sort last."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _flatten_texts_with_ids(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    block = _sort_block(block.select(["doc_id", "text"]))
    block = block.slice(0, len(block) - block["doc_id"].null_count)
    return block["doc_id"].to_numpy(), *flatten_bytes(block["text"])


def _report(census: Census, length: int, block: pa.Table) -> tuple[np.ndarray, dict]:
    _, data, offsets = _flatten_texts_with_ids(block)
    starts, ends, anchors = find_anchor_runs(data, offsets, length)
    keys = census.keys(anchors)
    order = np.argsort(keys)
    group_starts, _ = find_run_bounds(keys[order])
    rows = offsets_to_parent_indices(starts.searchsorted(offsets))
    earliest = np.minimum.reduceat(order, group_starts)
    latest = np.maximum.reduceat(order, group_starts)
    weight = np.add.reduceat((ends - starts + length - 1)[order], group_starts)
    return keys[earliest], {
        "segment": starts[earliest] // SEGMENT_BYTES,
        "weight": np.minimum(-(-weight // WEIGHT_UNIT), np.iinfo(np.uint16).max),
        "shared": rows[earliest] != rows[latest],
    }


def _choose_routes(
    records: np.ndarray, blocks: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    is_shared = records["shared"][starts] | (np.diff(starts, append=len(records)) > 1)
    weight = np.add.reduceat(records["weight"].astype(np.int64), starts) * WEIGHT_UNIT
    first_segment = np.minimum.reduceat(blocks << 16 | records["segment"], starts) + 1
    return np.select(
        [~is_shared, weight <= LIGHT_BYTES, weight <= HEAVY_BYTES],
        [0, first_segment, BY_ANCHOR],
        BY_WINDOW,
    )


def _extract_passages(
    block: pa.Table, replies: pa.Table, census: Census, length: int
) -> pa.Table:
    """Return a block's distinct passages, each with its ``starts`` in its earliest document.

    Occurrences in later documents of the block are always removed, so their cuts are appended
    directly as a row with a null passage.
    """
    doc_ids, data, offsets = _flatten_texts_with_ids(block)
    deduplicate = partial(_deduplicate_spans, doc_ids, memoryview(data), offsets)
    light_spans, heavy_spans = _route_spans(data, offsets, replies, census, length)
    # Deduplicate first, so a text found in a third of all documents is split into windows only once.
    *_, is_heavy_duplicate = deduplicate(heavy_spans)
    spans = np.hstack(
        [
            light_spans,
            _split_into_windows(data, heavy_spans[:, ~is_heavy_duplicate], length),
        ]
    )
    texts, min_doc_ids, codes, is_duplicate = deduplicate(spans)

    starts, _, routes = spans[:, ~is_duplicate][:, np.argsort(codes[~is_duplicate])]
    list_offsets = sizes_to_offsets(np.bincount(codes[~is_duplicate]))
    block_id = block["block"][0]
    passages = {
        "route": routes[list_offsets[:-1]],
        "passage": pa.array(texts, pa.binary()),
        "doc_id": min_doc_ids,
        "block": pa.repeat(block_id, len(texts)),
        "starts": pa.ListArray.from_arrays(list_offsets, starts),
    }
    starts, ends, _ = np.hstack(
        [heavy_spans[:, is_heavy_duplicate], spans[:, is_duplicate]]
    )
    cuts = pa.table(
        _merge_cuts_by_block(
            [np.stack([np.full_like(starts, block_id.as_py()), starts, ends])]
        )
    )
    cuts = cuts.append_column("route", cuts["block"].cast(pa.int64()))
    return pa.concat_tables([pa.table(passages), cuts], promote_options="default")


def _deduplicate_spans(
    doc_ids: np.ndarray, data: memoryview, offsets: np.ndarray, spans: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the spans by their text.

    Returns the distinct texts, the smallest ``doc_id`` of each text, the code of each span, and a
    mask of the spans whose text occurs in an earlier document.
    """
    code_by_text: dict[bytes, int] = {}
    starts, ends = map(memoryview, np.ascontiguousarray(spans[:2]))
    texts = (bytes(data[start:end]) for start, end in zip(starts, ends))
    codes = np.fromiter(
        (code_by_text.setdefault(text, len(code_by_text)) for text in texts), np.int64
    )
    span_doc_ids = doc_ids[offsets.searchsorted(spans[0], "right") - 1]
    min_doc_ids = np.full(len(code_by_text), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, span_doc_ids)
    return list(code_by_text), min_doc_ids, codes, span_doc_ids > min_doc_ids[codes]


def _route_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    replies: pa.Table,
    census: Census,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, ends, routes) for spans to shuffle whole and spans to split into windows."""
    starts, ends, anchors = find_anchor_runs(data, offsets, length)
    keys = census.keys(anchors)
    route_codes = lookup_replies(replies, keys)
    starts, ends, keys, route_codes = (
        column[route_codes != 0] for column in (starts, ends, keys, route_codes)
    )
    routes = np.where(route_codes > 0, route_codes, ~keys)
    # Adjacent runs are preceded by the same number of unshared windows.
    group_starts, group_ends = find_run_bounds(
        routes, starts - sizes_to_offsets(ends - starts)[:-1]
    )
    spans = np.stack(
        [starts[group_starts], ends[group_ends - 1] + length - 1, routes[group_starts]]
    )
    is_heavy = route_codes[group_starts] == BY_WINDOW
    return spans[:, ~is_heavy], spans[:, is_heavy]


def _split_into_windows(data: np.ndarray, spans: np.ndarray, length: int) -> np.ndarray:
    """Explode the spans into one span per window, using the window's hash as its route."""
    starts, ends, _ = spans
    if not len(starts):
        return spans
    hashes = hash_byte_windows(data[concat_ranges(starts, ends)], length).view(np.int64)
    valid_indices = np.flatnonzero(
        valid_window_mask(sizes_to_offsets(ends - starts), length)
    )
    window_starts = concat_ranges(starts, ends - length + 1)
    return np.stack([window_starts, window_starts + length, hashes[valid_indices]])


def _find_cuts(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield cuts from passages sorted by route, text and document, indexing only complete routes."""
    pending = []
    for batch in split_batches_by_size(batches, "starts"):
        yield batch.filter(batch["passage"].is_null()).select(
            ["block", "starts", "ends"]
        )
        new_passages = pa.table(batch.filter(batch["passage"].is_valid()))
        passages = pa.concat_tables([*pending, new_passages])
        if not len(passages):
            continue
        # A passage only needs to be indexed for the earliest document that contains it.
        is_duplicate = _has_earlier_copy(passages)
        duplicate_cuts = _full_passage_cuts(passages.filter(is_duplicate))
        passages = passages.filter(~is_duplicate)
        last_route_start = find_run_bounds(passages["route"].to_numpy())[0][-1]
        yield _merge_cuts_by_block(
            [
                duplicate_cuts,
                *_search_routes(passages.slice(0, last_route_start), length),
            ]
        )
        pending = [passages.slice(last_route_start)]
    for passages in pending:
        yield _merge_cuts_by_block(list(_search_routes(passages, length)))


def _search_routes(passages: pa.Table, length: int) -> Iterator[np.ndarray]:
    """Yield the cuts for complete routes, skipping single-passage routes as they cannot match."""
    starts, ends = find_run_bounds(passages["route"].to_numpy())
    passages = passages.filter(np.repeat(ends - starts > 1, ends - starts))
    starts, ends = find_run_bounds(passages["route"].to_numpy())
    route_byte_offsets = sizes_to_offsets(
        pc.binary_length(passages["passage"]).to_numpy()
    )[starts]
    for group_start, group_end in zip(
        *find_run_bounds(route_byte_offsets // INDEX_BYTES)
    ):
        yield _find_cuts_by_index(
            passages[starts[group_start] : ends[group_end - 1]], length
        )


def _has_earlier_copy(passages: pa.Table) -> np.ndarray:
    codes = passages["passage"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    starts, ends = find_run_bounds(codes)
    return doc_ids > np.repeat(doc_ids[starts], ends - starts)


def _find_cuts_by_index(passages: pa.Table, length: int) -> np.ndarray:
    data, offsets = flatten_bytes(passages["passage"])
    is_valid = valid_window_mask(offsets, length)
    window_doc_ids = np.repeat(passages["doc_id"].to_numpy(), np.diff(offsets))
    window_doc_ids[~is_valid] = np.iinfo(np.int64).max
    is_duplicate = is_valid & (
        min_label_per_window(data, window_doc_ids, length) < window_doc_ids
    )
    starts, ends = find_run_bounds(is_duplicate)
    starts, ends = starts[is_duplicate[starts]], ends[is_duplicate[starts]] + length - 1
    rows = offsets.searchsorted(starts, "right") - 1
    locations = passages.select(["block", "starts"]).take(rows)
    return _to_block_cuts(locations, starts - offsets[rows], ends - offsets[rows])


def _full_passage_cuts(passages: pa.Table) -> np.ndarray:
    sizes = pc.binary_length(passages["passage"]).to_numpy()
    return _to_block_cuts(passages, np.zeros_like(sizes), sizes)


def _to_block_cuts(
    passages: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Map one span per passage to (blocks, starts, ends) for every occurrence in its block."""
    start_lists = passages["starts"].combine_chunks()
    rows = offsets_to_parent_indices(start_lists.offsets.to_numpy())
    positions = start_lists.flatten().to_numpy()
    return np.stack(
        [
            passages["block"].to_numpy()[rows],
            positions + starts[rows],
            positions + ends[rows],
        ]
    )


def _merge_cuts_by_block(cuts: list[np.ndarray]) -> pa.RecordBatch:
    """Merge overlapping cuts and return one row per block."""
    blocks, starts, ends = np.hstack([np.empty((3, 0), np.int64), *cuts])
    starts = starts[np.lexsort((starts, blocks))]
    ends = ends[np.lexsort((ends, blocks))]
    blocks = np.sort(blocks).astype(np.int32)
    group_starts, group_ends = find_run_bounds(
        blocks, np.cumsum(starts >= np.roll(ends, 1))
    )
    block_starts, _ = find_run_bounds(blocks[group_starts])
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(block_starts, len(group_starts))
    )
    return pa.record_batch(
        [
            blocks[group_starts[block_starts]],
            to_list_array(starts[group_starts]),
            to_list_array(ends[group_ends - 1]),
        ],
        names=["block", "starts", "ends"],
    )


def _apply_cuts(block: pa.Table, cuts: pa.Table, whole_characters: bool) -> pa.Table:
    block = _sort_block(block)
    data, offsets = flatten_bytes(block["text"])
    starts, ends = (
        np.sort(pc.list_flatten(cuts[column]).to_numpy())
        for column in ("starts", "ends")
    )
    rows = offsets.searchsorted(starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts -= is_continuation_byte[starts] & (starts > offsets[rows])
            ends += is_continuation_byte[ends] & (ends < offsets[rows + 1])
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    group_starts, group_ends = find_run_bounds(rows, group_ids)
    starts = starts[group_starts]
    ends = ends[group_ends - 1]
    rows = rows[group_starts]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = rows.searchsorted(np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    return (
        block.drop_columns(["block", "text"])
        .append_column("n_bytes", pa.array(np.diff(offsets)))
        .append_column("removed", pa.ListArray.from_arrays(span_offsets, spans))
        .append_column("kept", kept_bytes)
    )
