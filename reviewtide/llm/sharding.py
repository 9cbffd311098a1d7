"""Seeded global shuffle and sharding of a corpus, in two passes and without Python UDFs.

The first pass partitions rows by a seeded hash into buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation
(Rao 1961, Sandelius 1962), which is split into shards of equal length.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import broadcast_if_small, materialize, get_shuffle_partitions
from reviewtide.llm.sizes import estimate_corpus_bytes
from reviewtide.operators.ordering import SLICE_COL, add_running_totals

BUCKET_BYTES = 4 * 1024 * 1024
BUCKETS_PER_TASK = 8
# Running totals of bucket sizes are computed per slice, so no single task processes every bucket.
BUCKETS_PER_SLICE = 4096


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard row counts differ by at most one. The order depends only on ids, texts, ``seed`` and
    ``bucket_bytes``, not on partitioning. Every row is assigned, including duplicate and all-null
    rows. Existing ``shard`` and ``slot`` columns are replaced; all others pass through unchanged.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    docs = docs.drop("shard", "slot")
    n_buckets = math.ceil(estimate_corpus_bytes(docs) / bucket_bytes)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucketed = docs.select(
        F.pmod(row_hash, F.lit(n_buckets)).alias("bucket"),
        F.struct(row_hash.alias("draw"), F.struct("*").alias("row")).alias("record"),
    )
    n_partitions = max(
        math.ceil(n_buckets / BUCKETS_PER_TASK),
        get_shuffle_partitions(docs.sparkSession),
    )
    buckets = (
        bucketed.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .join(broadcast_if_small(_compute_bucket_offsets(bucketed)), "bucket")
    )

    # collect_list order is nondeterministic, so sort each bucket by row hash before permuting it.
    sorted_keys = F.sort_array(
        F.transform(
            "records", lambda record, index: F.struct(record["draw"], index.alias("at"))
        )
    )
    permutation = fisher_yates(F.size("records"), F.xxhash64(F.lit(seed), "bucket"))
    positioned_rows = F.zip_with(
        sorted_keys,
        permutation,
        lambda source, target_index: F.struct(
            (F.col("rows_before") + target_index).alias("position"),
            F.col("records")[source["at"]]["row"].alias("row"),
        ),
    )
    shard = F.expr(f"position * {n_shards:d} div rows_total")
    shard_start = F.expr(f"(shard * rows_total + {n_shards - 1:d}) div {n_shards:d}")
    return (
        buckets.select("rows_total", F.inline(positioned_rows))
        .withColumn("shard", shard.cast("int"))
        .select("row.*", "shard", (F.col("position") - shard_start).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write shuffled ``docs`` to a new ``path`` as Parquet partitioned by shard; read it back."""
    shuffled = shuffle_into_shards(docs, n_shards, seed)
    sorted_docs = shuffled.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("rows"))
    sliced = sizes.withColumn(SLICE_COL, F.floor(F.col("bucket") / BUCKETS_PER_SLICE))
    totals = add_running_totals(sliced, [], ["bucket"], ["rows"])
    return materialize(totals.select("bucket", "rows_before", "rows_total"))


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return the final position of each of ``size`` items after a seeded Fisher-Yates shuffle.

    Step ``i`` swaps position ``i`` with the drawn position ``xxhash64(seed, i) mod (i + 1)``. Spark
    arrays are immutable, so each swap would copy the array. Instead, each item is traced: its own
    step moves it to the drawn position, and whenever a later step draws its current position, it
    moves to that step's position. This gives the same permutation in ``size * log(size)`` time.
    """
    size = size.cast("long")
    steps = F.sequence(F.lit(0).cast("long"), size - 1)

    def draw_position(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1)

    def make_visit(position: Column, step: Column, is_drawn: bool) -> Column:
        return F.struct(
            position.alias("place"), step.alias("step"), F.lit(is_drawn).alias("drawn")
        )

    def link_visits(visits: Column) -> Column:
        def add_next_position(visit: Column, index: Column) -> Column:
            # A step that draws its own position visits it twice, and the swap is a no-op.
            is_self_swap = F.get(visits, index + 1)["step"] == visit["step"]
            next_visit = F.get(visits, index + F.when(is_self_swap, 2).otherwise(1))
            return visit.withField(
                "to", F.when(next_visit["place"] == visit["place"], next_visit["step"])
            )

        return F.transform(visits, add_next_position)

    def resolve_final_positions(visits: Column) -> Column:
        next_positions = F.transform(
            F.filter(visits, lambda visit: ~visit["drawn"]),
            lambda visit: F.coalesce(visit["to"], visit["place"]),
        )
        chain_ends = F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(size))),
            next_positions,
            lambda acc, _: F.transform(
                acc, lambda position: F.get(acc, position.cast("int"))
            ),
        )
        drawn_visits = F.filter(visits, lambda visit: visit["drawn"])

        def resolve_visit(ends: Column, visit: Column) -> Column:
            end = F.coalesce(F.get(ends, visit["to"].cast("int")), visit["place"])
            return F.struct(visit["step"], end.alias("end"))

        resolved = _eval_once(
            chain_ends,
            lambda ends: F.transform(
                drawn_visits, lambda visit: resolve_visit(ends, visit)
            ),
        )
        return F.sort_array(resolved)["end"]

    visits = F.concat(
        F.transform(steps, lambda step: make_visit(step, step, False)),
        F.transform(steps, lambda step: make_visit(draw_position(step), step, True)),
    )
    return _eval_once(
        _eval_once(F.sort_array(visits), link_visits), resolve_final_positions
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
