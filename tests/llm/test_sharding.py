import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewtide.llm import queries
from reviewtide.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples

ROWS = [(doc_id, "same" if doc_id % 3 else f"text {doc_id}") for doc_id in range(1003)]


def assert_shards_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert set(shard_sizes) <= set(range(n_shards))
    assert {
        shard_sizes[shard] - len(rows) // n_shards for shard in range(n_shards)
    } <= {0, 1}
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_matches_sequential_swaps(spark):
    size = F.col("id")
    steps = F.sequence(F.lit(0).cast("long"), size - 1)
    swap_indices_col = F.transform(
        steps, lambda step: F.pmod(F.xxhash64(size, step), step + 1)
    )
    for swap_indices, positions in (
        spark.range(1, 200).select(swap_indices_col, fisher_yates(size, size)).collect()
    ):
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_approximately_uniform(spark):
    permutation_counts_df = (
        spark.range(12_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("order"))
        .count()
    )
    counts = [row["count"] for row in permutation_counts_df.collect()]
    assert len(counts) == 24 and 400 < min(counts) and max(counts) < 600


def test_order_depends_on_seed_but_not_partitioning(spark, many_partitions):
    def collect_sharded_rows(seed, n_partitions):
        docs_df = make_documents_df(spark, ROWS, partitions=n_partitions)
        return sorted(
            shuffle_into_shards(docs_df, 8, seed, bucket_bytes=4000).collect()
        )

    baseline = collect_sharded_rows(1, 1)
    assert_shards_balanced_and_contiguous(baseline, 8)
    assert baseline == collect_sharded_rows(1, 7) != collect_sharded_rows(2, 1)
    assert 400 < sum(row.doc_id for row in baseline if row.shard == 0) / 126 < 600


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    docs_df = make_documents_df(spark, rows).withColumns(
        {
            "shard": F.lit("old"),
            "bucket": F.lit(1),
            "row": F.create_map(F.lit("k"), F.lit(2)),
        }
    )
    written_rows = write_shards(docs_df, str(tmp_path / "shards"), 4).collect()
    assert_shards_balanced_and_contiguous(written_rows, 4)
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in written_rows
    ) == to_sorted_tuples(rows)
    assert all((row.bucket, row.row) == (1, {"k": 2}) for row in written_rows)


def test_plan_has_no_python_udfs(spark, capsys):
    shuffle_into_shards(make_documents_df(spark, ROWS), 8).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_query_shards_all_sample_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    actual = queries.shuffled_shards(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(actual, 8)
    assert sorted(row[:3] for row in actual) == sorted(
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()))
        for doc in docs
    )
