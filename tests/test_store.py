"""Test versioned tables, stores, landing files and the shared checkpoint directory."""

import json
from dataclasses import replace
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.cluster import create_local_df
from reviewtide.operators.ordering import number_rows
from reviewtide.queries import ingest, reports
from reviewtide.schemas import LONG, STRING, record
from reviewtide.sources import tables
from reviewtide.sources.store import Store
from reviewtide.sources.tables import VersionedTable
from tests.support import (
    make_review_entry,
    list_paths_recursively,
    make_df,
    make_review_page,
    review,
    values,
    write_tables,
)

KEY_VALUE_SCHEMA = record(key=LONG, value=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA, ["key"])


def make_key_value_df(table, mapping):
    return create_local_df(table.spark, mapping.items(), KEY_VALUE_SCHEMA)


def read_key_values(table):
    return values(table.read(), "key", "value")


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert read_key_values(table) == [] and table.read().schema == KEY_VALUE_SCHEMA


def test_mixed_writes_apply_in_order_and_compaction_preserves_rows(table):
    table.append(make_key_value_df(table, {9: "gone"}))
    table.replace(make_key_value_df(table, {1: "a", 2: "b"}))
    table.upsert(make_key_value_df(table, {2: "z", 3: "c"}))
    table.append(make_key_value_df(table, {4: "d", 5: "e"}))
    table.upsert(make_key_value_df(table, {2: None, 4: "f"}))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "f"), (5, "e")]
    assert read_key_values(table) == expected and len(table.versions.superseded()) == 1
    table.compact()
    assert read_key_values(table) == expected and len(table.versions.superseded()) == 5


def test_file_format_can_change_between_writes(table):
    rows_by_format = {"orc": {1: "a", 2: "b"}, "json": {2: "c"}, "parquet": {3: ""}}
    for file_format, rows in rows_by_format.items():
        replace(table, file_format=file_format).upsert(make_key_value_df(table, rows))
    assert read_key_values(table) == [(1, "a"), (2, "c"), (3, "")]


def test_too_many_pending_upserts_trigger_compaction(table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for key in (1, 2, 1):
        table.upsert(make_key_value_df(table, {key: "a"}))
    assert [version.kind for version in table.versions.current()] == ["replace"]
    assert read_key_values(table) == [(1, "a"), (2, "a")]


def test_reads_have_snapshot_isolation(table):
    table.replace(make_key_value_df(table, {1: "a"}))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("b")))
    assert values(snapshot_df, "value") == ["a"] and read_key_values(table) == [
        (1, "b")
    ]


def test_failed_and_uncommitted_writes_are_not_visible(table):
    table.replace(make_key_value_df(table, {1: "a"}))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", F.raise_error("stop")))
    with pytest.raises(KeyboardInterrupt), table.versions.write(
        "append"
    ) as version_dir:
        make_key_value_df(table, {2: "half"}).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert read_key_values(table) == [(1, "a")]
    table.append(make_key_value_df(table, {2: "b"}))
    assert read_key_values(table) == [(1, "a"), (2, "b")]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = spark.range(1_000, numPartitions=4).selectExpr(
        "id AS key", "string(id) AS value"
    )
    table.replace(df.mapInArrow(fail_first_attempt, KEY_VALUE_SCHEMA))
    numbered_df, _ = number_rows(
        table.read().mapInArrow(fail_first_attempt, KEY_VALUE_SCHEMA), ["key"]
    )
    assert values(numbered_df, "key", "position") == [
        (key, key + 1) for key in range(1_000)
    ]


def test_empty_append_and_upsert_create_no_version(table):
    table.append(make_key_value_df(table, {}))
    table.upsert(make_key_value_df(table, {}))
    assert table.versions.current() == []


def test_sandbox_writes_do_not_modify_source_store(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, reviews=[review(1)]))
    paths_before = list_paths_recursively(tmp_path)
    sandbox = store.sandbox()
    sandbox.reviews.append(make_df(spark, [review(2)]))
    assert values(sandbox.reviews.read(), "recommendation_id") == ["1", "2"]
    assert list_paths_recursively(tmp_path) == paths_before
    assert spark.conf.get("spark.checkpoint.dir") in sandbox.root


def test_missing_data_dir_raises(spark, tmp_path):
    for query in (reports.rolling_trend, ingest.accept_pages):
        with pytest.raises(FileNotFoundError):
            query(spark, str(tmp_path / "missing"))


def test_ad_hoc_sql_binds_typed_parameters(spark, tmp_path):
    store = Store(
        spark, write_tables(tmp_path, reviews=[review(1), review(2, appid=5)])
    )
    result_df = store.sql("SELECT * FROM reviews WHERE appid = :game", game=5)
    assert values(result_df, "recommendation_id") == ["2"]


def test_json_and_parquet_pages_are_read_identically(spark, tmp_path):
    pages = [
        make_review_page(1, 1, [make_review_entry(1)]),
        make_review_page(1, 2, body=None),
    ]
    json_dir = tmp_path / "json" / "review_pages.json"
    json_dir.mkdir(parents=True)
    for i, page in enumerate(pages):
        (json_dir / f"{i}.json").write_text(
            json.dumps(page, default=lambda ts: ts.isoformat())
        )
    json_df = ingest.read_review_pages(spark, str(json_dir.parent))
    parquet_df = ingest.read_review_pages(
        spark, write_tables(tmp_path, review_pages=pages)
    )
    assert sorted(json_df.collect()) == sorted(parquet_df.collect())


def test_broadcast_decision_uses_measured_byte_size(table, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", 1_000)
    stored_df = make_key_value_df(table, {1: "a", 2: "b"})
    small_df = make_key_value_df(table, {7: "a"})
    large_df = make_key_value_df(table, {7: "a", 8: "é" * 500})
    assert values(
        cluster.prefilter_by_batch_keys(stored_df, small_df, ["value"]), "key"
    ) == [1]
    assert values(
        cluster.prefilter_by_batch_keys(stored_df, large_df, ["value"]), "key"
    ) == [1, 2]


def test_configured_checkpoint_dir_overrides_existing_one():
    context = mock.Mock(master="local", getCheckpointDir=lambda: "file:/scratch/1")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    cluster.get_shared_dir(session)
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
