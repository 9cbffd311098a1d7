"""Tests for warehouse copies in other file formats, reconciliation and timestamp validation."""

import pytest
from pyspark.sql import functions as F

from reviewtide.operators.quality import find_invalid_timestamps
from reviewtide.plans.warehouse import copy_store, reconcile, register_tables
from reviewtide.queries import reports, reports_sql
from reviewtide.sources.store import Store
from tests.support import (
    assert_matches_sql,
    parse_utc,
    make_df,
    review,
    values,
    write_tables,
)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_copy_matches_source_store_and_is_queryable(
    spark, awkward_dir, tmp_path, file_format
):
    store = Store(spark, awkward_dir)
    target_dir = str(tmp_path / "warehouse")
    register_tables(copy_store(store, target_dir, file_format), f"in_{file_format}")
    assert list(tmp_path.rglob(f"*.{file_format}")) and not list(
        tmp_path.rglob("*.parquet")
    )
    assert reconcile(
        store, Store.open(spark, target_dir), str(tmp_path / "differences")
    ).isEmpty()
    assert_matches_sql(
        reports.weekly_trend(spark, target_dir), reports_sql.WEEKLY_TREND, awkward_dir
    )
    assert (
        spark.table(f"in_{file_format}.games").exceptAll(store.games.read()).isEmpty()
    )


def test_reconcile_reports_missing_rows_and_changed_columns(spark, tmp_path):
    store_reviews = [
        review(1),
        review(2),
        review(3, votes_up=0, language=""),
        review(4),
    ]
    warehouse_reviews = [
        review(2),
        review(3, review_text="Fun"),
        review(4, "2024-01-01 00:00:00.000001"),
    ]
    store = Store(spark, write_tables(tmp_path / "store", reviews=store_reviews))
    warehouse = Store(
        spark,
        write_tables(
            tmp_path / "other", reviews=warehouse_reviews, games=[{"appid": 7}]
        ),
    )
    assert values(
        reconcile(store, warehouse, str(tmp_path / "out")).select(F.array("*")), "*"
    ) == [
        ["games", "7", "only_in_warehouse", None],
        ["reviews", "1", "only_in_store", None],
        ["reviews", "3", "changed", "review_text,language,votes_up"],
        ["reviews", "4", "changed", "timestamp_created,timestamp_updated"],
    ]


def test_timestamp_validation_has_microsecond_precision_and_does_not_overflow(spark):
    cutoff = parse_utc("2024-01-01")
    boundary_df = make_df(
        spark, [review("sound"), review("late", "2024-01-01 00:00:00.000001")]
    )
    extreme_micros = {"timestamp_created": 2**63 - 1, "timestamp_updated": -(2**63)}
    extreme_df = make_df(spark, [review("far")]).withColumns(
        {
            name: F.timestamp_micros(F.lit(micros))
            for name, micros in extreme_micros.items()
        }
    )
    findings_df = find_invalid_timestamps(boundary_df.union(extreme_df), cutoff, cutoff)
    assert values(findings_df, "recommendation_id", "finding", "seconds_off") == [
        ("far", "created_in_future", (2**63 - 1) // 10**6 - int(cutoff.timestamp())),
        ("far", "updated_before_created", (2**64 - 1) // 10**6),
        ("late", "created_in_future", 0),
        ("late", "updated_in_future", 0),
    ]
