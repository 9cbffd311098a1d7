"""Test that skew-resistant operators match plain windows and joins across many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.operators import ordering, reports
from reviewtide.operators.skew import find_hot_keys, salted_join
from tests.support import make_df, review, values

pytestmark = pytest.mark.usefixtures("many_partitions")

SORT_COLUMNS = ["value", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where half the rows share a key and half tie on `value`."""
    return spark.range(20_000, numPartitions=7).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 31) AS key",
        "if(id % 4 < 2, 0, nullif(pmod(hash(id), 50), 7)) AS value",
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(cluster, "BROADCAST_BYTES", 0)


def test_row_numbers_match_global_window(rows):
    numbered_df, row_count = ordering.number_rows(rows, SORT_COLUMNS)
    assert row_count == 20_000
    expected_position = F.row_number().over(Window.orderBy(*SORT_COLUMNS))
    assert values(numbered_df, "id", "position") == values(
        rows, "id", expected_position
    )


def test_group_positions_match_partitioned_window(rows, either_join):
    window = Window.partitionBy("key")
    expected = values(
        rows,
        "id",
        F.row_number().over(window.orderBy(*SORT_COLUMNS)),
        F.count("*").over(window),
    )
    numbered_df = ordering.add_group_position(rows, ["key"], SORT_COLUMNS)
    assert values(numbered_df, "id", "position", "group_size") == expected


def test_slices_are_balanced_despite_hot_key_and_ties(rows):
    sliced_df = ordering.materialize_sorted_slices(rows, ["key", *SORT_COLUMNS])
    assert (
        max(values(sliced_df.groupBy(ordering.SLICE_COL).count(), "count"))
        < 1.5 * 20_000 / 8
    )


def test_running_totals_accumulate_across_slices(rows):
    window = Window.partitionBy("key")
    preceding_sum = F.sum("id").over(window.orderBy(*SORT_COLUMNS)) - F.col("id")
    sliced_df = ordering.materialize_sorted_slices(rows, ["key", *SORT_COLUMNS])
    totals_df = ordering.add_running_totals(sliced_df, ["key"], SORT_COLUMNS, ["id"])
    expected = values(rows, "id", preceding_sum, F.sum("id").over(window))
    assert values(totals_df, "id", "id_before", "id_total") == expected


@pytest.mark.parametrize("limit", [1, 200, 20_000])
def test_salted_top_n_matches_unsalted_window(rows, limit):
    position = F.row_number().over(Window.partitionBy("key").orderBy(*SORT_COLUMNS))
    expected = [row for row in values(rows, "id", position) if row[1] <= limit]
    assert (
        values(
            ordering.salted_top_n_per_group(rows, ["key"], SORT_COLUMNS, limit),
            "id",
            "position",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    reviews_df = spark.range(60_000).selectExpr(
        "string(id) AS recommendation_id",
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END AS appid",
    )
    games_df = spark.range(1_000).selectExpr("id AS appid", "string(id) AS name")
    hot_keys_df = find_hot_keys(reviews_df, "appid", rows_per_part=2_000)
    assert set(values(hot_keys_df, "appid")) == {None, -1, 1}
    salted_df = salted_join(reviews_df, games_df, "appid", how, hot_keys_df)
    expected_df = reviews_df.join(games_df, "appid", how)
    assert salted_df.columns == expected_df.columns
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_tied_votes_share_percentile_rank_but_not_quartile(spark, either_join):
    reviews = [review(review_id, votes_up=4) for review_id in (10, 11, 12, 8, 9)] + [
        review(1, appid=2)
    ]
    ranked_df = reports.helpfulness_rank(make_df(spark, reviews))
    assert values(
        ranked_df, "recommendation_id", "helpfulness_quartile", "percentile_rank"
    ) == [
        ("1", 1, 0),
        ("10", 1, 0),
        ("11", 1, 0),
        ("12", 2, 0),
        ("8", 3, 0),
        ("9", 4, 0),
    ]
