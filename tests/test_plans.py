"""Test physical plans for the scan, shuffle and join behavior needed at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.operators import reports as report_operators
from reviewtide.operators.fetching import lookup_join
from reviewtide.operators.skew import look_up
from reviewtide.operators.tallies import filter_games, build_tallies
from reviewtide.queries import (
    dashboard,
    evaluation,
    ingest,
    learning,
    reports,
    series,
    streams,
    upkeep,
)
from reviewtide.queries.inputs import tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def whole_plan_of(spark, sample_dir, monkeypatch):
    """Capture every plan a query checkpoints, writes or returns, with auto-broadcast disabled."""
    plans, dataframe_cls = [], type(spark.range(0))
    explain = spark._jvm.PythonSQLUtils.explainString

    def record_plan(df):
        plans.append(explain(df._jdf.queryExecution(), "formatted"))

    def with_plan_recording(action):
        def wrapper(df_or_writer, *args, **kwargs):
            record_plan(
                df_or_writer
                if isinstance(df_or_writer, dataframe_cls)
                else df_or_writer._df
            )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    def collect_plans(query):
        record_plan(query(spark, sample_dir))
        return "\n".join(plans)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_recording(dataframe_cls.checkpoint)
    )
    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_recording(getattr(DataFrameWriter, name))
        )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield collect_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def by_name(query):
    return query.__name__


def get_shuffle_inputs(plan):
    """Return the input columns of each shuffle in the plan, one string per shuffle."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.pivot_comparison,
        reports.rolling_trend,
        reports.helpfulness_rank,
        reports.playtime_recommend,
        reports.sentiment_vs_verdict,
        dashboard.game_catalog,
        dashboard.select_feed,
        series.spike_impact,
        series.seasonal_decomposition,
        learning.temporal_split,
        learning.select_features,
        evaluation.roc_auc,
        evaluation.approx_roc_auc,
        evaluation.roc_curve,
    ],
    ids=by_name,
)
def test_numeric_queries_run_parallel_in_jvm_and_prune_review_text(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|review_text", plan
    )


def test_game_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    reviews_df = filter_games(*tables(spark, sample_dir, "reviews"), [1, 2])
    plan = plan_of(report_operators.day_over_day(build_tallies(reviews_df)))
    assert "PushedFilters: [In(appid, [1,2])]" in plan
    assert "ReadSchema: struct<appid:bigint,timestamp_created:timestamp>" in plan


def test_gap_filling_and_decomposition_share_one_shuffle_of_daily_rows(
    spark, sample_dir, plan_of
):
    assert (
        len(
            get_shuffle_inputs(
                plan_of(series.seasonal_decomposition(spark, sample_dir))
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query", [dashboard.helpful_reviews, dashboard.select_feed], ids=by_name
)
def test_top_n_applies_partial_limit_before_each_shuffle(whole_plan_of, query):
    assert len(re.findall(r"row_number\(\), \d+, Partial", whole_plan_of(query))) == 2


@pytest.mark.parametrize("many", [False, True], ids=["few_chosen", "many_chosen"])
@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (upkeep.unscored_reviews, 1),
        (dashboard.helpful_reviews, 2),
        (dashboard.sample_reviews, 2),
    ],
)
def test_review_text_is_shuffled_at_most_once(
    whole_plan_of, monkeypatch, query, scans, many
):
    if many:
        monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
    plan = whole_plan_of(query)
    assert sum("review_text" in columns for columns in get_shuffle_inputs(plan)) == many
    assert len(re.findall("ReadSchema: .*review_text", plan)) == scans


@pytest.mark.parametrize(
    "query", [ingest.read_review_pages, ingest.ingest_reviews], ids=by_name
)
def test_pages_are_parsed_once_and_never_shuffled(whole_plan_of, query):
    plan = whole_plan_of(query)
    assert len(re.findall("ReadSchema: .*page_no.*body", plan)) == 1
    assert plan.count("StructField(success,") == 1
    assert not re.search(
        "page_no.*body|review_text", "\n".join(get_shuffle_inputs(plan))
    )


def test_small_batch_prefilters_scores_before_shuffle(whole_plan_of):
    plan = whole_plan_of(streams.stream_daily_activity)
    batch_plans = [
        section
        for section in plan.split("== Physical Plan ==")
        if "review_scores" in section
    ]
    assert len(batch_plans) == 3
    for batch_plan in batch_plans:
        assert re.search(r"Exchange.*\n.*BroadcastHashJoin LeftSemi", batch_plan)


def test_lookup_join_returns_matching_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
    matched_df = lookup_join(spark.range(-500, 500), spark.range(-700, 700, 7), ["id"])
    assert sorted(row.id for row in matched_df.collect()) == list(range(-497, 500, 7))


def test_hot_key_is_spread_across_partitions_without_broadcast(
    spark, whole_plan_of, many_partitions, monkeypatch
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
    skewed_df = spark.range(1_500_000).withColumn(
        "appid", F.expr("if(id % 3 = 0, 1, id % 1000)")
    )
    joined_df = look_up(skewed_df, spark.range(1000).toDF("appid"), "appid", "id")
    hot_key_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("appid") == 1)
    )
    assert max(count for _, count in hot_key_counts_df.collect()) < 250_000
    for columns in get_shuffle_inputs(whole_plan_of(learning.train_logistic_by_game)):
        assert "values" not in columns or re.search(
            "_part|_slice|timestamp_created", columns
        )


def test_each_series_is_fitted_once(spark, sample_dir, plan_of):
    assert (
        plan_of(series.arima_forecast(spark, sample_dir)).count(") ArrowEvalPython")
        == 1
    )
