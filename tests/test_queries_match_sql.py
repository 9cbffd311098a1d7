"""Test that every query expressible in SQL matches the rows and schema of its reference SQL."""

import pytest

from reviewtide.plans.ingest import NothingPulledError
from reviewtide.queries import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    reports.pivot_comparison: reports_sql.PIVOT_COMPARISON,
    reports.rolling_trend: reports_sql.ROLLING_TREND,
    reports.helpfulness_rank: reports_sql.HELPFULNESS_RANK,
    reports.day_over_day: reports_sql.DAY_OVER_DAY,
    reports.playtime_recommend: reports_sql.PLAYTIME_RECOMMEND,
    reports.prolific_reviewers: reports_sql.PROLIFIC_REVIEWERS,
    reports.sentiment_vs_verdict: reports_sql.SENTIMENT_VS_VERDICT,
    reports.weekly_trend: reports_sql.WEEKLY_TREND,
    reports.weekly_trend_sunday: reports_sql.WEEKLY_TREND_SUNDAY,
    reports.run_reports: reports_sql.REPORT_SIZES,
    dashboard.game_catalog: dashboard_sql.GAME_CATALOG,
    dashboard.review_counts: dashboard_sql.REVIEW_COUNTS,
    dashboard.enriched_reviews: dashboard_sql.ENRICHED_REVIEWS,
    dashboard.scored_reviews: dashboard_sql.SCORED_REVIEWS,
    dashboard.reviews_with_reviewers: dashboard_sql.REVIEWS_WITH_REVIEWERS,
    dashboard.game_overview: dashboard_sql.GAME_OVERVIEW,
    dashboard.game_media: dashboard_sql.GAME_MEDIA,
    dashboard.compare_games: dashboard_sql.GAME_COMPARISON,
    dashboard.daily_activity: dashboard_sql.DAILY_ACTIVITY,
    dashboard.pivot_summary_signed: dashboard_sql.PIVOT_SUMMARY_SIGNED,
    dashboard.playtime_recommend_right: dashboard_sql.PLAYTIME_RECOMMEND_RIGHT,
    dashboard.sentiment_crosstab: dashboard_sql.SENTIMENT_CROSSTAB,
    dashboard.helpful_reviews: dashboard_sql.HELPFUL_REVIEWS,
    dashboard.sample_reviews: dashboard_sql.SAMPLE_REVIEWS,
    dashboard.review_records: dashboard_sql.REVIEW_RECORDS,
    dashboard.select_feed: dashboard_sql.REVIEW_FEEDS,
    dashboard.dashboard_tables: dashboard_sql.PANEL_SIZES,
    ingest.read_review_pages: ingest_sql.PAGE_CONTENTS,
    ingest.accept_pages: ingest_sql.PAGE_LEDGER,
    ingest.flatten_reviews: ingest_sql.PULLED_REVIEWS,
    ingest.extract_reviewers: ingest_sql.LATEST_COUNTERS,
    ingest.rejected_reviews: ingest_sql.REJECTED_ENTRIES,
    ingest.ingest_audit: ingest_sql.RUN_AUDIT,
    ingest.game_names: ingest_sql.GAME_NAMES,
    ingest.insert_games: ingest_sql.GAMES_AFTER_LOAD,
    ingest.upsert_reviewers: ingest_sql.REVIEWERS_AFTER_LOAD,
    ingest.ingest_reviews: ingest_sql.REVIEWS_AFTER_LOAD,
    upkeep.unscored_reviews: upkeep_sql.UNSCORED_REVIEWS,
    upkeep.score_sentiment: upkeep_sql.MODEL_SCORES,
    upkeep.incremental_scoring: upkeep_sql.COMPLETED_SCORES,
    upkeep.replace_scores: upkeep_sql.REPLACED_SCORES,
    upkeep.store_integrity: upkeep_sql.INTEGRITY_FINDINGS,
    upkeep.normalize_types: upkeep_sql.TYPED_REVIEWS,
    upkeep.sync_tables: upkeep_sql.WAREHOUSE_LOADS,
    upkeep.refresh_tables: upkeep_sql.TABLE_GROWTH,
    upkeep.top_up_games: upkeep_sql.GAMES_AFTER_TOP_UP,
    upkeep.reconcile_warehouse: upkeep_sql.WAREHOUSE_DIFFERENCES,
    upkeep.implausible_times: upkeep_sql.TIME_FINDINGS,
    series.daily_series: series_sql.DAILY_SERIES,
    series.model_series: series_sql.MODEL_SERIES,
    series.spike_days: series_sql.SPIKE_DAYS,
    series.spike_impact: series_sql.SPIKE_IMPACT,
    series.seasonal_decomposition: series_sql.SEASONAL_DECOMPOSITION,
    evaluation.roc_auc: evaluation_sql.ROC_AREAS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.evaluation_by_game: evaluation_sql.EVALUATION_BY_GAME,
    evaluation.export_evaluation: evaluation_sql.TONE_EVALUATION,
    learning.feature_matrix: learning_sql.FEATURE_MATRIX,
    learning.feature_summary: learning_sql.FEATURE_SUMMARY,
    learning.select_features: learning_sql.RAW_INPUTS,
    learning.temporal_split: learning_sql.TEMPORAL_SPLIT,
    learning.standardize_features: learning_sql.STANDARDIZED_FEATURES,
    learning.class_weights: learning_sql.CLASS_WEIGHTS,
    streams.stream_ingest: ingest_sql.FIRST_VERSIONS,
    streams.stream_reviewer_counters: ingest_sql.LATEST_COUNTERS,
    streams.stream_scoring: streams_sql.NEW_SCORES,
    streams.stream_daily_activity: streams_sql.DAILY_FIGURES,
    streams.stream_helpful_reviews: streams_sql.HELPFUL_POOLS,
}

QUERIES_REJECTING_EMPTY_PULL = {
    ingest.ingest_reviews,
    upkeep.refresh_tables,
    upkeep.top_up_games,
    upkeep.reconcile_warehouse,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, query):
    if data_dir == empty_dir and query in QUERIES_REJECTING_EMPTY_PULL:
        with pytest.raises(NothingPulledError):
            query(spark, data_dir)
    else:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
