"""Queries for the standard reports."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewtide.cluster import new_scratch_path
from reviewtide.operators import reports
from reviewtide.plans import reports as job
from reviewtide.queries.inputs import (
    PIVOT_DATE,
    load_scored_tallies,
    tables,
    load_tallies,
)
from reviewtide.sources.store import Store


def pivot_comparison(
    spark: SparkSession, data_dir: str, pivot_date: date = PIVOT_DATE
) -> DataFrame:
    """Compare each game's volume, recommend rate and sentiment before and after ``pivot_date``."""
    return reports.pivot_comparison(load_scored_tallies(spark, data_dir), pivot_date)


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling averages of each game's volume and recommend rate over seven active days."""
    return reports.rolling_trend(load_tallies(spark, data_dir))


def helpfulness_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's helpfulness quartile and percentile rank within its game."""
    return reports.helpfulness_rank(*tables(spark, data_dir, "reviews"))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each game's review volume since the previous active day."""
    return reports.day_over_day(load_tallies(spark, data_dir))


def playtime_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommend rate and average helpful votes by game and playtime bucket."""
    return reports.playtime_recommend(*tables(spark, data_dir, "reviews"))


def prolific_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 reviewers by review count across all games."""
    return reports.prolific_reviewers(*tables(spark, data_dir, "reviews", "reviewers"))


def sentiment_vs_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sentiment label and ``voted_up`` per game to show where they disagree."""
    return reports.sentiment_vs_verdict(load_scored_tallies(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each game's volume, recommend rate and confidence by week, starting on Monday."""
    return reports.weekly_trend(load_scored_tallies(spark, data_dir))


def weekly_trend_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly trend with weeks starting on Sunday, to match the warehouse."""
    return reports.weekly_trend(load_scored_tallies(spark, data_dir), calendar.SUNDAY)


def approx_helpfulness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's helpful-vote thresholds for the quartiles and the top reviews."""
    return reports.approx_helpfulness_percentiles(*tables(spark, data_dir, "reviews"))


def run_reports(
    spark: SparkSession, data_dir: str, pivot_date: date = PIVOT_DATE
) -> DataFrame:
    """Write all eight reports and return the row count and number of reviews covered by each."""
    store = Store.open(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    return job.run_reports(store, output_dir, pivot_date=pivot_date).drop("error")
