"""Per-game daily time series: gap filling, spike detection and weekly seasonal decomposition.

Reviews are aggregated by day first, so the window functions here process one row per game and
calendar day, regardless of review volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.cluster import materialize
from reviewtide.functions.numbers import null_to_zero
from reviewtide.operators.ordering import top_n_per_group
from reviewtide.operators.tallies import (
    mean_confidence,
    mean_sentiment,
    recommend_pct,
    review_count,
    roll_up,
)

# Maps each metric to its column in the daily series.
METRIC_COLUMNS = {
    "volume": "volume",
    "sentiment": "sentiment",
    "raw_volume": "review_count",
}
MODEL_METRICS = ("volume", "sentiment")
SPIKE_DAYS = 5
DAYS_PER_WEEK = 7


def _fill_date_gaps(daily_df: DataFrame) -> DataFrame:
    """Add rows for each game's missing dates, with a review count of 0 and other metrics null."""
    next_active_day = F.lead("day").over(Window.partitionBy("appid").orderBy("day"))
    fill_end_day = F.coalesce(F.date_sub(next_active_day, 1), "day")
    is_active_day = F.col("calendar_day") == F.col("day")
    metric_columns = [name for name in daily_df.columns if name not in ("appid", "day")]
    return (
        daily_df.withColumn("until", fill_end_day)
        .withColumn("calendar_day", F.explode(F.sequence("day", "until")))
        .select(
            "appid",
            F.col("calendar_day").alias("day"),
            *(
                F.when(is_active_day, F.col(name)).alias(name)
                for name in metric_columns
            ),
        )
        .withColumn("review_count", null_to_zero("review_count"))
    )


def build_daily_counts(tallies_df: DataFrame) -> DataFrame:
    """Return each game's review count for every day from its first review to its last."""
    return _fill_date_gaps(
        tallies_df.groupBy("appid", "day").agg(review_count().alias("review_count"))
    )


def daily_series(tallies_df: DataFrame) -> DataFrame:
    """Return each game's gap-filled daily count and sentiment, plus the two model input series.

    ``volume`` is ``log1p`` of the count, so that a launch spike does not dominate the series.
    ``sentiment`` is the mean signed sentiment, imputed as 0 (neutral) on days without any.
    """
    daily_df = tallies_df.groupBy("appid", "day").agg(
        review_count().alias("review_count"), mean_sentiment().alias("avg_sentiment")
    )
    return _fill_date_gaps(daily_df).withColumns(
        {"volume": F.log1p("review_count"), "sentiment": null_to_zero("avg_sentiment")}
    )


def spike_days(daily_df: DataFrame, limit: int = SPIKE_DAYS) -> DataFrame:
    """Return the top days by review count in each gap-filled series, earliest first on ties."""
    top_days_df = top_n_per_group(
        daily_df, ["appid"], [F.desc("review_count"), "day"], limit
    )
    return top_days_df.select("appid", "position", "day", "review_count")


def compute_spike_impact(tallies_df: DataFrame) -> DataFrame:
    """Compare volume, recommend rate and confidence before and after each game's peak day.

    The peak day itself belongs to the post-spike period.
    """
    game_window = Window.partitionBy("appid")
    day_count = review_count().over(game_window.orderBy("day").rangeBetween(0, 0))
    spike_day = F.first("day").over(game_window.orderBy(F.desc("day_count"), "day"))
    daily_df = (
        roll_up(tallies_df.drop("scored", "sentiment_label"))
        .withColumn("day_count", day_count)
        .withColumn("spike_day", spike_day)
    )
    is_pre_spike = F.col("day") < F.col("spike_day")
    days_before = F.datediff("spike_day", F.min("day"))
    return daily_df.groupBy("appid", "spike_day").agg(
        F.max("day_count").alias("spike_count"),
        F.try_divide(review_count(is_pre_spike), days_before).alias("baseline_per_day"),
        review_count(is_pre_spike).alias("pre_count"),
        review_count(~is_pre_spike).alias("post_count"),
        recommend_pct(is_pre_spike).alias("pre_recommend_pct"),
        recommend_pct(~is_pre_spike).alias("post_recommend_pct"),
        mean_confidence(is_pre_spike).alias("pre_confidence"),
        mean_confidence(~is_pre_spike).alias("post_confidence"),
    )


def unpivot_daily_series(
    daily_df: DataFrame, metrics: Sequence[str] = MODEL_METRICS
) -> DataFrame:
    """Unpivot the daily series to long format: one ``observed`` value per game, metric and day."""
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(METRIC_COLUMNS[metric]).cast("double").alias("observed"),
        )
        for metric in metrics
    )
    long_df = daily_df.select("appid", "day", F.inline(F.array(*metric_structs)))
    return long_df.select("appid", "metric", "day", "observed")


def collect_series_values(series_df: DataFrame) -> DataFrame:
    """Materialize one row per series, with a ``values`` array sorted by day (8 bytes per day)."""
    sorted_points = F.sort_array(F.collect_list(F.struct("day", "observed")))
    return materialize(
        series_df.groupBy("appid", "metric").agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            sorted_points["observed"].alias("values"),
        )
    )


def decompose_series(series_df: DataFrame) -> DataFrame:
    """Decompose each series of at least two weeks into trend, weekly seasonality and residual.

    The trend is a centred 7-day moving average, so it is null on the first and last three days.
    """
    series_window = Window.partitionBy("appid", "metric")
    week_window = series_window.orderBy("day").rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    weekday_window = Window.partitionBy("appid", "metric", F.weekday("day"))
    trend = F.when(
        F.count("*").over(week_window) == DAYS_PER_WEEK,
        F.avg("observed").over(week_window),
    )
    detrended = F.col("observed") - F.col("trend")
    weekday_stats = {
        "effect": F.avg(detrended).over(weekday_window),
        "weeks": F.count("*").over(weekday_window),
    }
    # Divide by the number of weeks so that each weekday has equal weight, however often it occurs.
    seasonal = (
        F.col("effect")
        - F.sum(F.col("effect") / F.col("weeks")).over(series_window) / DAYS_PER_WEEK
    )
    return (
        series_df.withColumns(
            {"trend": trend, "day_count": F.count("*").over(series_window)}
        )
        .filter(F.col("day_count") >= 2 * DAYS_PER_WEEK)
        .withColumns(weekday_stats)
        .select(*series_df.columns, "trend", seasonal.alias("seasonal"))
        .withColumn("residual", detrended - F.col("seasonal"))
    )
