"""DuckDB SQL for the standard reports."""

from reviewtide.queries.inputs_sql import (
    ENRICHED,
    PERIOD,
    mean,
    rounded_quotient,
    recommend_pct,
)

PIVOT_COMPARISON = f"""
SELECT appid, {PERIOD} AS period, count(*) AS review_count,
       {recommend_pct()} AS recommend_pct,
       {mean("sentiment_score", 3)} AS avg_sentiment_confidence,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count
FROM {ENRICHED}
GROUP BY appid, period
"""

ROLLING_TREND = f"""
WITH days AS (
    SELECT appid, day, count(*) AS review_count, {recommend_pct()} AS recommend_pct,
           avg(100 * voted_up::INT) AS exact_pct
    FROM {ENRICHED}
    GROUP BY appid, day
)
SELECT appid, day, review_count,
       {rounded_quotient("sum(review_count) OVER recent", "count(*) OVER recent", 1)}
           AS rolling_7d_avg_reviews,
       recommend_pct,
       floor((avg(exact_pct) OVER recent + 1e-9) * 10 + 0.5) / 10 AS rolling_7d_recommend_pct
FROM days
WINDOW recent AS (PARTITION BY appid ORDER BY day ROWS 6 PRECEDING)
"""

HELPFULNESS_RANK = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY appid) - 1 AS rivals,
           rank() OVER (PARTITION BY appid ORDER BY votes_up NULLS FIRST) - 1 AS beaten
    FROM reviews
)
SELECT recommendation_id, appid, votes_up, voted_up,
       ntile(4) OVER (PARTITION BY appid ORDER BY votes_up DESC NULLS LAST, recommendation_id)::INT
           AS helpfulness_quartile,
       coalesce({rounded_quotient("beaten", "rivals", 3)}, 0) AS percentile_rank
FROM ranked
"""

DAY_OVER_DAY = f"""
WITH days AS (
    SELECT appid, day, count(*) AS review_count,
           lag(count(*)) OVER (PARTITION BY appid ORDER BY day) AS previous
    FROM {ENRICHED}
    GROUP BY appid, day
)
SELECT appid, day, review_count, review_count - previous AS change_from_prev_day,
       {rounded_quotient("100 * (review_count - previous)", "previous", 1)} AS pct_change
FROM days
"""

PLAYTIME_BUCKETS = """(
    VALUES (1, '0-10 hrs', '-inf'::DOUBLE, 600), (2, '10-50 hrs', 600, 3000),
           (3, '50-200 hrs', 3000, 12000), (4, '200+ hrs', 12000, 'inf'::DOUBLE)
) buckets(bucket_order, playtime_bucket, low, high)"""

PLAYTIME_RECOMMEND = f"""
SELECT appid, playtime_bucket, bucket_order, count(*) AS review_count,
       {recommend_pct()} AS recommend_pct,
       {rounded_quotient("sum(votes_up)", "count(votes_up)", 1)} AS avg_helpfulness_votes
FROM (SELECT *, coalesce(playtime_at_review, 12000) AS played FROM reviews)
JOIN {PLAYTIME_BUCKETS} ON played >= low AND played < high
GROUP BY appid, playtime_bucket, bucket_order
"""

PROLIFIC_REVIEWERS = f"""
WITH authors AS (
    SELECT reviewer_id, count(*) AS reviews_in_dataset, {recommend_pct()} AS recommend_pct,
           {rounded_quotient("sum(votes_up)", "count(votes_up)", 1)} AS avg_helpfulness_votes
    FROM reviews
    GROUP BY reviewer_id
)
SELECT reviewer_id,
       row_number() OVER (
           ORDER BY reviews_in_dataset DESC, avg_helpfulness_votes DESC NULLS LAST, reviewer_id
       )::INT AS position,
       num_games_owned, reviews_in_dataset, recommend_pct, avg_helpfulness_votes
FROM authors JOIN reviewers USING (reviewer_id)
QUALIFY position <= 50
"""

SENTIMENT_VS_VERDICT = f"""
WITH cells AS (
    SELECT appid, sentiment_label, voted_up, count(*) AS review_count,
           sum(count(*)) OVER (PARTITION BY appid, sentiment_label) AS with_tone
    FROM {ENRICHED}
    WHERE scored
    GROUP BY appid, sentiment_label, voted_up
)
SELECT * EXCLUDE (with_tone),
       {rounded_quotient("100 * review_count", "with_tone", 1)} AS pct_within_sentiment
FROM cells
"""

_WEEKS = f"""
SELECT appid, {{week_start}} AS week_start, count(*) AS review_count,
       {recommend_pct()} AS recommend_pct,
       {mean("sentiment_score", 3)} AS avg_sentiment_confidence
FROM {ENRICHED}
GROUP BY appid, week_start
"""

WEEKLY_TREND = _WEEKS.format(week_start="date_trunc('week', day)::DATE")

WEEKLY_TREND_SUNDAY = _WEEKS.format(week_start="day - dayofweek(day)::INT")

_REPORTS = {
    "pivot_comparison": (PIVOT_COMPARISON, "review_count"),
    "rolling_trend": (ROLLING_TREND, "review_count"),
    "helpfulness_rank": (HELPFULNESS_RANK, "1"),
    "day_over_day": (DAY_OVER_DAY, "review_count"),
    "playtime_recommend": (PLAYTIME_RECOMMEND, "review_count"),
    "prolific_reviewers": (PROLIFIC_REVIEWERS, "reviews_in_dataset"),
    "sentiment_vs_verdict": (SENTIMENT_VS_VERDICT, "review_count"),
    "weekly_trend": (WEEKLY_TREND, "review_count"),
}

REPORT_SIZES = "UNION ALL".join(
    f"""
    SELECT '{name}' AS report, {report_no} AS report_no, 'written' AS status, count(*) AS row_count,
           coalesce(sum({review_count_expr}), 0)::BIGINT AS reviews_covered
    FROM ({query})
    """
    for report_no, (name, (query, review_count_expr)) in enumerate(
        _REPORTS.items(), start=1
    )
)
