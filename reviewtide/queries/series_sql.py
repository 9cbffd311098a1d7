"""DuckDB SQL for the time series queries that do not require model fitting."""

from reviewtide.queries.inputs_sql import ENRICHED

DAILY_SERIES = f"""
WITH calendar AS (
    SELECT appid, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM {ENRICHED}
    GROUP BY appid
)
SELECT appid, day, count(recommendation_id) AS review_count, avg(sentiment_signed) AS avg_sentiment,
       ln(1 + review_count) AS volume, coalesce(avg_sentiment, 0) AS sentiment
FROM calendar LEFT JOIN {ENRICHED} USING (appid, day)
GROUP BY appid, day
"""

SPIKE_DAYS = f"""
SELECT appid,
       row_number() OVER (PARTITION BY appid ORDER BY review_count DESC, day)::INT AS position,
       day, review_count
FROM ({DAILY_SERIES})
QUALIFY position <= 5
"""

SPIKE_IMPACT = f"""
WITH spikes AS (
    SELECT appid, day AS spike_day, review_count AS spike_count
    FROM ({SPIKE_DAYS}) WHERE position = 1
)
SELECT appid, spike_day, spike_count,
       count(*) FILTER (pre) / nullif(spike_day - min(day), 0) AS baseline_per_day,
       count(*) FILTER (pre) AS pre_count, count(*) FILTER (NOT pre) AS post_count,
       avg(100 * voted_up::INT) FILTER (pre) AS pre_recommend_pct,
       avg(100 * voted_up::INT) FILTER (NOT pre) AS post_recommend_pct,
       avg(sentiment_score) FILTER (pre) AS pre_confidence,
       avg(sentiment_score) FILTER (NOT pre) AS post_confidence
FROM (SELECT *, day < spike_day AS pre FROM {ENRICHED} JOIN spikes USING (appid))
GROUP BY appid, spike_day, spike_count
"""

MODEL_SERIES = f"""
WITH daily AS ({DAILY_SERIES})
SELECT appid, 'volume' AS metric, day, volume AS observed FROM daily
UNION ALL SELECT appid, 'sentiment', day, sentiment FROM daily
"""

SEASONAL_DECOMPOSITION = f"""
WITH series AS ({MODEL_SERIES}), trends AS (
    SELECT *, dayofweek(day) AS phase,
           CASE count(*) OVER around WHEN 7 THEN avg(observed) OVER around END AS trend
    FROM series
    WINDOW around AS (
        PARTITION BY appid, metric ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
    QUALIFY count(*) OVER (PARTITION BY appid, metric) >= 14
), phases AS (
    SELECT appid, metric, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY appid, metric)
               AS seasonal
    FROM trends
    GROUP BY appid, metric, phase
)
SELECT appid, metric, day, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trends JOIN phases USING (appid, metric, phase)
"""
