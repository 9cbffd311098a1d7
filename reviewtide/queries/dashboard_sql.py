"""DuckDB reference SQL for the dashboard queries."""

from reviewtide.queries.ingest_sql import GAME_DATA
from reviewtide.queries.inputs_sql import (
    ENRICHED,
    PERIOD,
    REVIEWS,
    mean,
    recommend_pct,
    select_with_utc,
)
from reviewtide.queries.reports_sql import PLAYTIME_BUCKETS


def _excerpt(length: int) -> str:
    return f"review_text[:{length}] || if(length(review_text) > {length}, '...', '')"


_COMPARISON_METRICS = f"""
    count(*) AS review_count, {recommend_pct(halves_to_even=True)} AS recommend_pct,
    {mean("sentiment_signed", 3, halves_to_even=True)} AS avg_sentiment
"""

REVIEW_COUNTS = "SELECT appid, count(*) AS review_count FROM reviews GROUP BY ALL"

GAME_CATALOG = """
SELECT appid, name, count(recommendation_id) AS review_count,
       format('{} ({}) - {:,} reviews', coalesce(name, 'App ' || appid), appid, review_count)
           AS label,
       row_number() OVER (ORDER BY name NULLS FIRST, appid) AS position
FROM games LEFT JOIN reviews USING (appid)
GROUP BY appid, name
"""

ENRICHED_REVIEWS = f"""
SELECT recommendation_id, appid, voted_up, votes_up, review_length, playtime_at_review,
       timestamp_created, day, sentiment_label, sentiment_score, sentiment_signed
FROM {ENRICHED}
"""

SCORED_REVIEWS = f"""
SELECT scores.*, appid, voted_up, review_text
FROM (SELECT {select_with_utc("scored_at")} FROM review_scores) scores JOIN reviews USING (recommendation_id)
"""

REVIEWS_WITH_REVIEWERS = f"""
SELECT recommendation_id, appid, voted_up, votes_up, authors.*
FROM reviews JOIN (SELECT {select_with_utc("first_seen_at")} FROM reviewers) authors USING (reviewer_id)
"""

GAME_OVERVIEW = f"""
SELECT appid, count(*) AS review_count, avg(voted_up::INT) AS recommend_rate,
       avg(sentiment_signed) AS avg_sentiment,
       CASE WHEN avg_sentiment > 0.15 THEN 'positive' WHEN avg_sentiment < -0.15 THEN 'negative'
            ELSE 'mixed' END AS sentiment_word,
       min(day) AS first_day, max(day) AS last_day
FROM {ENRICHED}
GROUP BY appid
"""

GAME_MEDIA = f"""
WITH latest AS (
    SELECT DISTINCT ON (appid) appid, data,
           [shot ->> 'path_thumbnail' FOR shot IN json_extract(data, '$.screenshots[*]')[:4]]
               AS shots
    FROM {GAME_DATA}
    ORDER BY appid, fetch_id DESC
)
SELECT appid,
       coalesce(json_type(data) = 'OBJECT' AND list_count(shots) = len(shots), false) AS found,
       coalesce(
           CASE WHEN found THEN nullif(data ->> 'header_image', '') END,
           'https://cdn.example/apps/' || appid || '/header.jpg'
       ) AS header_url,
       CASE WHEN found THEN shots ELSE [] END AS thumbnails
FROM games LEFT JOIN latest USING (appid)
"""

GAME_COMPARISON = f"""
SELECT appid, name, {_COMPARISON_METRICS} FROM games JOIN {ENRICHED} USING (appid) GROUP BY appid, name
"""

DAILY_ACTIVITY = f"""
SELECT appid, day, count(*) AS review_count, avg(sentiment_signed) AS avg_sentiment,
       avg(voted_up::INT) AS recommend_rate,
       avg(count(*)) OVER (PARTITION BY appid ORDER BY day ROWS 6 PRECEDING) AS rolling_7d_volume
FROM {ENRICHED}
GROUP BY appid, day
"""

PIVOT_SUMMARY_SIGNED = f"""
SELECT appid, {PERIOD} AS period, {_COMPARISON_METRICS} FROM {ENRICHED} GROUP BY appid, period
"""

PLAYTIME_RECOMMEND_RIGHT = f"""
SELECT appid, playtime_bucket, bucket_order, count(*) AS review_count,
       avg(100 * voted_up::INT) AS recommend_pct
FROM reviews JOIN {PLAYTIME_BUCKETS}
  ON playtime_at_review > greatest(low, 0) AND playtime_at_review <= high
GROUP BY ALL
"""

SENTIMENT_CROSSTAB = f"""
SELECT appid, sentiment_label, voted_up, count(*) AS review_count
FROM {ENRICHED}
WHERE sentiment_label IS NOT NULL AND voted_up IS NOT NULL
GROUP BY ALL
"""

HELPFUL_REVIEWS = f"""
SELECT appid,
       row_number() OVER (
           PARTITION BY appid ORDER BY votes_up DESC NULLS LAST, recommendation_id
       )::INT AS position,
       recommendation_id, review_text, voted_up, votes_up, playtime_at_review, timestamp_created,
       sentiment_label
FROM {ENRICHED}
WHERE length(review_text) > 100
QUALIFY position <= 200
"""

SAMPLE_REVIEWS = f"""
SELECT appid, if(voted_up, 'Recommended', 'Not recommended') AS verdict,
       row_number() OVER (PARTITION BY appid, voted_up ORDER BY place)::INT AS position,
       recommendation_id, votes_up, playtime_at_review / 60 AS hours, {_excerpt(1500)} AS excerpt
FROM (SELECT * RENAME (position AS place) FROM ({HELPFUL_REVIEWS}))
WHERE voted_up IS NOT NULL
QUALIFY position <= 3
"""

REVIEW_RECORDS = f"""
WITH written AS (SELECT * FROM {ENRICHED} WHERE review_text IS NOT NULL), candidates AS (
    SELECT 'longest' AS record, review_length AS record_value, * FROM written
    UNION ALL SELECT 'funniest', votes_funny, * FROM written
    UNION ALL SELECT 'most_dedicated', playtime_at_review, * FROM written
    UNION ALL SELECT 'most_conflicted', votes_up, * FROM {ENRICHED}
    WHERE voted_up AND sentiment_label = 'negative'
)
SELECT appid, record, recommendation_id, record_value, voted_up, playtime_at_review / 60 AS hours,
       {_excerpt(2000)} AS excerpt
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY appid, record ORDER BY record_value DESC NULLS LAST, recommendation_id
) = 1
"""

REVIEW_FEEDS = f"""
WITH feeds AS (
    SELECT 'recent' AS feed, timestamp_created AS feed_time, * FROM {REVIEWS}
    UNION ALL SELECT 'updated', timestamp_updated, * FROM {REVIEWS}
)
SELECT appid, feed,
       row_number() OVER (PARTITION BY appid, feed ORDER BY feed_time DESC, recommendation_id)::INT
           AS position,
       recommendation_id, feed_time
FROM feeds
WHERE language = 'english'
QUALIFY position <= 2000
"""

PANELS = {
    "game_catalog": GAME_CATALOG,
    "game_overview": GAME_OVERVIEW,
    "game_media": GAME_MEDIA,
    "compare_games": GAME_COMPARISON,
    "daily_activity": DAILY_ACTIVITY,
    "pivot_summary_signed": PIVOT_SUMMARY_SIGNED,
    "sample_reviews": SAMPLE_REVIEWS,
    "review_records": REVIEW_RECORDS,
    "playtime_recommend_right": PLAYTIME_RECOMMEND_RIGHT,
    "sentiment_crosstab": SENTIMENT_CROSSTAB,
}

PANEL_SIZES = "UNION ALL".join(f"""
    SELECT '{name}' AS panel, count(*) AS row_count, count(DISTINCT appid) AS game_count
    FROM ({statement})
    """ for name, statement in PANELS.items())
