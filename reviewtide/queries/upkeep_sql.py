"""DuckDB SQL for the scoring, data quality, type normalization and refresh queries."""

from reviewtide.queries.ingest_sql import (
    GAMES_AFTER_LOAD,
    PULLED_REVIEWS,
    REVIEWERS_AFTER_LOAD,
    REVIEWS_AFTER_LOAD,
    RUN_AUDIT,
)
from reviewtide.queries.inputs import EARLIEST_VALID_TIME
from reviewtide.queries.inputs_sql import NOW_LITERAL, select_with_utc

_SCORABLE_PREDICATE = "replace(review_text, ' ', '') <> ''"

_STORED_SCORES = f"(SELECT {select_with_utc('scored_at')} FROM review_scores)"

UNSCORED_REVIEWS = f"""
SELECT recommendation_id, review_text
FROM reviews ANTI JOIN review_scores USING (recommendation_id)
WHERE {_SCORABLE_PREDICATE}
"""

_SCORES_TEMPLATE = rf"""
WITH texts AS (SELECT * FROM {{reviews}} WHERE {_SCORABLE_PREDICATE}), tokens AS (
    SELECT recommendation_id,
           lower(unnest(regexp_extract_all(review_text[:2000], '\pL+')[:512])) AS token
    FROM texts
), evidence AS (
    SELECT recommendation_id, coalesce(sum(negative_weight), 0) / 1000 AS against,
           coalesce(sum(neutral_weight), 0) / 1000 AS neither,
           coalesce(sum(positive_weight), 0) / 1000 AS in_favour,
           greatest(against, neither, in_favour) AS top
    FROM texts LEFT JOIN tokens USING (recommendation_id) LEFT JOIN sentiment_weights USING (token)
    GROUP BY recommendation_id
)
SELECT recommendation_id,
       CASE top WHEN neither THEN 'neutral' WHEN against THEN 'negative' ELSE 'positive' END
           AS sentiment_label,
       1 / (exp(neither - top) + exp(against - top) + exp(in_favour - top)) AS sentiment_score,
       {NOW_LITERAL} AS scored_at
FROM evidence
"""

FRESH_SCORES = _SCORES_TEMPLATE.format(reviews="reviews")

MODEL_SCORES = f"SELECT * EXCLUDE (scored_at) FROM ({FRESH_SCORES})"

BACKLOG_SCORES = (
    f"SELECT * FROM ({FRESH_SCORES}) ANTI JOIN review_scores USING (recommendation_id)"
)

COMPLETED_SCORES = f"SELECT * FROM {_STORED_SCORES} UNION ALL {BACKLOG_SCORES}"

REPLACED_SCORES = f"""
WITH fresh AS ({FRESH_SCORES})
SELECT * FROM fresh
UNION ALL SELECT * FROM {_STORED_SCORES} ANTI JOIN fresh USING (recommendation_id)
"""

INTEGRITY_FINDINGS = """
SELECT 'review_without_game' AS finding, recommendation_id AS row_key
FROM reviews ANTI JOIN games USING (appid)
UNION ALL SELECT 'review_without_reviewer', recommendation_id
FROM reviews ANTI JOIN reviewers USING (reviewer_id) WHERE reviewer_id IS NOT NULL
UNION ALL SELECT 'score_without_review', recommendation_id
FROM review_scores ANTI JOIN reviews USING (recommendation_id)
UNION ALL SELECT 'game_without_reviews', appid::VARCHAR FROM games ANTI JOIN reviews USING (appid)
UNION ALL SELECT 'wrong_length', recommendation_id
FROM reviews WHERE length(review_text) <> review_length
"""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?"


def _parse_timestamp_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    with_timezone = (
        rf"{trimmed} || if(regexp_matches({trimmed}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')"
    )
    parsed = f"make_timestamp(epoch_us(try_cast({with_timezone} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({trimmed}, '{_ISO_TIMESTAMP_PATTERN}') THEN {parsed} END"


TYPED_REVIEWS = f"""
SELECT * REPLACE (
    voted_up <> 0 AS voted_up, store_purchase <> 0 AS store_purchase,
    received_for_free <> 0 AS received_for_free,
    written_during_early_access <> 0 AS written_during_early_access,
    {_parse_timestamp_sql("timestamp_created")} AS timestamp_created,
    {_parse_timestamp_sql("timestamp_updated")} AS timestamp_updated
)
FROM local_reviews
"""

_TIMESTAMP_COLUMNS = {
    "games": ["first_seen_at"],
    "reviewers": ["first_seen_at"],
    "reviews": ["timestamp_created", "timestamp_updated"],
    "review_scores": ["scored_at"],
}

WAREHOUSE_LOADS = "UNION ALL".join(
    f"""
    SELECT '{name}' AS table_name, {load_order} AS load_order,
           if(count(*) > 0, 'loaded', 'skipped') AS status, count(*) AS rows_loaded,
           coalesce(sum(len(times) - list_count(times)), 0)::BIGINT AS null_times,
           min(list_min(times)) AS earliest_time, max(list_max(times)) AS latest_time
    FROM (SELECT [{", ".join(map(_parse_timestamp_sql, columns))}] AS times FROM local_{name})
    """
    for load_order, (name, columns) in enumerate(_TIMESTAMP_COLUMNS.items(), start=1)
)

TABLE_GROWTH = f"""
WITH loaded AS ({REVIEWS_AFTER_LOAD}), scored AS (
    SELECT recommendation_id, sentiment_label IS NOT NULL AS labelled FROM review_scores
    UNION ALL
    SELECT recommendation_id, true
    FROM loaded ANTI JOIN review_scores USING (recommendation_id) WHERE {_SCORABLE_PREDICATE}
), sizes(table_name, rows_before, rows_after) AS (
    SELECT 'games', (SELECT count(*) FROM games), count(*) FROM ({GAMES_AFTER_LOAD})
    UNION ALL SELECT 'reviewers', (SELECT count(*) FROM reviewers), count(*)
    FROM ({REVIEWERS_AFTER_LOAD})
    UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), count(*) FROM loaded
    UNION ALL SELECT 'review_scores', (SELECT count(*) FROM review_scores), count(*) FROM scored
    UNION ALL SELECT 'features', 0, count(*)
    FROM loaded JOIN scored USING (recommendation_id) WHERE labelled
)
SELECT *, rows_after - rows_before AS rows_added FROM sizes
"""

TIME_FINDINGS = f"""
WITH times AS (
    SELECT recommendation_id, appid, epoch_us(timestamp_created)::HUGEINT AS created,
           epoch_us(timestamp_updated)::HUGEINT AS updated, epoch_us({NOW_LITERAL}) AS present,
           epoch_us(TIMESTAMP '{EARLIEST_VALID_TIME:%Y-%m-%d %H:%M:%S}') AS earliest
    FROM reviews
), excesses AS (
    SELECT *, 'created_too_early' AS finding, earliest - created AS micros FROM times
    UNION ALL SELECT *, 'created_in_future', created - present FROM times
    UNION ALL SELECT *, 'updated_in_future', updated - present FROM times
    UNION ALL SELECT *, 'updated_before_created', created - updated FROM times
)
SELECT recommendation_id, finding, appid, (micros // 1000000)::BIGINT AS seconds_off
FROM excesses
WHERE micros > 0
"""

WAREHOUSE_DIFFERENCES = f"""
WITH authors AS ({REVIEWERS_AFTER_LOAD})
SELECT 'games' AS table_name, appid::VARCHAR AS row_key, 'only_in_store' AS difference,
       NULL::VARCHAR AS changed_columns
FROM ({GAMES_AFTER_LOAD}) ANTI JOIN games USING (appid)
UNION ALL SELECT 'reviews', recommendation_id, 'only_in_store', NULL
FROM ({REVIEWS_AFTER_LOAD}) ANTI JOIN reviews USING (recommendation_id)
UNION ALL SELECT 'reviewers', reviewer_id, 'only_in_store', NULL
FROM authors ANTI JOIN reviewers USING (reviewer_id)
UNION ALL SELECT 'reviewers', reviewer_id, 'changed', concat_ws(',',
    if(authors.num_games_owned IS DISTINCT FROM reviewers.num_games_owned, 'num_games_owned', NULL),
    if(authors.num_reviews IS DISTINCT FROM reviewers.num_reviews, 'num_reviews', NULL)
) AS changes
FROM authors JOIN reviewers USING (reviewer_id)
WHERE changes <> ''
"""

GAMES_AFTER_TOP_UP = f"""
WITH added AS (
    SELECT * FROM ({PULLED_REVIEWS}) SEMI JOIN games USING (appid)
    WHERE language = 'english'
    QUALIFY row_number() OVER (
        PARTITION BY recommendation_id ORDER BY run_id, page_no, position
    ) = 1
), loaded AS (
    SELECT recommendation_id, appid, language, voted_up, review_text, true AS was_stored
    FROM reviews
    UNION ALL SELECT recommendation_id, appid, language, voted_up, review_text, false
    FROM added ANTI JOIN reviews USING (recommendation_id)
), backlog AS (
    FROM loaded ANTI JOIN review_scores USING (recommendation_id)
), scores AS (
    FROM {_STORED_SCORES} UNION ALL FROM ({_SCORES_TEMPLATE.format(reviews="backlog")})
), pulls AS (
    SELECT appid, sum(pulled)::BIGINT AS entries FROM ({RUN_AUDIT}) GROUP BY appid
), known AS (
    SELECT appid, appid IN (SELECT appid FROM games) AS chosen
    FROM (SELECT appid FROM games UNION SELECT appid FROM reviews UNION SELECT appid FROM pulls)
)
SELECT appid, chosen, if(chosen, coalesce(entries, 0), 0) AS pulled,
       count(*) FILTER (was_stored) AS reviews_before, count(was_stored) AS reviews_after,
       least(count(*) FILTER (chosen AND language = 'english'), 2000) AS feed_size,
       avg(voted_up::INT) FILTER (chosen) AS recommend_rate,
       avg(sentiment_score * CASE sentiment_label
           WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1
       END) FILTER (chosen) AS avg_sentiment
FROM known LEFT JOIN pulls USING (appid) LEFT JOIN loaded USING (appid)
     LEFT JOIN scores USING (recommendation_id)
GROUP BY appid, chosen, entries
"""
