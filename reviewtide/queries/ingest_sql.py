"""DuckDB reference SQL for the ingestion queries."""

from reviewtide.queries.inputs_sql import REVIEWS, NOW_LITERAL, select_with_utc

_BODY_JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END END"

_PAGES = f"""(
    SELECT *, doc IS NOT NULL AS readable, (doc ->> 'success')::INT AS success,
           doc ->> 'cursor' AS next_cursor,
           coalesce(json_extract(doc, '$.reviews[*]'), []) AS entries
    FROM (
        SELECT run_id, page_no, appid, max_reviews, request_cursor, {_BODY_JSON_OBJECT} AS doc,
               count(*) AS deliveries
        FROM review_pages
        GROUP BY ALL
    )
)"""

PAGE_CONTENTS = f"""
SELECT run_id, page_no, appid, deliveries, readable, success, next_cursor,
       CASE WHEN readable THEN len(entries)::INT END AS entry_count,
       make_timestamp(
           list_max([(entry ->> 'timestamp_created')::BIGINT FOR entry IN entries]) * 1000000
       ) AS newest_created
FROM {_PAGES}
"""

_PULL_CTES = f"""
WITH states AS (
    SELECT *, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN success IS DISTINCT FROM 1 THEN 'failed'
        WHEN len(entries) = 0 THEN 'empty'
        WHEN coalesce(next_cursor, '') IN ('', request_cursor) THEN 'last'
        ELSE 'open'
    END AS page_state
    FROM {_PAGES}
), usable AS (
    SELECT * FROM states page
    WHERE page_state IN ('open', 'last') AND NOT EXISTS (
        FROM states earlier
        WHERE earlier.run_id = page.run_id AND earlier.appid = page.appid
          AND earlier.page_no < page.page_no AND earlier.page_state <> 'open'
    )
), pulled AS (
    SELECT run_id, page_no, position, appid, entry,
           entry ->> 'recommendationid' AS recommendation_id,
           entry ->> '$.author.reviewer_id' AS reviewer_id,
           make_timestamp((entry ->> 'timestamp_created')::BIGINT * 1000000) AS timestamp_created,
           make_timestamp((entry ->> 'timestamp_updated')::BIGINT * 1000000) AS timestamp_updated,
           concat_ws(',',
               CASE WHEN recommendation_id IS NULL THEN 'recommendationid' END,
               CASE WHEN reviewer_id IS NULL THEN 'reviewer_id' END,
               CASE WHEN timestamp_created IS NULL THEN 'timestamp_created' END,
               CASE WHEN timestamp_updated IS NULL THEN 'timestamp_updated' END
           ) AS missing_fields
    FROM (
        SELECT run_id, page_no, appid, max_reviews, unnest(entries) AS entry,
               generate_subscripts(entries, 1)::INT AS position
        FROM usable
    )
    QUALIFY row_number() OVER (PARTITION BY run_id, appid ORDER BY page_no, position)
        <= coalesce(max_reviews, 2000)
)"""

PAGE_LEDGER = f"""{_PULL_CTES}
SELECT run_id, page_no, appid, page_state, count(position) AS entries_pulled,
       sum(count(position)) OVER (PARTITION BY run_id, appid ORDER BY page_no)::BIGINT AS run_total
FROM states LEFT JOIN pulled USING (run_id, page_no, appid)
GROUP BY run_id, page_no, appid, page_state
"""

PULLED_REVIEWS = f"""{_PULL_CTES}
SELECT run_id, page_no, position, recommendation_id, appid, reviewer_id,
       coalesce(entry ->> 'review', '') AS review_text, length(review_text) AS review_length,
       entry ->> 'language' AS language,
       coalesce((entry ->> 'voted_up')::BOOLEAN, false) AS voted_up,
       coalesce((entry ->> 'votes_up')::BIGINT, 0) AS votes_up,
       coalesce((entry ->> 'votes_funny')::BIGINT, 0) AS votes_funny,
       CASE WHEN isfinite(vote_score) THEN vote_score ELSE 0 END AS weighted_vote_score,
       coalesce((entry ->> 'comment_count')::BIGINT, 0) AS comment_count,
       coalesce((entry ->> '$.author.playtime_forever')::BIGINT, 0) AS playtime_forever,
       coalesce((entry ->> '$.author.playtime_at_review')::BIGINT, 0) AS playtime_at_review,
       coalesce((entry ->> 'store_purchase')::BOOLEAN, false) AS store_purchase,
       coalesce((entry ->> 'received_for_free')::BOOLEAN, false) AS received_for_free,
       coalesce((entry ->> 'written_during_early_access')::BOOLEAN, false)
           AS written_during_early_access,
       timestamp_created, timestamp_updated,
       coalesce((entry ->> '$.author.num_games_owned')::BIGINT, 0) AS num_games_owned,
       coalesce((entry ->> '$.author.num_reviews')::BIGINT, 0) AS num_reviews
FROM (SELECT *, try_cast(entry ->> 'weighted_vote_score' AS DOUBLE) AS vote_score FROM pulled)
WHERE missing_fields = ''
"""

REJECTED_ENTRIES = f"""{_PULL_CTES}
SELECT run_id, page_no, position, appid, recommendation_id, missing_fields
FROM pulled
WHERE missing_fields <> ''
"""

RUN_AUDIT = f"""{_PULL_CTES}
SELECT run_id, appid, count(DISTINCT page_no) AS pages_used, count(position) AS pulled,
       count(*) FILTER (missing_fields <> '') AS rejected,
       min(timestamp_created) AS earliest_created, max(timestamp_created) AS latest_created,
       CASE count(position) WHEN 0 THEN 'failed' ELSE 'ok' END AS status
FROM (SELECT DISTINCT run_id, appid FROM states) LEFT JOIN pulled USING (run_id, appid)
GROUP BY run_id, appid
"""

GAME_DATA = f"""(
    SELECT appid, fetch_id, json_extract({_BODY_JSON_OBJECT}, '$."' || appid || '".data') AS data
    FROM game_details
)"""

GAME_NAMES = f"""
SELECT DISTINCT ON (appid) appid, coalesce(data ->> 'name', 'App ' || appid) AS name
FROM {GAME_DATA}
ORDER BY appid, fetch_id
"""

GAMES_AFTER_LOAD = f"""
SELECT {select_with_utc("first_seen_at")} FROM games
UNION ALL
SELECT DISTINCT appid, coalesce(name, 'App ' || appid), {NOW_LITERAL}
FROM review_pages LEFT JOIN ({GAME_NAMES}) USING (appid)
WHERE appid NOT IN (SELECT appid FROM games)
"""

LATEST_COUNTERS = f"""
SELECT reviewer_id, num_games_owned, num_reviews,
       min(run_id) OVER (PARTITION BY reviewer_id) AS first_run_id, run_id AS last_run_id
FROM ({PULLED_REVIEWS})
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id ORDER BY run_id DESC, page_no DESC, position DESC
) = 1
"""

REVIEWERS_AFTER_LOAD = f"""
WITH known AS (SELECT {select_with_utc("first_seen_at")} FROM reviewers), latest AS ({LATEST_COUNTERS})
SELECT * FROM known ANTI JOIN latest USING (reviewer_id)
UNION ALL
SELECT latest.reviewer_id, latest.num_games_owned, latest.num_reviews,
       CASE WHEN known.reviewer_id IS NULL THEN {NOW_LITERAL} ELSE known.first_seen_at END
FROM latest LEFT JOIN known ON known.reviewer_id = latest.reviewer_id
"""

FIRST_VERSIONS = f"""
SELECT * EXCLUDE (run_id, page_no, position, num_games_owned, num_reviews)
FROM ({PULLED_REVIEWS})
QUALIFY row_number() OVER (PARTITION BY recommendation_id ORDER BY run_id, page_no, position) = 1
"""

REVIEWS_AFTER_LOAD = f"""
SELECT * FROM {REVIEWS}
UNION ALL
SELECT * FROM ({FIRST_VERSIONS}) ANTI JOIN reviews USING (recommendation_id)
"""
