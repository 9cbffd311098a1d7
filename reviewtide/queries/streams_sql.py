"""DuckDB SQL batch queries for the expected output of the streaming jobs.

The expected output of the two page streams is defined in ``ingest_sql``.
"""

from reviewtide.queries.dashboard_sql import DAILY_ACTIVITY, HELPFUL_REVIEWS
from reviewtide.queries.upkeep_sql import BACKLOG_SCORES

NEW_SCORES = f"""
SELECT recommendation_id, appid, sentiment_label, sentiment_score
FROM ({BACKLOG_SCORES}) JOIN reviews USING (recommendation_id)
"""

DAILY_FIGURES = f"""
SELECT appid, day, review_count, recommend_rate, avg_sentiment FROM ({DAILY_ACTIVITY})
"""

HELPFUL_POOLS = f"""
SELECT appid, position, recommendation_id, votes_up, voted_up FROM ({HELPFUL_REVIEWS})
"""
