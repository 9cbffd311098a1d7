"""DuckDB SQL for the feature and temporal split queries."""

from reviewtide.operators.features import MODEL_INPUTS
from reviewtide.queries.inputs_sql import ENRICHED

FEATURE_MATRIX = f"""
SELECT recommendation_id, review_length,
       coalesce(COLUMNS(['votes_up', 'votes_funny', 'weighted_vote_score', 'comment_count']), 0),
       playtime_forever, playtime_at_review, store_purchase, received_for_free,
       written_during_early_access, timestamp_created,
       coalesce(num_games_owned, 0) AS num_games_owned,
       coalesce(num_reviews, 0) AS reviewer_num_reviews,
       sentiment_label, sentiment_score, voted_up,
       (sentiment_label = 'negative')::INT AS sentiment_negative,
       (sentiment_label = 'neutral')::INT AS sentiment_neutral,
       (sentiment_label = 'positive')::INT AS sentiment_positive,
       sentiment_signed, (isodow(day) - 1)::INT AS day_of_week,
       hour(timestamp_created)::INT AS hour_of_day,
       ln(1 + greatest(playtime_at_review, 0)::DOUBLE) AS log_playtime_at_review
FROM {ENRICHED} LEFT JOIN reviewers USING (reviewer_id)
WHERE sentiment_label IS NOT NULL
"""

FEATURE_SUMMARY = f"""
WITH features AS ({FEATURE_MATRIX})
SELECT sentiment_label,
       row_number() OVER (ORDER BY count(*) DESC, sentiment_label)::INT AS position,
       count(*) AS label_count, (SELECT count(*) FROM features) AS total_rows,
       (SELECT avg(voted_up::INT) FROM features) AS base_rate
FROM features
GROUP BY sentiment_label
"""

RAW_INPUTS = f"""
SELECT recommendation_id, voted_up,
       {", ".join(f"coalesce({name}::DOUBLE, 0) AS {name}" for name in MODEL_INPUTS)}
FROM ({FEATURE_MATRIX})
"""

SPLIT_FEATURES = f"""(
    SELECT *, row_number() OVER (ORDER BY timestamp_created, recommendation_id) AS position,
           if(position <= 3 * count(*) OVER () // 4, 'train', 'test') AS split
    FROM ({FEATURE_MATRIX})
    WHERE voted_up IS NOT NULL
)"""

TEMPORAL_SPLIT = f"""
SELECT recommendation_id, timestamp_created, voted_up, position, split FROM {SPLIT_FEATURES}
"""


def _z_score(name: str) -> str:
    value = f"coalesce({name}::DOUBLE, 0)"
    min_value, max_value, mean, stddev = (
        f"{statistic}({value}) FILTER (split = 'train') OVER ()"
        for statistic in ("min", "max", "avg", "stddev_pop")
    )
    return f"({value} - {mean}) / if({min_value} = {max_value}, 1, {stddev}) AS {name}"


STANDARDIZED_FEATURES = f"""
SELECT recommendation_id, split, {", ".join(map(_z_score, MODEL_INPUTS))} FROM {SPLIT_FEATURES}
"""

CLASS_WEIGHTS = f"""
SELECT recommendation_id, voted_up, everyone / (2 * alike) AS balanced_weight,
       if(voted_up, (everyone - alike) / alike, 1) AS boost_weight
FROM (
    SELECT *, count(*) OVER () AS everyone, count(*) OVER (PARTITION BY voted_up) AS alike
    FROM {SPLIT_FEATURES}
    WHERE split = 'train'
)
"""
