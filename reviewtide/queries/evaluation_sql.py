"""DuckDB reference SQL for the baseline evaluation queries."""

from reviewtide.queries.inputs_sql import ENRICHED
from reviewtide.queries.learning_sql import SPLIT_FEATURES

_SENTIMENT_CASES = f"""(
    SELECT appid, voted_up AS actual, sentiment_signed AS score, sentiment_signed > 0 AS predicted
    FROM {ENRICHED}
    WHERE voted_up IS NOT NULL AND sentiment_signed IS NOT NULL
)"""


def _with_mid_ranks(relation: str, partition_clause: str = "") -> str:
    return f"""(
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM {relation}
        WHERE actual IS NOT NULL AND score IS NOT NULL
        WINDOW by_score AS ({partition_clause} ORDER BY score)
    )"""


_POSITIVES = "count(*) FILTER (actual)"
_NEGATIVES = "count(*) FILTER (NOT actual)"

# ROC AUC computed from the Mann-Whitney U statistic.
_ROC_AUC = f"""
    (sum(mid_rank) FILTER (actual) - {_POSITIVES} * ({_POSITIVES} + 1) / 2)
        / nullif({_POSITIVES} * {_NEGATIVES}, 0)
"""

_SCORERS = {
    "sentiment": "sentiment_signed",
    "helpfulness": "weighted_vote_score",
    "playtime": "playtime_at_review",
}

ROC_AREAS = "UNION ALL".join(f"""
    SELECT '{scorer}' AS scorer, {_POSITIVES} AS positives, {_NEGATIVES} AS negatives,
           {_ROC_AUC} AS roc_auc
    FROM {_with_mid_ranks(f"(SELECT voted_up AS actual, {column} AS score FROM {ENRICHED})")}
    """ for scorer, column in _SCORERS.items())

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(score) AS review_count
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) cells(actual, predicted)
LEFT JOIN {_SENTIMENT_CASES} USING (actual, predicted)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH cells AS ({CONFUSION_MATRIX}), classes AS (
    SELECT if(actual, 'recommended', 'not_recommended') AS line,
           coalesce(review_count / nullif(sum(review_count) OVER (PARTITION BY predicted), 0), 0)
               AS "precision",
           coalesce(review_count / nullif(sum(review_count) OVER (PARTITION BY actual), 0), 0)
               AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           sum(review_count) OVER (PARTITION BY actual) AS support
    FROM cells
    QUALIFY actual = predicted
), lines AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro_avg', avg(COLUMNS(['precision', 'recall', 'f1'])), sum(support) FROM classes
    UNION ALL
    SELECT 'weighted_avg',
           sum(COLUMNS(['precision', 'recall', 'f1']) * support) / greatest(sum(support), 1),
           sum(support)
    FROM classes
)
SELECT * REPLACE (support::BIGINT AS support),
       (SELECT coalesce(avg((actual = predicted)::INT), 0) FROM {_SENTIMENT_CASES}) AS accuracy
FROM lines
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT score + 0 AS threshold, [{_NEGATIVES}, {_POSITIVES}] AS step
    FROM {_SENTIMENT_CASES}
    GROUP BY threshold
), corners AS (
    SELECT threshold, sum(step[1]) OVER downwards AS fp, sum(step[2]) OVER downwards AS tp
    FROM steps
    WINDOW downwards AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1 OR lead(step) OVER downwards IS DISTINCT FROM step
    UNION ALL SELECT NULL, 0, 0
)
SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold,
       fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
FROM corners
QUALIFY point_no % greatest(1, count(*) OVER () // 200) = 0
"""

EVALUATION_BY_GAME = f"""
SELECT appid, count(*) AS case_count, avg(actual::INT) AS base_rate,
       greatest(base_rate, 1 - base_rate) AS majority_accuracy,
       avg((actual = predicted)::INT) AS accuracy,
       2 * count(*) FILTER (NOT actual AND NOT predicted)
           / greatest(count(*) FILTER (NOT predicted) + {_NEGATIVES}, 1) AS not_recommended_f1,
       {_ROC_AUC} AS roc_auc
FROM {_with_mid_ranks(_SENTIMENT_CASES, "PARTITION BY appid")}
GROUP BY appid
"""

TONE_EVALUATION = f"""
WITH model_rows AS {SPLIT_FEATURES}, cases AS (
    SELECT voted_up AS actual, coalesce(sentiment_signed, 0) AS score, score > 0 AS predicted
    FROM model_rows
    WHERE split = 'test'
)
SELECT 'sentiment' AS model, count(*) AS n_test,
       (SELECT avg(voted_up::INT) FROM model_rows) AS base_rate,
       count(*) FILTER (NOT actual AND NOT predicted) AS tn,
       count(*) FILTER (NOT actual AND predicted) AS fp,
       count(*) FILTER (actual AND NOT predicted) AS fn,
       count(*) FILTER (actual AND predicted) AS tp,
       avg((actual = predicted)::INT) AS accuracy, {_ROC_AUC} AS roc_auc
FROM {_with_mid_ranks("cases")}
"""
