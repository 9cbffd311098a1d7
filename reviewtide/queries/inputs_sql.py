"""Shared DuckDB SQL fragments for the reference queries."""

from reviewtide.queries.inputs import NOW, PIVOT_DATE


def select_with_utc(*columns: str) -> str:
    """Return a select list of all columns, converting ``columns`` to naive UTC timestamps."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"* REPLACE ({replacements})"


def rounded_quotient(
    dividend: str, divisor: str, digits: int, halves_to_even: bool = False
) -> str:
    """Return SQL that divides two integers and rounds to ``digits`` decimals in exact arithmetic."""
    numerator = f"(2 * {10**digits} * abs({dividend})::HUGEINT + ({divisor}))"
    scaled_quotient = f"({numerator} // (2 * nullif({divisor}, 0)))"
    if halves_to_even:
        scaled_quotient = f"({scaled_quotient} - ({numerator} % (4 * nullif({divisor}, 0)) = 2 * ({divisor}))::INT)"
    return f"((sign({dividend}) * {scaled_quotient})::DOUBLE / {10**digits})"


def mean(column: str, digits: int, halves_to_even: bool = False) -> str:
    """Return SQL for the mean of a double column, rounded to ``digits`` decimals.

    Values are scaled by 1e15 and summed as integers.
    """
    scaled_sum = f"sum(({column} * 1e15)::HUGEINT)"
    return rounded_quotient(
        scaled_sum, f"count({column})::HUGEINT * {10**15}", digits, halves_to_even
    )


def recommend_pct(halves_to_even: bool = False) -> str:
    """Return SQL for the percentage of non-null ``voted_up`` that is true, to one decimal."""
    return rounded_quotient(
        "100 * count(*) FILTER (voted_up)", "count(voted_up)", 1, halves_to_even
    )


NOW_LITERAL = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"

PERIOD = f"CASE WHEN day < DATE '{PIVOT_DATE}' THEN 'pre-pivot' ELSE 'post-pivot' END"

REVIEWS = (
    f"(SELECT {select_with_utc('timestamp_created', 'timestamp_updated')} FROM reviews)"
)

ENRICHED = f"""(
    SELECT r.*, r.timestamp_created::DATE AS day, s.recommendation_id IS NOT NULL AS scored,
           s.sentiment_label, s.sentiment_score,
           s.sentiment_score * CASE s.sentiment_label
               WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1
           END AS sentiment_signed
    FROM {REVIEWS} r LEFT JOIN review_scores s ON s.recommendation_id = r.recommendation_id
)"""
