"""Explicit schemas for all stored tables and landing data. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def untyped(schema: StructType) -> StructType:
    """Convert a schema to the untyped store's format: booleans as longs, timestamps as strings."""
    storage_types = {BOOLEAN: LONG, TIMESTAMP: STRING}
    return record(**{f.name: storage_types.get(f.dataType, f.dataType) for f in schema})


GAMES = record(appid=LONG, name=STRING, first_seen_at=TIMESTAMP)

REVIEWERS = record(
    reviewer_id=STRING, num_games_owned=LONG, num_reviews=LONG, first_seen_at=TIMESTAMP
)

REVIEWS = record(
    recommendation_id=STRING,
    appid=LONG,
    reviewer_id=STRING,
    review_text=STRING,
    review_length=LONG,
    language=STRING,
    voted_up=BOOLEAN,
    votes_up=LONG,
    votes_funny=LONG,
    weighted_vote_score=DOUBLE,
    comment_count=LONG,
    playtime_forever=LONG,
    playtime_at_review=LONG,
    store_purchase=BOOLEAN,
    received_for_free=BOOLEAN,
    written_during_early_access=BOOLEAN,
    timestamp_created=TIMESTAMP,
    timestamp_updated=TIMESTAMP,
)

REVIEW_SCORES = record(
    recommendation_id=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
    scored_at=TIMESTAMP,
)

# The four store tables in dependency order: referenced tables come first.
STORE_TABLES = {
    "games": GAMES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "review_scores": REVIEW_SCORES,
}

QUARANTINE = record(
    run_id=LONG,
    page_no=INT,
    position=INT,
    appid=LONG,
    recommendation_id=STRING,
    missing_fields=STRING,
    content=STRING,
)

RUN_AUDIT = record(
    run_id=LONG,
    appid=LONG,
    pages_used=LONG,
    pulled=LONG,
    rejected=LONG,
    earliest_created=TIMESTAMP,
    latest_created=TIMESTAMP,
    status=STRING,
)

# Pages already ingested. If `language` is set, the page was loaded for that language only.
LOADED_PAGES = record(
    run_id=LONG,
    page_no=INT,
    appid=LONG,
    max_reviews=INT,
    page_state=STRING,
    entries=INT,
    outcomes=ArrayType(record(position=INT, rejected=BOOLEAN, created=TIMESTAMP)),
    language=STRING,
)

REVIEWER_COUNTERS = record(
    reviewer_id=STRING,
    num_games_owned=LONG,
    num_reviews=LONG,
    first_run_id=LONG,
    last_run_id=LONG,
    last_place=record(page_no=INT, position=INT),
)

# Daily metrics, their running totals, and the stream and micro-batch that last updated them.
DAILY_ACTIVITY = record(
    appid=LONG,
    day=DATE,
    review_count=LONG,
    recommend_rate=DOUBLE,
    avg_sentiment=DOUBLE,
    verdict_count=LONG,
    recommend_count=LONG,
    sentiment_count=LONG,
    sentiment_sum=DOUBLE,
    stream_id=STRING,
    batch_no=LONG,
)

HELPFUL_POOLS = record(
    appid=LONG, position=INT, recommendation_id=STRING, votes_up=LONG, voted_up=BOOLEAN
)

PREDICTIONS = record(
    recommendation_id=STRING,
    appid=LONG,
    voted_up=BOOLEAN,
    probability=DOUBLE,
    prediction=BOOLEAN,
)

SENTIMENT_WEIGHTS = record(
    token=STRING, negative_weight=LONG, neutral_weight=LONG, positive_weight=LONG
)

REVIEW_PAGES = record(
    run_id=LONG,
    page_no=INT,
    appid=LONG,
    max_reviews=INT,
    request_cursor=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

# Fields are read as strings and cast individually so a malformed value cannot affect the others.
PAGE_ENTRY = record(
    recommendationid=STRING,
    author=record(
        reviewer_id=STRING,
        num_games_owned=STRING,
        num_reviews=STRING,
        playtime_forever=STRING,
        playtime_at_review=STRING,
    ),
    review=STRING,
    language=STRING,
    voted_up=STRING,
    votes_up=STRING,
    votes_funny=STRING,
    weighted_vote_score=STRING,
    comment_count=STRING,
    store_purchase=STRING,
    received_for_free=STRING,
    written_during_early_access=STRING,
    timestamp_created=STRING,
    timestamp_updated=STRING,
)

GAME_DETAILS = record(fetch_id=LONG, appid=LONG, fetched_at=TIMESTAMP, body=STRING)

GAME_DETAILS_RESPONSE = record(
    data=record(
        name=STRING,
        header_image=STRING,
        screenshots=ArrayType(record(path_thumbnail=STRING)),
    )
)

FEATURES = record(
    recommendation_id=STRING,
    review_length=LONG,
    votes_up=LONG,
    votes_funny=LONG,
    weighted_vote_score=DOUBLE,
    comment_count=LONG,
    playtime_forever=LONG,
    playtime_at_review=LONG,
    store_purchase=BOOLEAN,
    received_for_free=BOOLEAN,
    written_during_early_access=BOOLEAN,
    timestamp_created=TIMESTAMP,
    num_games_owned=LONG,
    reviewer_num_reviews=LONG,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
    voted_up=BOOLEAN,
    sentiment_negative=INT,
    sentiment_neutral=INT,
    sentiment_positive=INT,
    sentiment_signed=DOUBLE,
    day_of_week=INT,
    hour_of_day=INT,
    log_playtime_at_review=DOUBLE,
)
