"""Helpers for generating synthetic training data and measuring storage usage in tests."""

from pathlib import Path
from urllib.parse import urlsplit

from reviewtide.cluster import get_shared_dir

FEATURE_COLUMNS = ["sentiment_signed", "votes_up", "hour_of_day", "received_for_free"]


def make_training_df(spark, num_rows):
    """Generate reviews whose label depends on sentiment and, more weakly, on upvotes."""

    def uniform_expr(salt):
        return f"pmod(xxhash64('{salt}', id), 1000) / 1000D"

    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS recommendation_id",
        "timestamp_seconds(id) AS timestamp_created",
        f"2 * {uniform_expr('tone')} - 1 AS sentiment_signed",
        f"floor(1 / ({uniform_expr('votes')} + 0.01)) AS votes_up",
        "id % 24 AS hour_of_day",
        "false AS received_for_free",
        f"{uniform_expr('verdict')} AS luck",
    )
    label_expr = "luck < 0.6 + 0.35 * sentiment_signed + 0.002 * votes_up AS voted_up"
    return df.selectExpr("*", label_expr).drop("luck")


def run_and_measure_storage(spark, action):
    """Run an action and return its result and the number of bytes it adds to the shared directory."""
    shared_dir = Path(urlsplit(get_shared_dir(spark)).path)
    existing_entries = set(shared_dir.iterdir())
    result = action()
    new_files = (
        file
        for entry in set(shared_dir.iterdir()) - existing_entries
        for file in entry.rglob("*")
    )
    return result, sum(file.stat().st_size for file in new_files)
