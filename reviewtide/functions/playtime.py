"""Column expressions for playtime, which is stored in minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the four playtime buckets and the boundaries between them, in minutes.
BUCKET_LABELS = ("0-10 hrs", "10-50 hrs", "50-200 hrs", "200+ hrs")
BUCKET_EDGES = (600, 3_000, 12_000)


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to fractional hours."""
    return minutes / 60


def log_playtime(minutes: Column) -> Column:
    """Return ln(1 + minutes) to reduce skew, treating null and negative minutes as 0."""
    return F.log1p(F.greatest(minutes, F.lit(0)))


def playtime_bucket(minutes: Column) -> Column:
    """Return the left-inclusive bucket (1 to 4); null playtime goes in the last bucket."""
    edges_reached = sum((minutes >= edge).cast("int") for edge in BUCKET_EDGES)
    return F.coalesce(edges_reached + 1, F.lit(len(BUCKET_LABELS)))


def playtime_bucket_right(minutes: Column) -> Column:
    """Return the right-inclusive bucket (1 to 4), or null unless playtime is positive."""
    edges_exceeded = sum((minutes > edge).cast("int") for edge in BUCKET_EDGES)
    return F.when(minutes > 0, edges_exceeded + 1)


def bucket_label(bucket: Column) -> Column:
    """Return the label for a bucket number (1 to 4)."""
    return F.element_at(F.lit(list(BUCKET_LABELS)), bucket)
