"""Column expressions for review text and display names. Lengths are in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_scorable(text: Column) -> Column:
    """Check whether the text contains any character other than a space; a newline counts."""
    return F.trim(text) != ""


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text for display, appending '...' only if it exceeds ``max_length``."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def name_or_placeholder(name: Column, appid: Column) -> Column:
    """Return the game's name, or 'App <appid>' if it is null."""
    return F.coalesce(name, F.concat(F.lit("App "), appid.cast("string")))


def verdict_label(voted_up: Column) -> Column:
    """Map ``voted_up`` to 'Recommended' or 'Not recommended', preserving nulls."""
    return F.when(voted_up, "Recommended").when(~voted_up, "Not recommended")
