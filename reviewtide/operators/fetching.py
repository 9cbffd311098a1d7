"""Lookup and anti joins that minimize shuffling of wide rows, such as those with review text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import fits_broadcast

# Size of the bitmap filter used when the keys are too large to broadcast: two million 64-bit words.
FILTER_WORDS = 2**21


def lookup_join(df: DataFrame, chosen: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join ``df`` with the stored or materialized ``chosen``, minimizing the shuffle.

    If ``chosen`` is small enough to broadcast, no rows are shuffled. Otherwise a fixed-size bitmap
    of its key hashes filters out most non-matching rows during the scan. The filter is effective
    up to roughly a hundred million keys.
    """
    if fits_broadcast(chosen):
        return df.join(F.broadcast(chosen), list(key))
    bitmap_df, might_match = _bitmap(chosen.select(*key), [df[name] for name in key])
    return df.join(bitmap_df, might_match, "left_semi").join(chosen, list(key))


def anti_join(
    df: DataFrame, excluded_df: DataFrame, key: Sequence[Column]
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in the stored or materialized ``excluded_df``.

    Key columns are matched by position with null-safe equality. As in :func:`lookup_join`, a row is
    shuffled only if the keys are too large to broadcast and the bitmap reports a possible match.
    """
    key = [
        key_col.cast(field.dataType)
        for key_col, field in zip(key, excluded_df.schema, strict=True)
    ]
    join_condition = [
        key_col.eqNullSafe(excluded_df[name])
        for key_col, name in zip(key, excluded_df.columns)
    ]
    if fits_broadcast(excluded_df):
        return df.join(F.broadcast(excluded_df), join_condition, "left_anti")
    bitmap_df, might_match = _bitmap(excluded_df, key)
    unmatched_df, candidates_df = (
        df.join(bitmap_df, might_match, how) for how in ("left_anti", "left_semi")
    )
    return unmatched_df.union(
        candidates_df.join(excluded_df, join_condition, "left_anti")
    )


def _bitmap(keys: DataFrame, probe_cols: Sequence[Column]) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of ``keys`` and a join condition testing the probe key's bit."""
    word_index, bit_mask = _bitmap_position(keys.columns)
    bitmap_df = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = _bitmap_position(probe_cols)
    return bitmap_df, (word_index == bitmap_df["word"]) & (
        bitmap_df["bits"].bitwiseAND(bit_mask) != 0
    )


def _bitmap_position(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    return word_index, bit_mask
