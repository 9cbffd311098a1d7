"""Backfill a streaming job's tables by replaying a stored table in waves (micro-batches)."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import new_scratch_path
from reviewtide.sources import files
from reviewtide.streaming.inbox import FileStreamSource

DEFAULT_NUM_WAVES = 3


def assign_waves_by_hash(key_col: str, num_waves: int = DEFAULT_NUM_WAVES) -> Column:
    """Hash-partition rows into unordered waves of similar size. Equal keys share a wave."""
    return F.pmod(F.xxhash64(key_col), F.lit(num_waves))


def assign_waves_by_range(
    df: DataFrame, key_col: str, num_waves: int = DEFAULT_NUM_WAVES
) -> Column:
    """Range-partition rows by a numeric key into waves of similar size. Equal keys share a wave."""
    boundaries = df.approxQuantile(
        key_col, [wave / num_waves for wave in range(1, num_waves)], 0.01
    )
    return sum(
        ((F.col(key_col) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def land_in_waves(df: DataFrame, wave_expr: Column) -> Iterator[FileStreamSource]:
    """Land ``df`` in a new stream source, yielding the source after each wave for processing.

    Each wave is read as one micro-batch, regardless of how many files it has.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "backfill")
    source = FileStreamSource(
        spark, f"{root}/inbox", f"{root}/checkpoint", bytes_per_batch=None
    )
    df.withColumn("wave", wave_expr).write.partitionBy("wave").parquet(
        f"{root}/waiting"
    )
    files.make_directory(spark, source.folder)
    staged_names = files.list_directory(spark, f"{root}/waiting")
    for wave_no in sorted(
        int(name.removeprefix("wave=")) for name in staged_names if "wave=" in name
    ):
        files.move_path(
            spark, f"{root}/waiting/wave={wave_no}", f"{source.folder}/{wave_no}"
        )
        yield source
