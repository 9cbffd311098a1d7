"""Lossless reads and writes for the supported table file formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewtide.schemas import TIMESTAMP, LONG

TABLE_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    },
}
# 1582-10-15 in epoch microseconds.
GREGORIAN_START_MICROS = -12_219_292_800_000_000


def write_rows(df: DataFrame, folder: str, file_format: str) -> None:
    """Write to a new directory, adding fallback columns if ORC would alter any timestamps."""
    fallback_cols = _get_orc_fallback_columns(df.schema, file_format)
    micros_exprs = {
        fallback: _micros_if_orc_unsafe(name)
        for name, fallback in fallback_cols.items()
    }
    if (
        micros_exprs
        and not df.filter(F.coalesce(*micros_exprs.values()).isNotNull()).isEmpty()
    ):
        df = df.withColumns(micros_exprs)
    df.write.save(folder, file_format, **TABLE_FORMAT_OPTIONS[file_format])


def read_rows(
    spark: SparkSession,
    folders: Sequence[str],
    file_format: str,
    schema: StructType,
    *metadata_cols: str,
) -> DataFrame:
    """Read the given directories, also selecting any file metadata columns in ``metadata_cols``."""
    fallback_cols = _get_orc_fallback_columns(schema, file_format)
    read_schema = StructType(
        [*schema, *(StructField(fallback, LONG) for fallback in fallback_cols.values())]
    )
    restored_cols = {
        name: F.coalesce(F.timestamp_micros(fallback), name).alias(name)
        for name, fallback in fallback_cols.items()
    }
    df = spark.read.load(
        list(folders), file_format, read_schema, **TABLE_FORMAT_OPTIONS[file_format]
    )
    return df.select(
        *(restored_cols.get(name, name) for name in schema.names), *metadata_cols
    )


def _get_orc_fallback_columns(schema: StructType, file_format: str) -> dict[str, str]:
    timestamp_cols = [field.name for field in schema if field.dataType == TIMESTAMP]
    return {name: f"{name}_micros" for name in timestamp_cols if file_format == "orc"}


def _micros_if_orc_unsafe(timestamp_col: str) -> Column:
    """Return epoch microseconds for timestamps that ORC may alter, and null otherwise.

    ORC shifts timestamps in the last second of 1969 and some that predate the Gregorian calendar.
    """
    micros = F.unix_micros(timestamp_col)
    return F.when(
        micros.between(-999_999, -1) | (micros < GREGORIAN_START_MICROS), micros
    )
