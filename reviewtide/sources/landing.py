"""Readers for upstream inputs: landed responses, model weights and an untyped store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide import schemas
from reviewtide.sources import files

# Reader options by format. A response body may be malformed, but its envelope must be valid.
LANDING_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


def read_landing_dataset(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``<name>.parquet`` or ``<name>.json`` in ``folder``. Either may be a directory."""
    for file_format, options in LANDING_FORMAT_OPTIONS.items():
        path = f"{folder}/{name}.{file_format}"
        if files.exists(spark, path):
            return spark.read.load(path, file_format, schema, **options)
    raise FileNotFoundError(
        f"{folder} holds no {name} in any of: {', '.join(LANDING_FORMAT_OPTIONS)}"
    )


def read_review_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw review pages, one row per delivery, with the body unparsed."""
    return read_landing_dataset(
        spark, landing_dir, "review_pages", schemas.REVIEW_PAGES
    )


def read_game_details(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw game details, one row per delivery, with the body unparsed."""
    return read_landing_dataset(
        spark, landing_dir, "game_details", schemas.GAME_DETAILS
    )


def read_sentiment_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Read each token's weight for each sentiment label, in thousandths."""
    return read_landing_dataset(
        spark, folder, "sentiment_weights", schemas.SENTIMENT_WEIGHTS
    )


def read_untyped_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``local_<name>``, a store table with booleans as numbers and timestamps as strings."""
    schema = schemas.untyped(schemas.STORE_TABLES[name])
    return read_landing_dataset(spark, folder, f"local_{name}", schema)


def read_untyped_store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all four untyped tables, keyed by store table name."""
    return {
        name: read_untyped_table(spark, folder, name) for name in schemas.STORE_TABLES
    }
