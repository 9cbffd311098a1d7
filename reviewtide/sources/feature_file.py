"""Read and write the feature matrix as CSV with a header, for training and non-Spark tools."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.schemas import FEATURES
from reviewtide.sources.versions import VersionLog

# Standard quoting, preserved whitespace and microsecond timestamps keep the round trip lossless.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}
# Multiline CSV files are not splittable, so limit each to about 150 MB.
ROWS_PER_FILE = 1_000_000


def export_features(features_df: DataFrame, path: str) -> None:
    """Write ``features_df`` as the latest version of the export at ``path``."""
    writer = features_df.select(*FEATURES.names).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    with VersionLog(features_df.sparkSession, path).write() as folder:
        writer.options(**CSV_OPTIONS).csv(folder)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest feature export at ``path``."""
    folder = VersionLog(spark, path).latest()
    if folder is None:
        raise FileNotFoundError(f"no features were exported to {path}")
    df = spark.read.options(**CSV_OPTIONS).csv(
        folder, FEATURES, multiLine=True, mode="FAILFAST"
    )
    # The CSV reader turns empty strings into nulls, and the matrix never has null strings.
    return df.fillna("")
