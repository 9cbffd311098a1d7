"""Spark session tuned for these jobs. Results do not depend on this configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One game or author can dominate a table, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Enable map-side top-N pruning for limits as large as a review feed.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # Unlike the default encoding, this has statistics that allow data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reviews can arrive arbitrarily late, so streaming state is never evicted. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same plans, so keep all their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("reviewtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
