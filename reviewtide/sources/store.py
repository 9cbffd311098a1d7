"""The store: games, reviewers, reviews and scores, plus auxiliary tables maintained by jobs."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewtide import schemas
from reviewtide.cluster import new_scratch_path
from reviewtide.sources import files
from reviewtide.sources.formats import TABLE_FORMAT_OPTIONS
from reviewtide.sources.tables import VersionedTable
from reviewtide.sources.versions import DEFAULT_FORMAT


class Store:
    """Tables under one root directory. Plain ``<table>.parquet`` datasets also form a store."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parent: Self | None = None,
        file_format: str = DEFAULT_FORMAT,
    ) -> None:
        if file_format not in TABLE_FORMAT_OPTIONS:
            raise ValueError(
                f"tables can be written as: {', '.join(TABLE_FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.root = root

        def make_table(
            name: str, schema: StructType, *key_cols: str, sort_by: tuple[str, ...] = ()
        ) -> VersionedTable:
            parent_table = getattr(parent, name) if parent else None
            return VersionedTable(
                spark,
                f"{root}/{name}",
                schema,
                key_cols,
                sort_by,
                parent_table,
                file_format,
            )

        self.games = make_table("games", schemas.GAMES, "appid")
        self.reviewers = make_table("reviewers", schemas.REVIEWERS, "reviewer_id")
        self.reviews = make_table(
            "reviews",
            schemas.REVIEWS,
            "recommendation_id",
            sort_by=("appid", "timestamp_created"),
        )
        self.review_scores = make_table(
            "review_scores", schemas.REVIEW_SCORES, "recommendation_id"
        )
        self.quarantine = make_table(
            "quarantine", schemas.QUARANTINE, "run_id", "page_no", "position"
        )
        self.run_audit = make_table("run_audit", schemas.RUN_AUDIT, "run_id", "appid")
        self.loaded_pages = make_table(
            "loaded_pages", schemas.LOADED_PAGES, "run_id", "page_no"
        )
        self.counted_pages = make_table(
            "counted_pages", schemas.LOADED_PAGES, "run_id", "page_no"
        )
        self.reviewer_counters = make_table(
            "reviewer_counters", schemas.REVIEWER_COUNTERS, "reviewer_id"
        )
        self.daily_activity = make_table(
            "daily_activity", schemas.DAILY_ACTIVITY, "appid", "day"
        )
        self.helpful_pools = make_table(
            "helpful_pools", schemas.HELPFUL_POOLS, "appid", "position"
        )
        self.predictions = make_table(
            "predictions", schemas.PREDICTIONS, "recommendation_id"
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store. Raise if it is missing, so a mistyped path is not read as empty."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"no store at {root}")
        return cls(spark, root)

    def sandbox(self) -> "Store":
        """Return a zero-copy clone of this store whose writes go to a scratch directory."""
        return Store(self.spark, new_scratch_path(self.spark, "store"), parent=self)

    def tables(self) -> list[VersionedTable]:
        """Return all tables, including those that have never been written."""
        return [
            attr for attr in vars(self).values() if isinstance(attr, VersionedTable)
        ]

    def read_all(self) -> dict[str, DataFrame]:
        """Read the four main tables, keyed by name."""
        return {name: getattr(self, name).read() for name in schemas.STORE_TABLES}

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL over the four main tables, binding ``:name`` markers to typed parameters."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement, args=parameters)
