"""File-based tables with atomic replace, append and upsert."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.cluster import prefilter_by_batch_keys, create_local_df
from reviewtide.operators.ordering import deduplicate_by_key
from reviewtide.sources import files
from reviewtide.sources.formats import TABLE_FORMAT_OPTIONS, read_rows, write_rows
from reviewtide.sources.versions import DEFAULT_FORMAT, WriteMode, Version, VersionLog

# Upserts are merged on read, so limit how many can accumulate between compactions.
MAX_PENDING_UPSERTS = 24


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each write as a version under ``path``.

    Until the first replace, the table also includes its initial rows, which are read in place
    from ``parent`` if set, or otherwise from the plain dataset ``<path>.parquet``.
    ``file_format`` applies to new writes; existing versions are read in their original format.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    parent: Self | None = None
    file_format: str = DEFAULT_FORMAT

    @property
    def versions(self) -> VersionLog:
        """The table's version log."""
        return VersionLog(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot isolated from later writes. A table with no data reads as empty."""
        active_versions = self.versions.current()
        base_versions = [
            version for version in active_versions if version.kind != "upsert"
        ]
        upsert_versions = [
            version for version in active_versions if version.kind == "upsert"
        ]
        if active_versions and active_versions[0].kind == "replace":
            base_df = self._scan(base_versions)
        else:
            base_df = self._starting_rows()
            base_df = (
                base_df.unionByName(self._scan(base_versions))
                if base_versions
                else base_df
            )
        if not upsert_versions:
            return base_df
        upserts_df = self._scan(upsert_versions, "_metadata.file_path")
        unchanged_df = base_df.join(upserts_df, list(self.key), "left_anti")
        if len(upsert_versions) > 1:
            upserts_df = deduplicate_by_key(upserts_df, self.key, [F.desc("file_path")])
        return unchanged_df.unionByName(upserts_df.drop("file_path")).select(
            *self.schema.names
        )

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the table, prefiltered by the keys in ``batch_df``.

        The result has every matching row and may have others, though few if the batch is small.
        """
        df = self.read()
        return (
            prefilter_by_batch_keys(df, batch_df, self.key) if df.inputFiles() else df
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write("replace", rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows, whose keys must not exist yet. Empty input commits no version."""
        self._write("append", rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update rows by key, writing only those rows. Empty input commits no version."""
        self._write("upsert", rows)
        write_modes = [version.kind for version in self.versions.current()]
        if write_modes.count("upsert") > MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one version, so reads list fewer directories and skip the merge."""
        df = self.read()
        self.replace(df.repartitionByRange(*self.sort_by, *self.key))

    def _write(self, kind: WriteMode, rows: DataFrame) -> None:
        if rows.schema != self.schema:
            rows = rows.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        version = Version(
            kind, self.versions.next_folder(kind, self.file_format), self.file_format
        )
        write_rows(rows, version.folder, self.file_format)
        if kind == "replace" or not self._scan([version]).isEmpty():
            self.versions.commit(version.folder)

    def _starting_rows(self) -> DataFrame:
        if self.parent is not None:
            return self.parent.read()
        if files.exists(self.spark, f"{self.path}.parquet"):
            return self._scan([Version("replace", f"{self.path}.parquet", "parquet")])
        return create_local_df(self.spark, [], self.schema)

    def _scan(self, versions: Sequence[Version], *metadata_cols: str) -> DataFrame:
        dfs = [
            read_rows(self.spark, folders, fmt, self.schema, *metadata_cols)
            for fmt in TABLE_FORMAT_OPTIONS
            if (
                folders := [
                    version.folder for version in versions if version.file_format == fmt
                ]
            )
        ]
        return reduce(DataFrame.unionByName, dfs)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the latest version at ``path`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest result published at ``path``, or return None if there is none."""
    folder = VersionLog(spark, path).latest()
    return spark.read.parquet(folder) if folder else None
