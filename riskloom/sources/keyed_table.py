"""A versioned Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.session import cached
from riskloom.sources.folders import (
    iter_committed_versions,
    list_names,
    next_version_path,
)
from riskloom.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A table whose primary key is ``keys``. Key columns must not be null.

    Every upsert writes a new version alongside the old ones, and readers ignore uncommitted
    versions. An interrupted upsert therefore has no effect and is safe to retry.

    With ``date_column``, the table is partitioned by date and each version contains only the
    partitions affected by its upsert. A key must then always map to the same date.
    """

    path: str
    schema: str
    keys: Sequence[str]
    date_column: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        paths = self._current_folders(spark)
        if not paths:
            return create_small_dataframe(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("version")

    def upsert(self, updates: DataFrame) -> None:
        """Merge ``updates`` by key, replacing matching rows and inserting the rest."""
        spark = updates.sparkSession
        if not self._current_folders(spark):
            self._write_version(updates)
            return
        with cached(updates):
            current_df = self.read(spark)
            if self.date_column:
                # Filter on the affected dates as literals to enable partition pruning.
                dates = [
                    row[0]
                    for row in updates.select(self.date_column).distinct().collect()
                ]
                current_df = current_df.filter(col(self.date_column).isin(dates))
            unchanged_df = current_df.join(updates, list(self.keys), "left_anti")
            self._write_version(updates.unionByName(unchanged_df))

    def _write_version(self, df: DataFrame) -> None:
        version_dir = next_version_path(df.sparkSession, self.path)
        if self.date_column:
            df = df.hint("rebalance", self.date_column)
        df.write.parquet(version_dir, partitionBy=self.date_column)

    def _current_folders(self, spark: SparkSession) -> list[str]:
        version_dirs = iter_committed_versions(spark, self.path)
        if not self.date_column:
            return list(islice(version_dirs, 1))
        latest_partitions = {}
        for version_dir in version_dirs:
            for name in list_names(spark, version_dir):
                if name.startswith(f"{self.date_column}="):
                    latest_partitions.setdefault(name, f"{version_dir}/{name}")
        return list(latest_partitions.values())
