"""A document collection in versions: upserts by key, and merging of small files.

Every upsert and every compaction makes a version. Readers see one whole version,
and one that began earlier can finish on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sinks.versions import VersionedFolder, write_again


class VersionedCollection:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: tuple[str, ...] = ("window_start", "action_type")):
        self.versions = VersionedFolder(spark, folder)
        self.schema = schema
        self.keys = list(keys)

    def upsert(self, docs: DataFrame) -> int:
        """Add documents, each in place of the one with its key; null is a key like any other."""
        return write_again(lambda: self.versions.write(docs.select(*self.schema.fieldNames())))

    def read(self, version: int | None = None) -> DataFrame:
        """The documents that a version shows, the latest by default."""
        newest = Window.partitionBy(*self.keys).orderBy(F.col("version").desc())
        rows = self.versions.read(self.schema, version).withColumn("place", F.row_number().over(newest))
        return rows.filter("place = 1").select(*self.schema.fieldNames())

    def compact(self) -> int:
        """Write the latest documents as few large files, which later readers start from.

        Spark sizes the files by `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
        If it fails, or an upsert comes first, the collection is as it was.
        """

        def write() -> int:
            version = self.versions.latest()
            return self.versions.write(self.read(version).hint("rebalance"), after=version, replaces=True)

        return write_again(write)
