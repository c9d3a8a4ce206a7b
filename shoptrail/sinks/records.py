"""A store of topic records that takes each record once.

Beside the records it keeps the ranges of their offsets, so an export that
overlaps earlier ones, or comes again, adds only what is new, however late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.ranges import RANGE_SCHEMA, merged_ranges, offset_ranges, range_totals, unseen_records
from shoptrail.schema import RECORD_SCHEMA
from shoptrail.sinks.versions import VersionedFolder, write_again


class RecordStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedFolder(spark, folder)

    def taken(self, version: int | None = None) -> DataFrame:
        """Ranges of the offsets taken so far."""
        return self.versions.about("ranges", RANGE_SCHEMA, version)

    def load(self, records: DataFrame, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
        """Take the records that are new and return the version they make.

        A load that fails, or is repeated, can run again without harm. ``shape``
        turns new records into the rows to keep.
        """

        def write() -> int:
            version = self.versions.latest()
            taken = self.taken(version)
            rows = records.select(*RECORD_SCHEMA.fieldNames())
            ranges = merged_ranges(offset_ranges(rows).unionByName(taken))
            return self.versions.write(shape(unseen_records(rows, taken)), {"ranges": ranges}, after=version)

        return write_again(write)

    def read(self) -> DataFrame:
        """All records, each with the version that brought it."""
        return self.versions.read(RECORD_SCHEMA)

    def count(self, records: DataFrame) -> int:
        """Note the offsets of new records without keeping the records."""
        return self.load(records, lambda rows: rows.limit(0))

    def totals(self) -> DataFrame:
        """Distinct records of each topic so far."""
        return range_totals(self.taken())
