"""Several sinks for one stream, each with its own progress."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class IndependentSinks:
    """A foreachBatch function that gives each micro-batch to every sink.

    A sink that fails keeps no other from its rows. The stream then stops, and when it
    runs the batch again, only the sinks that have not finished it get it. Progress is
    noted in ``folder``, which belongs to one checkpoint.
    """

    def __init__(self, folder: str, sinks: dict[str, Callable[[DataFrame, int], None]]):
        self.folder = folder.rstrip("/")
        self.sinks = sinks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        context = batch.sparkSession.sparkContext
        failures = []
        batch.persist()
        try:
            for name, write in self.sinks.items():
                done = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/{batch_id}")
                files = done.getFileSystem(context._jsc.hadoopConfiguration())
                if files.exists(done):
                    continue
                try:
                    write(batch, batch_id)
                    files.create(done, True).close()
                except Exception as error:
                    error.add_note(f"sink {name}, micro-batch {batch_id}")
                    failures.append(error)
        finally:
            batch.unpersist()
        if failures:
            raise ExceptionGroup("sinks failed", failures)
