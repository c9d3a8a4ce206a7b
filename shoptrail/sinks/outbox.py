"""Pushes that outlast a receiver that is down.

What a receiver refuses is kept and sent again with later deliveries. A row that
was refused n times in a row waits for 2^(n-1) deliveries, up to a limit, so a long
outage costs few calls. What waits is on shared storage and survives restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.sinks.versions import VersionedFolder

# Sending runs on executors, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAITING_SCHEMA = T.StructType(
    [
        T.StructField("json", T.StringType()),
        T.StructField("refusals", T.IntegerType()),
        T.StructField("due", T.LongType()),
    ]
)


class PushOutbox:
    """Sends JSON rows by ``send(delivery, chunk, rows)``, which raises to refuse them.

    A row is sent until it is accepted. If a machine or the job fails in between, it can
    arrive more than once, so the receiver should know rows by their key. One job at
    a time may use the folder. ``refused`` counts refused calls in this session.
    """

    def __init__(self, spark: SparkSession, folder: str, send: Callable[[int, int, list[str]], None], longest_wait: int = 16):
        self.versions = VersionedFolder(spark, folder)
        self.send = send
        self.longest_wait = longest_wait
        self.refused = spark.sparkContext.accumulator(0)

    def waiting(self) -> DataFrame:
        """Refused rows, how often each was refused and the delivery it is due in."""
        return self.versions.read(WAITING_SCHEMA).drop("version")

    def deliver(self, rows: DataFrame) -> None:
        """Send the ``json`` column of new rows, and refused rows that are due."""
        new = rows.select("json", F.lit(0).alias("refusals"), F.lit(0).cast("bigint").alias("due"))
        self._send(new.unionByName(self.waiting()))

    def send_waiting(self) -> None:
        """Send all refused rows now, due or not."""
        self._send(self.waiting().withColumn("due", F.lit(0).cast("bigint")))

    def _send(self, rows: DataFrame) -> None:
        before = self.versions.latest()
        delivery, send, refused, longest_wait = before + 1, self.send, self.refused, self.longest_wait

        def attempt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            task = TaskContext.get().partitionId()
            for number, batch in enumerate(batches):
                left = batch.to_pylist()
                due = [row for row in left if row["due"] <= delivery]
                if due:
                    try:
                        send(delivery, task * 1_000_000 + number, [row["json"] for row in due])
                    except Exception:
                        refused.add(1)
                        for row in due:
                            row["due"] = delivery + min(2 ** min(row["refusals"], 30), longest_wait)
                            row["refusals"] += 1
                    else:
                        left = [row for row in left if row["due"] > delivery]
                yield pa.RecordBatch.from_pylist(left, schema=batch.schema)

        self.versions.write(rows.mapInArrow(attempt, WAITING_SCHEMA), after=before, replaces=True)
