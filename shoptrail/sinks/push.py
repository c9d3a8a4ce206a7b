"""JSON record push: each partition's rows are sent, as JSON objects, by a
caller-supplied function on the executors. A failed send is counted and
the stream goes on; the batch id travels with every send so a receiver can
ignore a re-delivered batch."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions here run on executors; ship them by value so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 10_000


def window_count_json(counts: DataFrame) -> DataFrame:
    """Window counts as ``{"window":{"start","end"},"action_type","count"}``
    JSON text, with times as ISO-8601 UTC."""
    return counts.select(
        F.to_json(
            F.struct(
                F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
                F.col("action_type"),
                F.col("event_count").alias("count"),
            ),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC", "ignoreNullFields": "false"},
        ).alias("json")
    )


def push_json(
    docs: DataFrame,
    send: Callable[[int, int, list[str]], None],
    batch_id: int,
    failures=None,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Send a DataFrame's ``json`` column from the executors, in chunks of
    at most ``chunk_rows`` rows per call: ``send(batch_id, chunk_no, rows)``.
    Exceptions from ``send`` are counted in ``failures`` (an accumulator)."""

    def run(rows: Iterable) -> None:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        chunk, n = [], 0

        def flush(chunk, n):
            try:
                send(batch_id, pid * 1_000_000 + n, chunk)
            except Exception:
                if failures is not None:
                    failures.add(1)

        for r in rows:
            chunk.append(r.json)
            if len(chunk) >= chunk_rows:
                flush(chunk, n)
                chunk, n = [], n + 1
        if chunk:
            flush(chunk, n)

    docs.select("json").foreachPartition(run)


class FolderReceiver:
    """A push receiver that stores what it is sent as JSON lines, one file
    per (batch id, chunk); a re-delivered chunk replaces its file. It stands
    in for an HTTP endpoint. The folder may be a local path or any URI that
    Arrow's file systems resolve (for example on shared object storage), so
    every executor writes to the same place."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _fs(self):
        from pyarrow import fs

        if "://" in self.folder:
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def __call__(self, batch_id: int, chunk: int, rows: list[str]) -> None:
        filesystem, root = self._fs()
        folder = f"{root}/batch_id={batch_id}"
        filesystem.create_dir(folder, recursive=True)
        body = "".join(json.dumps(json.loads(r), ensure_ascii=False) + "\n" for r in rows).encode("utf-8")
        tmp = f"{folder}/.chunk-{chunk}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            out.write(body)
        filesystem.move(tmp, f"{folder}/chunk-{chunk}.json")

    def has_data(self) -> bool:
        from pyarrow import fs

        filesystem, root = self._fs()
        info = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True))
        return any(i.type == fs.FileType.File and i.base_name.startswith("chunk-") for i in info)
