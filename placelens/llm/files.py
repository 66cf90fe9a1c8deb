"""Files on shared storage, read and written by tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 64_000_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@contextmanager
def whole_file(path: str) -> Iterator[NativeFile]:
    """A file that appears under ``path`` only when it is complete.

    A task that runs twice replaces the file by an equal one.
    """
    store, path = open_store(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, path)


def spread(work: DataFrame, size: Column | str) -> DataFrame:
    """Deal out rows that each stand for some bytes of a file, so that many tasks share the reading.

    Rows that only name files are tiny themselves, and adaptive execution would
    put them all in one task unless their number of tasks is given.
    """
    rows, total = work.agg(F.count("*"), F.sum(size)).first()
    slots = work.sparkSession.sparkContext.defaultParallelism
    return work.repartition(max(1, min(rows, max(slots, int(total or 0) // TASK_BYTES))))
