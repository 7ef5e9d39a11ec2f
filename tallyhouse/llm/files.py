"""Files that tasks write into the shared folder themselves.

Each attempt of a task writes under a new name and reports the file as a row. Only rows that Spark keeps count, so a
file left by a failed or repeated attempt is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def this_part() -> int:
    """Number of the partition that this task works on."""
    return TaskContext.get().partitionId()


def new_file(folder: str, ending: str) -> str:
    return f"{folder}/{this_part():06d}-{uuid.uuid4().hex[:12]}.{ending}"


@contextmanager
def written(path: str) -> Iterator:
    """A new file for writing bytes; folders are made as needed."""
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place, compression=None) as out:
        yield out


@contextmanager
def opened(path: str) -> Iterator:
    """A file for reading at any place."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        yield file


def one_task_each(files: DataFrame, name: str) -> DataFrame:
    """Deal out a list of files over as many tasks; by its size alone, Spark would read the whole list in one."""
    return files.repartition(max(1, files.count()), name)
