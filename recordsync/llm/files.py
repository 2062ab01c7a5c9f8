"""Binary files in the cluster's shared storage, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_output(folder: str, suffix: str):
    """A new file of this task attempt: its address and the open stream.

    Every attempt writes under a name of its own.  Readers take the names from
    the table that the job writes from finished tasks, so what a lost or
    repeated attempt leaves behind is never read.
    """
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input(uri: str):
    """Sequential reading."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)


def open_random(uri: str):
    """Reading at given offsets."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
