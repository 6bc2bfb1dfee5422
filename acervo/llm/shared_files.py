"""Open files of the shared work folder, or of any store that Arrow knows, inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a plain path is local."""
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    scheme, path = uri.split(":/", 1)
    return fs.FileSystem.from_uri(uri if scheme != "file" else "file:///" + path.lstrip("/"))


class TaskFile:
    """A file that one task attempt writes.

    Its name holds the partition and a fresh token, so attempts that run twice never meet;
    readers only open files that the job's result names.
    """

    def __init__(self, folder: str, suffix: str):
        self.partition = TaskContext.get().partitionId()
        self.uri = f"{folder}/part-{self.partition:05d}-{uuid.uuid4().hex}{suffix}"
        system, path = located(self.uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.stream, self.size = system.open_output_stream(path), 0

    def write(self, data: bytes) -> int:
        """Append and return where the data begins."""
        at = self.size
        self.stream.write(data)
        self.size += len(data)
        return at

    def close(self) -> None:
        self.stream.close()
