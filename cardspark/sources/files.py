"""Files that tasks read and write themselves, on any shared storage."""

from __future__ import annotations

from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it.

    Takes plain paths and ``file:``, ``hdfs:``, ``viewfs:``, ``s3:``, ``s3a:``,
    ``gs:`` and ``abfss:`` URIs.  Raises an error for any other scheme, so that
    nothing lands in a local folder by mistake.
    """
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    for old, new in (("s3a://", "s3://"), ("s3n://", "s3://")):
        if path.startswith(old):
            path = new + path[len(old):]
    return fs.FileSystem.from_uri(path)
