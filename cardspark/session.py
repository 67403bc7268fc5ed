"""Where jobs keep the files they write for themselves.

Jobs that must write before they can return (exports, checkpoints of long
lineages, streaming state) work under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  It is read from the session, never set
here.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

from cardspark.sources.files import open_storage


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardspark/{job}/{run or uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (the workbook writer and readers)
    pickle functions and classes of this package by reference.  A cluster
    normally has the package installed or passed with ``--py-files``; when it
    is not, the package is zipped once per session into the checkpoint folder
    and added to the workers' path, as ``--py-files`` would.
    """
    context = spark.sparkContext
    key = context.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    folder = job_dir(spark, "package")
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    name = f"{os.path.basename(package)}.zip"
    with storage.open_output_stream(f"{path}/{name}") as file:
        file.write(archive.getvalue())
    context.addPyFile(f"{folder}/{name}")
    _SHIPPED.add(key)
