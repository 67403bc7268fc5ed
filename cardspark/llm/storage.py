"""Intermediate tables that jobs of this package write once and read often."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardspark.session import job_dir


def stored(frame: DataFrame, job: str, *folders: str) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read back.  This
    cuts its lineage, survives lost executors, and lets later steps read only
    the columns that they need, and only some values of the columns ``folders``."""
    path = job_dir(frame.sparkSession, job)
    frame.write.partitionBy(*folders).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
