"""Streams of the card system's tables.

A table is streamed from a folder of Parquet files, new files being picked
up as they arrive; ``name_glob`` selects the table's files in a shared
folder.  A table that is itself a folder of files is streamed from there.  The
schema is taken from the files present when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name_glob}")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if "*" not in name_glob and files.exists(table) and files.getFileStatus(table).isDirectory():
        folder, name_glob = f"{folder}/{name_glob}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
