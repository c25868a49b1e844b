"""Readers for the input tables.

Each input is a Parquet table named ``<name>.parquet`` below a base folder.
Batch reads let Catalyst prune columns and push filters into the scan;
stream reads use the same schema so every operator accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"
BINLOG = "binlog_entries"
USER_SNAPSHOT = "user_snapshot"
SEARCH_REQUESTS = "search_requests"
PROVINCES = "provinces"
CUSTOM_WORDS = "custom_words"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    ``base/name.parquet`` may be a single file or a folder that receives new
    files; the path is given as a glob so both forms are accepted by the file
    stream source.  New files are picked up in name order.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
