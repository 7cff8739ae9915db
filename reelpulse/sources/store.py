"""The table store: whole tables replaced by new versions, read back by name.

Tables are folders under one root (see ``reelpulse.session``). Every write goes
to a new folder in it, named for its time, which counts once Spark has marked
it complete. So jobs can overlap, a stopped write changes nothing, and a table
that was opened stays readable after later writes. Old versions are kept until
whoever runs the store removes them.
"""

from __future__ import annotations

import logging
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import table_path

log = logging.getLogger("reelpulse")


def new_version(path: str) -> str:
    """Folder for a new version of the table at ``path``; names sort by time."""
    return posixpath.join(path, f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, name: str | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path``; return the version's folder.

    Rows are counted as they are written, without a second pass.
    """
    version = new_version(path)
    write_folder(df, version, name or path)
    return version


def write_folder(df: DataFrame, path: str, name: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at ``path``, which no other job may be using."""
    observation = Observation(name)
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    context = df.sparkSession.sparkContext
    # Named jobs make the write easy to find in the event log; the name is per thread.
    context.setJobDescription(f"reelpulse: write {name}")
    try:
        writer.parquet(path)
    finally:
        context.setJobDescription(None)
    log.info("wrote %s: %d rows to %s", name, int(observation.get["rows"]), path)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the table at ``path``, which may hold wildcards."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().toString() for status in found or ()]


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table at ``path``."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no stored table at {path}")
    return max(versions, key=posixpath.basename)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of a stored table, with its declared schema when given."""
    return read_version(spark, latest_version(spark, path), schema)


def read_version(spark: SparkSession, version: str, schema: StructType | None = None) -> DataFrame:
    """One version of a stored table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)


def store_table(spark: SparkSession, df: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` and return what was stored."""
    return read_version(spark, write_table(df, table_path(spark, name, store), name), df.schema)
