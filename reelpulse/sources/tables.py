"""Reading the three raw inputs from a folder of Parquet tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas
from .csv import read_csv_by_header


@dataclass(frozen=True)
class Inputs:
    """The three raw inputs of the batch jobs, as lazy DataFrames."""

    watch_logs: DataFrame
    movies: DataFrame
    users: DataFrame


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` (``<data_dir>/<name>.parquet``) with its declared schema.

    Columns bind by name, extra columns in the files are never read, and no
    file footer has to be opened to plan the scan.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(posixpath.join(data_dir, f"{name}.parquet"))


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The view log, catalogue and profiles stored under ``data_dir``."""
    return Inputs(read_input(spark, data_dir, "watch_logs"), read_input(spark, data_dir, "movies"),
                  read_input(spark, data_dir, "users"))


def load_csv_inputs(spark: SparkSession, watch_logs: str, movies: str, users: str) -> Inputs:
    """The three raw inputs from headered CSV files.

    Only the audits need to know when a report arrived, so the view log may
    lack ``received_at``; any other missing column fails.
    """
    log = StructType([f for f in schemas.WATCH_LOGS.fields if f.name != "received_at"])
    return Inputs(read_csv_by_header(spark, watch_logs, log), read_csv_by_header(spark, movies, schemas.MOVIES),
                  read_csv_by_header(spark, users, schemas.USERS))
