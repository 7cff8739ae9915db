"""Session helpers: building a session and finding the shared storage it names.

Jobs read their storage locations from the session instead of choosing
machine-local folders, so that on a cluster every executor sees the same
files:

* stored tables live under ``reelpulse.store.dir`` when set, otherwise under
  the session's ``spark.sql.warehouse.dir``;
* lineage cuts and streaming progress live under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

STORE_CONF = "reelpulse.store.dir"


def build_session(app_name: str = "reelpulse", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let the launcher choose it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables."""
    root = _conf(spark, STORE_CONF)
    if root:
        return root.rstrip("/")
    return posixpath.join(_conf(spark, "spark.sql.warehouse.dir").rstrip("/"), "reelpulse")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, registered with the context.

    A local session that names none uses a folder under the table store. On a
    cluster that could be each machine's own disk, so there the setting is required.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = posixpath.join(store_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, store: str | None = None) -> str:
    """Location of stored table ``name``."""
    return posixpath.join((store or store_root(spark)).rstrip("/"), name)
