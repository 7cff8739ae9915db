"""Releases: sets of stored tables that readers see together or not at all.

A refresh first writes each table as a new version (see ``store``). One small
release table, written last, then names these versions and the reporting day.
Readers start from it, so they never mix two refreshes, and a refresh that stops
part-way changes nothing. Another release for the same day replaces the earlier one.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import store_root, table_path
from .store import complete_versions, read_version, write_table

RELEASES = "releases"
_DAY = "%Y%m%dT%H%M%S"


def _day(as_of: _dt.datetime | str) -> str:
    return _dt.datetime.fromisoformat(str(as_of)).strftime(_DAY)


def publish(spark: SparkSession, versions: dict[str, str], as_of: _dt.datetime | str, store: str | None = None) -> str:
    """Make the versions (table name: folder under the store) the release of ``as_of``; return the release's folder."""
    root = (store or store_root(spark)).rstrip("/")
    rows = [(name, posixpath.relpath(folder, root)) for name, folder in versions.items()]
    table = spark.createDataFrame(rows, "table_name string, folder string").coalesce(1)
    return write_table(table, posixpath.join(table_path(spark, RELEASES, store), _day(as_of)), f"release of {as_of}")


def releases(spark: SparkSession, store: str | None = None) -> dict[_dt.datetime, str]:
    """Folder of the newest release of each reporting day, earliest day first."""
    found = complete_versions(spark, posixpath.join(table_path(spark, RELEASES, store), "*"))
    newest = {posixpath.basename(posixpath.dirname(folder)): folder for folder in sorted(found, key=posixpath.basename)}
    return {_dt.datetime.strptime(day, _DAY): newest[day] for day in sorted(newest)}


def read_release(spark: SparkSession, schemas: dict[str, StructType], store: str | None = None,
                 as_of: _dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """The tables released for ``as_of``, by default the latest reporting day."""
    known = releases(spark, store)
    day = _dt.datetime.fromisoformat(str(as_of)) if as_of is not None else max(known, default=None)
    if day not in known:
        raise FileNotFoundError(f"no tables are released for {day or 'any day'}; released: {', '.join(map(str, known)) or 'none'}")
    root = (store or store_root(spark)).rstrip("/")
    folders = {r.table_name: r.folder for r in spark.read.parquet(known[day]).collect()}
    return {name: read_version(spark, posixpath.join(root, folders[name]), schema) for name, schema in schemas.items()}


@dataclass
class ReleaseWriter:
    """Publishes releases and can remove earlier ones that it has published itself."""

    spark: SparkSession
    store: str | None = None
    _made: list[tuple[_dt.datetime, list[str]]] = field(default_factory=list)

    def publish(self, versions: dict[str, str], as_of: _dt.datetime | str, parts: Iterable[str] = ()) -> None:
        """Release ``versions`` for ``as_of``; ``parts`` are further folders that only this refresh needed."""
        release = publish(self.spark, versions, as_of, self.store)
        self._made.append((_dt.datetime.fromisoformat(str(as_of)), [release, *versions.values(), *parts]))

    def keep_latest(self, days: int) -> None:
        """Remove this writer's releases, with their tables, of all but the latest ``days`` reporting days."""
        kept = sorted({day for day, _ in self._made})[-days:] if days else []
        self._remove([made for made in self._made if made[0] not in kept])

    def keep_newest(self) -> None:
        """Remove all that this writer has released before its newest release, whatever the day."""
        self._remove(self._made[:-1])

    def _remove(self, releases: list[tuple[_dt.datetime, list[str]]]) -> None:
        """A release goes before its tables, so no new reader starts on it."""
        for made in releases:
            for folder in made[1]:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(made)
