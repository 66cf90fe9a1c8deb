"""A versioned, keyed table store on Parquet.

Each table is a folder of immutable versions, ``<root>/<table>/v-<n>[__<tag>]``.
A version is written by one ordinary Spark write and counts as committed once
Spark has written its ``_SUCCESS`` marker, so a reader always sees the newest
complete version and never a half-written one, even while a writer is adding
the next.  An upsert reads the current version, keeps the rows whose key is
not in the new data (a left anti join, so both sides stay distributed), adds
the new rows and writes the result as the next version.  Re-applying the same
upsert gives the same rows, which makes failed runs safe to repeat.

Folders are listed through Hadoop's FileSystem API, so the same code works on
local disk, HDFS or an object store.  One writer per table is assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v-(\d{8})(?:__(.*))?$")
_PART = re.compile(r"^part-(.+)-([0-9a-f]{12})$")


@dataclass(frozen=True)
class Version:
    number: int
    tag: str | None
    path: str
    committed: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


class TableStore:
    """Versioned tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[Version]:
        """All version folders of a table, oldest first, committed or not."""
        base = self.table_dir(table)
        fs, jpath = _fs(self.spark, base)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if not m or not status.isDirectory():
                continue
            path = f"{base}/{name}"
            committed = fs.exists(status.getPath().suffix("/_SUCCESS"))
            found.append(Version(int(m.group(1)), m.group(2), path, committed))
        return sorted(found, key=lambda v: v.number)

    def latest(self, table: str) -> Version | None:
        """The newest committed version, or None."""
        done = [v for v in self.versions(table) if v.committed]
        return done[-1] if done else None

    def read(self, table: str) -> DataFrame | None:
        """The table as of its newest committed version, or None if it has none."""
        v = self.latest(table)
        return self.spark.read.parquet(v.path) if v else None

    def write(self, df: DataFrame, table: str, tag: str | None = None,
              sort_by: list[str] | None = None) -> Version:
        """Write ``df`` as the next version of ``table``.

        The number is one above every existing folder, committed or not, so a
        writer never reuses the folder of a write that died half-way.
        ``sort_by`` sorts within files, which keeps key lookups cheap through
        Parquet min/max statistics.
        """
        existing = self.versions(table)
        number = (existing[-1].number + 1) if existing else 1
        name = f"v-{number:08d}" + (f"__{tag}" if tag else "")
        path = f"{self.table_dir(table)}/{name}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        return Version(number, tag, path, True)

    def discard(self, version: Version) -> None:
        """Delete a version that the caller has just written for its own use."""
        fs, jpath = _fs(self.spark, version.path)
        fs.delete(jpath, True)

    def upsert(self, df: DataFrame, table: str, keys: list[str],
               tag: str | None = None, keep_input: bool = True) -> Version:
        """Replace the rows whose key occurs in ``df`` and keep all others.

        The new rows are read twice (their keys and the rows themselves);
        ``keep_input`` persists them for the one write, which pays off when
        ``df`` is computed rather than read from storage.
        """
        current = self.read(table)
        if current is None:
            return self.write(df, table, tag=tag, sort_by=keys)
        if set(df.columns) != set(current.columns):
            raise ValueError(f"columns of {table} differ: stored {sorted(current.columns)}, new {sorted(df.columns)}")
        if keep_input:
            df = df.persist()
        try:
            # Repeated keys on the right of an anti join change nothing, so
            # the keys need no distinct (and no extra shuffle).
            kept = current.join(df.select(*keys), keys, "left_anti")
            merged = kept.unionByName(df.select(*current.columns))
            return self.write(merged, table, tag=tag, sort_by=keys)
        finally:
            if keep_input:
                df.unpersist()

    # --- tables replaced group by group ---------------------------------------

    def replace_groups(self, df: DataFrame, table: str, group: str, sort_by: list[str], tag: str | None = None) -> Version:
        """Store the rows of ``df`` in place of all earlier rows of the same groups; ``group`` names their column.

        One write adds a version that holds only these groups.  It counts for
        all of them or, if it fails, for none, and other groups stay as they are.
        """
        existing = self.versions(table)
        number = (existing[-1].number + 1) if existing else 1
        path = f"{self.table_dir(table)}/v-{number:08d}" + (f"__{tag}" if tag else "")
        df = df.withColumn("group", F.col(group))
        # Ranges are found from a sample, for which all of df is computed once more.  Adaptive execution needs none:
        # it shares a large group out over several tasks by size.
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        spread = df.hint("rebalance", "group") if adaptive else df.repartitionByRange("group", *sort_by)
        (spread.sortWithinPartitions("group", *sort_by)
         .write.mode("errorifexists").partitionBy("group").parquet(path))
        return Version(number, tag, path, True)

    def read_groups(self, table: str, only: list | None = None) -> DataFrame | None:
        """Every group of a table, or ``only`` some, as its newest committed version has it; None if there is none."""
        newest = {}
        for version in self.versions(table):
            if version.committed:
                fs, jpath = _fs(self.spark, version.path)
                names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
                newest.update({name: f"{version.path}/{name}" for name in names if name.startswith("group=")})
        if only is not None:
            newest = {name: path for name, path in newest.items() if name in {f"group={value}" for value in only}}
        return self.spark.read.parquet(*newest.values()) if newest else None

    def committed_tags(self, table: str) -> list[str]:
        return [v.tag for v in self.versions(table) if v.committed and v.tag]

    # --- append-only tables ---------------------------------------------------

    def parts(self, table: str) -> dict[str, str]:
        """Committed parts of an append-only table: tag -> folder."""
        base = self.table_dir(table)
        fs, jpath = _fs(self.spark, base)
        if not fs.exists(jpath):
            return {}
        found = {}
        for status in fs.listStatus(jpath):
            m = _PART.match(status.getPath().getName())
            if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.setdefault(m.group(1), f"{base}/{status.getPath().getName()}")
        return found

    def append(self, df: DataFrame, table: str, tag: str) -> str | None:
        """Add ``df`` to an append-only table as the part ``tag``.

        Each attempt writes its own folder; a tag that already has a committed
        part is skipped, so replaying a batch adds nothing, and a part left
        unfinished by a failed attempt is never read.
        """
        if tag in self.parts(table):
            return None
        import uuid
        path = f"{self.table_dir(table)}/part-{tag}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_parts(self, table: str) -> DataFrame | None:
        """All committed parts of an append-only table, or None if it has none."""
        folders = sorted(self.parts(table).values())
        return self.spark.read.parquet(*folders) if folders else None


def upsert_table(df: DataFrame, table_dir: str, keys: str | list[str] = "place",
                 tag: str | None = None) -> str:
    """Upsert ``df`` into the stored table folder ``table_dir`` by ``keys``.

    Returns the folder of the committed version.
    """
    root, _, table = table_dir.rstrip("/").rpartition("/")
    keys = [keys] if isinstance(keys, str) else list(keys)
    return TableStore(df.sparkSession, root).upsert(df, table, keys, tag=tag).path


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a stored table folder as its newest fully written version.

    ``table_dir`` is the folder that holds the versions of one table.
    """
    root, _, table = table_dir.rstrip("/").rpartition("/")
    df = TableStore(spark, root).read(table)
    if df is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return df
