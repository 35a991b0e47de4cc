"""Versioned, all-or-nothing table sets in the shared folder.

Every write goes to a fresh version folder and is never overwritten in
place. A set of tables becomes visible only when one commit record naming
all of them is appended to the set's commit log, after every table has
been written. Readers take the newest committed version, so they see
either the whole previous set or the whole new one; a failed or stopped
build leaves no commit and the previous version stays readable. Old
versions are left for retention tooling to expire.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# An appended table with this many parts is rewritten as one at its next append.
MAX_PARTS = 32

# How tables are written and read back in each format, so that text comes back exactly; only CSV's empty text reads as null.
FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("table_name", StringType()),
    StructField("path", StringType()),
    StructField("row_count", LongType()),
    StructField("schema", StringType()),
    StructField("format", StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's Hadoop file system."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


class PublishedTable:
    """One committed table: its part paths, recorded schema and row count."""

    def __init__(self, spark: SparkSession, paths: list[str], schema: str | None, rows: int | None,
                 fmt: str | None = None):
        self.spark, self.paths, self.schema, self.rows = spark, paths, schema, rows
        self.format = fmt or "parquet"
        self._df: DataFrame | None = None

    def read(self) -> DataFrame:
        if self._df is None:
            reader = self.spark.read
            if self.schema:
                reader = reader.schema(StructType.fromJson(json.loads(self.schema)))
            self._df = reader.format(self.format).options(**FORMATS[self.format]).load(self.paths)
        return self._df


def new_version_id() -> str:
    """A version name that sorts in creation order."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int((now % 1) * 1e6):06d}-{uuid.uuid4().hex[:8]}"


class VersionedStore:
    """Table sets under `root/<set>/version=<id>/<table>`, committed in
    `root/<set>/_commits/version=<id>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def write_table(self, path: str, df: DataFrame, fmt: str = "parquet",
                    partition_by: Sequence[str] = ()) -> int:
        """Write one table to a new path, counting rows during the write."""
        obs = Observation()
        if partition_by:
            # Let adaptive execution size the files of each partition value:
            # small values are coalesced, a hot value is split.
            df = df.hint("rebalance", *partition_by)
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        writer = writer.options(**FORMATS[fmt])
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(path)
        return int(obs.get["rows"])

    def publish(self, name: str, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, Sequence[str]] | None = None, fmt: str = "parquet",
                carry: Mapping[str, Sequence[str] | PublishedTable] | None = None,
                parts: Mapping[str, Sequence[str]] | None = None) -> tuple[str, dict[str, int]]:
        """Write every table of the set in the given order, then commit them together.

        `carry` adds already-written, immutable parts (paths, or a table of an
        earlier version) to a table of the new version: appending to a large
        table writes only the new rows, and re-publishing unchanged data
        writes nothing. An earlier table that has gathered `MAX_PARTS` parts is
        written again together with its new rows, so parts stay few. `parts` records a partitioned table by its partition
        folders (relative paths) rather than by its root, so a later version
        can carry some partitions and replace others.
        """
        version = new_version_id()
        counts: dict[str, int] = {}
        records = []
        tables, carry = dict(tables), dict(carry or {})
        for table, carried in list(carry.items()):
            if isinstance(carried, PublishedTable) and table in tables and len(carried.paths) >= MAX_PARTS:
                tables[table] = carried.read().unionByName(tables[table], allowMissingColumns=True)
                del carry[table]
        for table, carried in carry.items():
            if isinstance(carried, PublishedTable):
                schema, paths, rows = carried.schema, carried.paths, carried.rows
                if rows is not None:
                    counts[table] = rows
            else:
                schema = tables[table].schema.json() if table in tables else None
                paths, rows = carried, None
            records += [(version, table, p, rows if i == 0 else (None if rows is None else 0), schema, fmt)
                        for i, p in enumerate(paths)]
        for table, df in tables.items():
            path = f"{self.root}/{name}/version={version}/{table}"
            written = self.write_table(path, df, fmt, (partition_by or {}).get(table, ()))
            counts[table] = counts.get(table, 0) + written
            subs = (parts or {}).get(table)
            if subs is None:
                records.append((version, table, path, written, df.schema.json(), fmt))
            else:
                records += [(version, table, f"{path}/{sub}", None, df.schema.json(), fmt) for sub in subs]
        (self.spark.createDataFrame(records, COMMIT_SCHEMA)
             .coalesce(1).write.mode("errorifexists").json(f"{self._commits(name)}/version={version}"))
        return version, counts

    def _version_folders(self, name: str) -> list[str]:
        """Names of the set's commit folders (complete or not), oldest first."""
        folder = self._commits(name)
        if not path_exists(self.spark, folder):
            return []
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(st.getPath().getName()[len("version="):] for st in fs.listStatus(root)
                      if st.isDirectory() and st.getPath().getName().startswith("version="))

    def _is_committed(self, name: str, version: str) -> bool:
        return path_exists(self.spark, f"{self._commits(name)}/version={version}/_SUCCESS")

    def committed_versions(self, name: str) -> list[str]:
        """Versions whose commit record was completely written, oldest first.

        Each commit is its own folder, so finding the newest one lists
        folder names instead of reading every record ever written.
        """
        return [v for v in self._version_folders(name) if self._is_committed(name, v)]

    def latest_version(self, name: str) -> str | None:
        """The newest version with a complete commit; only the newest folders are checked."""
        for version in reversed(self._version_folders(name)):
            if self._is_committed(name, version):
                return version
        return None

    def _log(self, name: str, version: str | None = None) -> list:
        """Commit records of one version, by default the newest committed one, or [] if there is none."""
        version = version or self.latest_version(name)
        if version is None:
            return []
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits(name)}/version={version}").collect()
        except AnalysisException:
            return []

    def latest_paths(self, name: str) -> dict[str, list[str]]:
        """Paths of every table part of the newest committed version."""
        log = self._log(name)
        if not log:
            return {}
        newest = max(r["version"] for r in log)
        paths: dict[str, list[str]] = {}
        for r in log:
            if r["version"] == newest:
                paths.setdefault(r["table_name"], []).append(r["path"])
        return paths

    def latest_tables(self, name: str, version: str | None = None) -> dict[str, PublishedTable] | None:
        """Handles on the tables of the newest committed version, or of the one named, or None.

        A handle reads its table on first use, with the schema recorded at
        commit time, so a job opens only the tables it touches.
        """
        log = self._log(name, version)
        if not log:
            return None
        newest = max(r["version"] for r in log)
        tables: dict[str, PublishedTable] = {}
        for r in log:
            if r["version"] == newest:
                t = tables.setdefault(r["table_name"], PublishedTable(self.spark, [], r["schema"], 0, r["format"]))
                t.paths.append(r["path"])
                t.schema = t.schema or r["schema"]
                t.rows = None if t.rows is None or r["row_count"] is None else t.rows + r["row_count"]
        return tables

    def read_version(self, name: str, version: str) -> dict[str, DataFrame]:
        """The tables of one committed version, whatever was published since."""
        log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits(name)}/version={version}").collect()
        paths: dict[str, list[str]] = {}
        for r in log:
            paths.setdefault(r["table_name"], []).append(r["path"])
        made = {r["table_name"]: (r["schema"], r["format"]) for r in log if r["schema"]}
        return {t: PublishedTable(self.spark, p, made[t][0], None, made[t][1]).read() for t, p in paths.items()}

    def latest(self, name: str) -> dict[str, DataFrame] | None:
        """The tables of the newest committed version, or None if there is none."""
        tables = self.latest_tables(name)
        return None if tables is None else {t: handle.read() for t, handle in tables.items()}

    def row_counts(self, name: str) -> DataFrame:
        """`(table_name, row_count)` of the newest committed version."""
        log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commits(name)}/version={self.latest_version(name)}")
        return log.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
