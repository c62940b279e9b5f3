"""Staging folders and warehouse tables on shared storage.

**Staging** writes ``<root>/staging/<name>`` as Parquet. Jobs stage under their warehouse's
``run_dir``, which no other run shares, so jobs that run at once never touch each other's files.

**Warehouse** tables are sets of Parquet folders below ``<root>/warehouse/<name>``. A row of the version log
``<root>/warehouse/_versions`` names the folders that make up a table; the latest row counts. New folders are
written first and become visible with their log entry, so a reader sees a table's whole old or whole new contents,
and a job stopped midway leaves at most folders that nothing refers to. One entry may hold several tables, which
then change at the same moment. Appends and merges name the folders they keep and add their own. Each commit has a
folder of its own, so tables may be written at once; one table has one writer at a time.

Rows are always matched to a table's declared columns **by name**: absent nullable columns become NULL and
unknown columns are refused. Every table is also exposed to SQL as a temporary view of the same name.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.session import workspace_dir

LOG_SCHEMA = "table_name string, version string, committed_at timestamp_ntz, folders array<string>, columns string"


@dataclass(frozen=True)
class Contents:
    """What a table holds: its columns and the folders of its rows."""

    schema: T.StructType
    folders: tuple[str, ...]


def stage(df: DataFrame, root: str, name: str) -> str:
    """Overwrite the staging folder ``name`` with ``df``; returns its path."""
    path = f"{root.rstrip('/')}/staging/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/staging/{name}")


def conform_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` matched by name and cast; unknown input columns are an error."""
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


class Warehouse:
    """Versioned, atomically switched Parquet tables under ``<root>/warehouse``."""

    #: Names of the temporary views that any warehouse has registered.
    _exposed: set[str] = set()

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or workspace_dir(spark)).rstrip("/") + "/warehouse"
        self.log_path = f"{self.root}/_versions"
        self.run_dir = f"{self.root}/_runs/{uuid.uuid4().hex}"

    # ------------------------------------------------------------------ versions
    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.log_path}/commit-*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self) -> dict[str, tuple[str, Contents]]:
        """Each table's last committed version and its contents (a handful of metadata rows)."""
        latest = self._log().groupBy("table_name").agg(F.max_by(F.struct("version", "folders", "columns"), "version").alias("v"))
        return {r["table_name"]: (r["v"]["version"], Contents(T.StructType.fromJson(json.loads(r["v"]["columns"])),
                                                              tuple(r["v"]["folders"]))) for r in latest.collect()}

    def versions(self) -> dict[str, str]:
        """Current version of every table."""
        return {name: version for name, (version, _) in self._latest().items()}

    def exists(self, name: str) -> bool:
        return name in self.versions()

    def path(self, name: str, version: str) -> str:
        """The folder that the given version of a table added."""
        return f"{self.root}/{name}/v={version}"

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns():020d}"

    def write(self, name: str, df: DataFrame, *by: str) -> str:
        """Write rows to a new folder of the table, split by the columns ``by``; it belongs to no version yet."""
        folder = self.path(name, self._new_version())
        df.write.mode("errorifexists").parquet(folder, partitionBy=list(by) or None)
        return folder

    def read(self, contents: Contents) -> DataFrame:
        if not contents.folders:
            return self.spark.createDataFrame([], contents.schema)
        changes = BucketedTable.changes(contents)
        if not changes:
            return self.spark.read.schema(contents.schema).parquet(*contents.folders)
        key = next(f.name for f in contents.schema if "buckets" in f.metadata)
        rows = self._with_version(contents, contents.folders)
        newest = self._with_version(contents, changes).groupBy(F.col(key).alias("_changed")).agg(F.max("_version").alias("_newest"))
        current = rows.join(newest, F.col(key) == F.col("_changed"), "left").where("(_newest is null or _version = _newest) and removed is null")
        return current.select(*contents.schema.fieldNames())

    def _with_version(self, contents: Contents, folders: tuple[str, ...]) -> DataFrame:
        """The rows of some folders of a table with changes, with the version that added them."""
        schema = T.StructType([*contents.schema.fields, BucketedTable.REMOVED])
        version = F.regexp_extract("_metadata.file_path", r".*/v=(\d+)/", 1).cast("bigint")
        return self.spark.read.schema(schema).parquet(*folders).withColumn("_version", version)

    def commit(self, tables: dict[str, Contents], version: str | None = None) -> None:
        """Make all given contents visible at the same moment."""
        version = version or self._new_version()
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(version).alias("version"), F.localtimestamp().alias("committed_at"),
                         F.array(*map(F.lit, c.folders)).cast("array<string>").alias("folders"), F.lit(c.schema.json()).alias("columns"))
                for name, c in tables.items()]
        entry = self.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
        entry.write.parquet(f"{self.log_path}/commit-{version}-{uuid.uuid4().hex}")

    # ------------------------------------------------------------------ reads
    def contents(self, name: str) -> Contents:
        latest = self._latest()
        if name not in latest:
            raise KeyError(f"no warehouse table {name}")
        return latest[name][1]

    def table(self, name: str) -> DataFrame:
        return self.read(self.contents(name))

    def register_views(self) -> list[str]:
        """Expose every table as a temporary view, and no table of another warehouse; returns the names."""
        latest = self._latest()
        for name in self._exposed - set(latest):
            self.spark.catalog.dropTempView(name)
        for name, (_, contents) in latest.items():
            self._expose(name, self.read(contents))
        return list(latest)

    def _expose(self, name: str, rows: DataFrame) -> None:
        self._exposed.add(name)
        rows.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run analyst SQL with every warehouse table visible by name."""
        self.register_views()
        return self.spark.sql(statement)

    # ------------------------------------------------------------------ writes
    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Make ``df`` (conformed to ``schema`` by name, if given) the table's new contents."""
        data = conform_by_name(df, schema) if schema is not None else df
        folder = self.write(name, data)
        contents = Contents(data.schema, (folder,))
        self.commit({name: contents}, folder.rpartition("=")[2])
        written = self.read(contents)
        self._expose(name, written)
        return written

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """(Re)create ``name`` empty with ``schema``."""
        return self.replace(name, self.spark.createDataFrame([], schema), schema)

    def create_from_query(self, name: str, statement: str) -> DataFrame:
        """``CREATE OR REPLACE TABLE name AS <statement>``: replace ``name`` with the query's rows."""
        return self.replace(name, self.sql(statement))

    def extended(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> Contents:
        """The table's contents with ``df`` written behind them, for :meth:`commit`; a new table needs its ``schema``."""
        old = self._latest().get(name)
        if old is None and schema is None:
            raise KeyError(f"no warehouse table {name}")
        kept = old[1] if old else Contents(schema, ())
        return Contents(kept.schema, (*kept.folders, self.write(name, conform_by_name(df, kept.schema))))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows, matched by column name, keeping existing ones (the table must exist)."""
        self.commit({name: self.extended(name, df)})
        return self.table(name)


class BucketedTable:
    """A warehouse table whose rows lie in a folder for each bucket of a key, so that a merge rewrites only some.

    ``buckets`` counts only when the table is first written and is kept in its schema from then on. A bucket should hold
    about as much as one task writes. Where changes are few but lie in nearly all buckets, :meth:`merged` writes them beside
    the buckets instead, and reading the table puts them in the place of the older rows.
    """

    BUCKET = "key_bucket"
    #: Marks a row of the changes that only removes the older rows of its key.
    REMOVED = T.StructField("removed", T.BooleanType())
    #: The part of all stored rows that changes may make up before the buckets are written anew.
    MOST_CHANGES = 0.4

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType, key: str, buckets: int = 64):
        self.warehouse, self.name, self.key = warehouse, name, key
        found = self._contents(None)
        self.buckets = found.schema[key].metadata["buckets"] if found else buckets
        self.schema = T.StructType([T.StructField(f.name, f.dataType, True, {"buckets": self.buckets} if f.name == key else None)
                                    for f in schema.fields])

    def _contents(self, schema: T.StructType | None) -> Contents | None:
        latest = self.warehouse._latest().get(self.name)
        return latest[1] if latest else schema and Contents(schema, ())

    @classmethod
    def changes(cls, contents: Contents) -> tuple[str, ...]:
        """The folders of a table that hold changes and not a bucket; a table without buckets has none."""
        if not any("buckets" in f.metadata for f in contents.schema):
            return ()
        return tuple(f for f in contents.folders if f"/{cls.BUCKET}=" not in f)

    def _in(self, contents: Contents, buckets: list[int]) -> tuple[str, ...]:
        if len(set(buckets)) == self.buckets:
            return contents.folders
        if self.changes(contents):
            raise ValueError(f"{self.name} holds changes of any bucket and is read and rewritten as a whole")
        return tuple(f for f in contents.folders if int(f.rpartition("=")[2]) in set(buckets))

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets; no other files are read."""
        contents = self._contents(self.schema)
        return self.warehouse.read(contents if buckets is None else Contents(contents.schema, self._in(contents, buckets)))

    def rewritten(self, rows: DataFrame, buckets: list[int]) -> Contents:
        """The contents with ``rows`` written in place of the given buckets, for :meth:`Warehouse.commit`."""
        contents = self._contents(self.schema)
        data = conform_by_name(rows, self.schema).withColumn(self.BUCKET, self.bucket())
        folder = self.warehouse.write(self.name, data.hint("rebalance", self.BUCKET), self.BUCKET)
        files = self.warehouse.spark.read.schema(self.schema).parquet(folder).inputFiles()
        filled = sorted({f.rpartition(f"/{self.BUCKET}=")[2].partition("/")[0] for f in files if f"/{self.BUCKET}=" in f})
        kept = set(contents.folders) - set(self._in(contents, buckets))
        return Contents(self.schema, (*sorted(kept), *(f"{folder}/{self.BUCKET}={n}" for n in filled)))

    def merged(self, rows: DataFrame) -> Contents:
        """The contents with ``rows`` in place of all older rows of their keys, for :meth:`Warehouse.commit`.

        A row whose column ``removed`` is true stands for no row. The rows are written beside the buckets, which are written
        anew only when changes make up much of the table: so merges write in proportion to what changes.
        """
        contents, spark = self._contents(self.schema), self.warehouse.spark
        folder = self.warehouse.write(self.name, conform_by_name(rows, T.StructType([*self.schema.fields, self.REMOVED])))
        after = Contents(self.schema, (*contents.folders, folder))
        changed, stored = (spark.read.schema(self.schema).parquet(*folders).count() for folders in (self.changes(after), after.folders))
        if changed <= self.MOST_CHANGES * stored:
            return after
        return self.rewritten(self.warehouse.read(after), list(range(self.buckets)))
