"""Versioned Parquet state for jobs that merge batches into stored tables.

Layout under a root folder:

- ``<name>/v=<n>/``: the rows that version n added to table ``name``, for tables that only grow.
- ``<name>/v=<n>/whole=<0 or 1>/``: for tables with a key, the rows that version n added or
  changed (0), or now and then the whole table (1), from which on older versions aren't read. So a small
  batch writes few rows, and reads stay short.
- ``_commits/``: one row per committed version: (version, batch_id, files).

A merge writes all its folders for version n = last + 1 first and commits
last, so readers (which only look at committed versions) never see a half
merge; a crash before the commit leaves folders that the retry overwrites.
A batch id or file that is already committed is never merged again, which
makes reruns no-ops. One writer per store at a time: merges of the same store
must not run concurrently (version numbers are taken from the commit log).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.storage import checkpointed, path_exists

#: Versions after which a table with a key is written as a whole again.
WHOLE_AFTER = 20
COMMITS_SCHEMA = "version bigint, batch_id string, files array<string>"


class VersionedStore:
    """Numbered changes of several tables with one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self) -> DataFrame:
        """Every committed version with its batch id and files."""
        path = self._path("_commits")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(path)

    def last_version(self) -> int:
        """The latest committed version, 0 before the first merge."""
        row = self.commits().agg(F.max("version")).first()
        return int(row[0]) if row is not None and row[0] is not None else 0

    def has_batch(self, batch_id: str) -> bool:
        return self.commits().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def processed_files(self) -> DataFrame:
        """(file) of every file named by a committed version."""
        return self.commits().select(F.explode("files").alias("file")).distinct()

    def write(self, name: str, version: int, df: DataFrame) -> None:
        """Writes table ``name`` at ``version`` (replacing an uncommitted earlier attempt)."""
        df.write.mode("overwrite").parquet(f"{self._path(name)}/v={version}")

    def _keyed(self, name: str, schema: str, upto: int) -> DataFrame:
        """Rows of a table with a key that count at version ``upto``, with their version v."""
        path = self._path(name)
        if upto == 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, v bigint")
        rows = self.spark.read.schema(f"{schema}, v bigint, whole int").parquet(path).filter(F.col("v") <= upto)
        whole = rows.filter("whole = 1").agg(F.max("v")).first()[0]
        return (rows if whole is None else rows.filter(F.col("v") >= whole)).drop("whole")

    def current(self, name: str, schema: str, keys: list[str], version: int | None = None) -> DataFrame:
        """Table ``name`` at the given (default: last committed) version: the newest row of each key. NULL is a key."""
        return _newest(self._keyed(name, schema, self.last_version() if version is None else version), keys)

    def upsert(self, name: str, version: int, changed: DataFrame, keys: list[str]) -> None:
        """Writes the rows of ``changed``, one per key, which replace older ones of their key."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in changed.schema.fields)
        old = self._keyed(name, schema, version - 1)
        first = old.agg(F.min("v")).first()[0]
        whole = first is not None and version - first >= WHOLE_AFTER
        if whole:
            changed = _newest(old.unionByName(changed.withColumn("v", F.lit(version).cast("bigint"))), keys)
        self._write_keyed(name, version, changed, whole)

    def replace(self, name: str, version: int, rows: DataFrame) -> None:
        """Writes ``rows`` as the whole of a table with a key."""
        self._write_keyed(name, version, rows, True)

    def _write_keyed(self, name: str, version: int, rows: DataFrame, whole: bool) -> None:
        (rows.withColumn("whole", F.lit(int(whole))).write.mode("overwrite").partitionBy("whole")
         .parquet(f"{self._path(name)}/v={version}"))

    def added(self, name: str, schema: str, version: int) -> DataFrame:
        """The rows that a table gained at ``version``, committed or not."""
        return self.spark.read.schema(schema).parquet(f"{self._path(name)}/v={version}")

    def deltas(self, name: str, schema: str, upto: int | None = None) -> DataFrame:
        """Union of the rows table ``name`` gained at each committed version up to ``upto``."""
        v = self.last_version() if upto is None else upto
        path = self._path(name)
        if v == 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        cols = [c.split()[0] for c in schema.split(",")]
        return (self.spark.read.schema(f"{schema}, v bigint").parquet(path)
                .filter(F.col("v") <= v).select(*cols))

    def commit(self, version: int, batch_id: str, files: list[str] | None = None) -> None:
        """Records a version as committed."""
        row = self.spark.createDataFrame([(version, batch_id, files or [])], COMMITS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._path("_commits"))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    columns = [c for c in rows.columns if c != "v"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "v").alias("newest")).select("newest.*"))


def added_up(stored: DataFrame, gained: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The rows of ``gained`` with the stored counts of their keys added."""
    gained = checkpointed(gained.sparkSession, gained)
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(gained[k]) for k in keys])
    return stored.join(gained, same, "left_semi").unionByName(gained).groupBy(*keys).agg(F.sum(count).alias(count))
