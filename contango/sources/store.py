"""The engine's own store: partitioned Parquet tables under one root folder.

Layout (one dataset per table):

* ``daily_close``   partitioned by security;
* ``bars``          partitioned by security and granularity (bucket is a column,
                    so a security keeps a few files instead of one per bucket);
* ``daily_prices``  partitioned by security;
* ``price_history`` every version of a daily price, partitioned by security;
* ``ticks``         partitioned by security and trade date;
* ``securities``, ``contract_map``, ``progress``, ``contracts``, ``settings``
  and the quarantines, unpartitioned.

Writes range-partition rows on the partition columns and the series key, so
each task writes few partition folders and a hot security is split across
several tasks instead of landing in one.  Replacing part of a table uses
dynamic partition overwrite: only the partitions present in the new rows are
replaced.  Reads filter on partition columns, which Spark prunes.

The small tables that a refresh derives from their own contents (see
``VERSIONED``) are never overwritten: each write adds a version, and reads use
the newest complete one.  A write that stops part way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contango.operators.joins import small_side
from contango.session import new_run_dir

PARTITIONS = {
    "daily_close": ("security",),
    "bars": ("security", "granularity"),
    "daily_prices": ("security",),
    "price_history": ("security",),
    "ticks": ("security", "trade_date"),
    # Tables kept current by the streams: partitioned by time, because late
    # data only touches recent partitions and each micro-batch rewrites the
    # partitions it touched.
    "live_ticks": ("trade_date", "arrival"),
    "live_bars": ("log_s",),
    "live_prices": ("log_month",),
    "live_quarantine_quotes": ("batch_id",),
    "live_silences": ("batch_id",),
    "live_stretches": ("log_s",),
    "trade_sizes": ("security",),
}

VERSIONED = ("securities", "contract_map", "progress", "settings")
COMPLETE = "_complete"  # marks a version whose files are all written

# Types of the partition columns.  Reads declare them instead of letting Spark
# infer them from folder names, which would turn a security named like a
# number into an integer.
PARTITION_TYPES = {
    "security": T.StringType(),
    "granularity": T.IntegerType(),
    "trade_date": T.DateType(),
    "arrival": T.StringType(),
    "log_s": T.DateType(),
    "log_month": T.DateType(),
    "batch_id": T.LongType(),
}

SORT_KEYS = {
    "daily_close": ("contract", "log_s"),
    "bars": ("contract", "bucket", "log_s"),
    "daily_prices": ("contract", "log_s"),
    "price_history": ("contract", "log_s", "valid_from"),
    "ticks": ("contract", "ts"),
    "series_values": ("series_key", "field", "log_s"),
    "live_ticks": ("contract", "ts"),
    "live_bars": ("contract", "granularity", "bucket"),
    "live_prices": ("contract", "log_s"),
}


class Store:
    """A store rooted at a folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "Store":
        """A new, empty store in a never-used folder under the shared checkpoint folder."""
        return cls(spark, new_run_dir(spark, name))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _file_system(self, path: str):
        """Hadoop's file system and path object for ``path``."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _versions(self, table: str) -> list[str]:
        """The version folders of a table, complete or not, oldest first."""
        fs, folder = self._file_system(f"{self.path(table)}/_versions")
        return sorted(st.getPath().toString() for st in fs.listStatus(folder)) if fs.exists(folder) else []

    def _current(self, table: str) -> str:
        """The folder to read a table from."""
        for version in reversed(self._versions(table) if table in VERSIONED else []):
            fs, marker = self._file_system(f"{version}/{COMPLETE}")
            if fs.exists(marker):
                return version
        return self.path(table)

    def exists(self, table: str) -> bool:
        """Whether ``table`` holds data: a data file or a partition folder.

        A write of no rows leaves only a marker file, which counts as absent,
        so an empty result writes nothing that later reads must handle.
        """
        fs, folder = self._file_system(self._current(table))
        if not fs.exists(folder):
            return False
        return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))

    def write(self, table: str, df: DataFrame, mode: str = "overwrite", replace_partitions: bool = False) -> None:
        """Write ``df`` as ``table``.

        ``replace_partitions`` replaces only the partitions present in ``df``
        (dynamic partition overwrite) and keeps all others.
        """
        path = self.path(table)
        if table in VERSIONED:
            taken = self._versions(table)
            path = f"{path}/_versions/{int(taken[-1].rsplit('/', 1)[1]) + 1 if taken else 1:010d}"
        parts = PARTITIONS.get(table, ())
        keys = list(parts) + [k for k in SORT_KEYS.get(table, ()) if k in df.columns]
        out = df
        if keys:
            out = out.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
        w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if replace_partitions else "static")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(path)
        if table in VERSIONED:
            fs, marker = self._file_system(f"{path}/{COMPLETE}")
            fs.create(marker).close()

    def read(self, table: str, schema=None) -> DataFrame:
        """Read a table; a table never written reads as empty when ``schema`` is given.

        Partition columns get their declared types (see ``PARTITION_TYPES``).
        """
        if schema is not None and not self.exists(table):
            return self.spark.createDataFrame([], schema)
        parts = PARTITIONS.get(table, ())
        df = self.spark.read.parquet(self._current(table))
        if not parts:
            return df
        fields = [f for f in df.schema.fields if f.name not in parts]
        fields += [T.StructField(c, PARTITION_TYPES[c]) for c in parts]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(table))

    def read_where(self, table: str, columns=None, **equals) -> DataFrame:
        """Read a table with equality filters (partition columns are pruned) and a column list."""
        df = self.read(table)
        for k, v in equals.items():
            if v is None:
                continue
            if isinstance(v, (list, tuple, set)):
                df = df.where(F.col(k).isin(list(v)))
            else:
                df = df.where(F.col(k) == v)
        if columns is not None:
            df = df.select(*columns)
        return df

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging folder of this run and return it read back.

        Staging cuts the lineage (a lost executor re-reads the staged files
        instead of recomputing the plan) and lets a table be rebuilt from its
        own contents.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def replace(
        self, table: str, df: DataFrame, partitions_only: bool = True, rewritten: DataFrame | None = None
    ) -> None:
        """Replace ``table`` (or, for a partitioned table, the partitions in ``df``) with ``df``.

        ``df`` is staged first, so it may be derived from the table itself;
        the target is only touched once the new rows are complete.
        ``rewritten`` are the stored rows that ``df`` takes the place of: a
        partition of theirs that ``df`` lacks is overwritten with no rows.
        """
        staged = self.stage(table, df)
        emptied = []
        if rewritten is not None and table in PARTITIONS:
            parts = list(PARTITIONS[table])
            gone = rewritten.select(*parts).distinct().join(staged.select(*parts).distinct(), parts, "left_anti")
            folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("_folder")
            files = self.read(table).select(*parts, folder).distinct()
            # The folders of partitions that end up empty: a few names, whatever the table's size.
            emptied = [r[0] for r in files.join(gone, parts, "left_semi").select("_folder").distinct().collect()]
        self.write(table, staged, replace_partitions=partitions_only and table in PARTITIONS)
        jvm = self.spark.sparkContext._jvm
        for folder in emptied:
            plain = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder)).toString()
            staged.drop(*PARTITIONS[table]).limit(0).write.mode("overwrite").parquet(plain)

    def merge(self, table: str, fresh: DataFrame, combine) -> None:
        """Merge ``fresh`` rows into a partitioned ``table``, rewriting only touched partitions.

        ``combine(current, fresh)`` receives the stored rows of the partitions
        that ``fresh`` touches and the fresh rows (staged, so computed once)
        and returns the new contents of those partitions.  Other partitions
        are not read or written.  With the same stored table and the same
        fresh rows the result is the same, so a replayed merge is harmless as
        long as ``combine`` is idempotent.
        """
        staged = self.stage(f"{table}-fresh", fresh)
        if staged.isEmpty():
            return
        if not self.exists(table):
            self.write(table, staged)
            return
        parts = list(PARTITIONS[table])
        touched = staged.select(*parts).distinct()
        current = self.read(table).join(small_side(touched, "touched partitions"), parts, "left_semi")
        self.replace(table, combine(current, staged).select(*staged.columns))

    def drop_staging(self) -> None:
        """Remove the staging folders this object made in this run."""
        for path in self._staged:
            fs, folder = self._file_system(path)
            fs.delete(folder, True)
        self._staged = []
