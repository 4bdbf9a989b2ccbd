"""Flat-file loaders: contract sheets and daily price files in CSV with a header row.

Columns are matched by header name, not position: files come with differing
column sets and orders.  Spark's CSV scan takes one header layout for all its
files, so files are grouped by their header line (one line read per file) and
each layout is loaded as one multi-path scan; the layouts are then unioned by
name.  Every field is read as text first and typed strictly: an empty field
is missing, and a date that is not YYYY-MM-DD is missing too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.functions.values import nan_to_null, parse_iso_date

CONTRACT_COLUMNS = ("contract", "security", "expiration", "inception")
PRICE_MEASURES = ("open", "close", "volume", "high", "low", "open_interest")
PRICE_COLUMNS = ("contract", "security", "log_s", "obs", "op", *PRICE_MEASURES, "revised_at")


def _files(spark: SparkSession, paths) -> list[str]:
    """The data files named by ``paths`` (files, folders or glob patterns)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in [paths] if isinstance(paths, str) else list(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        for status in fs.globStatus(hpath) or []:
            listed = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
            for f in listed:
                name = f.getPath().getName()
                if f.isFile() and not name.startswith(("_", ".")):
                    out.append(f.getPath().toString())
    return sorted(out)


def _header(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return (line or "").strip().lstrip("\ufeff")


def _read_text(spark: SparkSession, paths, columns) -> DataFrame:
    """All files as text columns ``columns`` (absent ones null) plus ``source_file``."""
    layouts: dict[str, list[str]] = {}
    for f in _files(spark, paths):
        layouts.setdefault(_header(spark, f), []).append(f)
    frames = []
    for files in layouts.values():
        raw = spark.read.option("header", True).option("escape", '"').csv(files)
        frames.append(raw.select(*[_text(raw, c).alias(c) for c in columns], F.input_file_name().alias("source_file")))
    if not frames:
        raise FileNotFoundError(f"no files at {paths}")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _text(df: DataFrame, name: str) -> Column:
    """A text column by header name, white space kept; empty text and absent columns read as missing."""
    if name not in df.columns:
        return F.lit(None).cast("string")
    c = F.col(name)
    return F.when(c != "", c)


def read_contracts_csv(spark: SparkSession, paths) -> DataFrame:
    """Contract sheet rows: contract, security, expiration, inception, source_file."""
    raw = _read_text(spark, paths, CONTRACT_COLUMNS)
    return raw.select(
        "contract",
        "security",
        parse_iso_date("expiration").alias("expiration"),
        parse_iso_date("inception").alias("inception"),
        "source_file",
    )


def read_prices_csv(spark: SparkSession, paths) -> DataFrame:
    """Daily price rows in the quote layout; measures as doubles, ``log_s`` kept as text.

    ``security``, ``obs``, ``op`` and ``revised_at`` are missing when a file
    has no such column.  Timestamps without a zone are read in the session
    time zone (UTC for the jobs).
    """
    raw = _read_text(spark, paths, PRICE_COLUMNS)
    return raw.select(
        "contract",
        "security",
        "log_s",
        F.try_to_timestamp("obs").alias("obs"),
        F.try_to_timestamp("op").alias("op"),
        *[nan_to_null(F.col(m).try_cast("double")).alias(m) for m in PRICE_MEASURES],
        F.try_to_timestamp("revised_at").alias("revised_at"),
    )
