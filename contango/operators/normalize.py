"""Normalized tables: security and contract dimensions, the daily price fact and its view.

Dense ids number rows 1, 2, 3, ... in a given order.  A single window over a
whole table would run in one task, so ids are built in blocks: rows are
numbered inside small blocks (ordered within the global order), and each
block adds the running count of the blocks before it.  The block counts are
one row per block and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.operators.joins import small_side

MEASURES = ("open", "close", "volume", "high", "low", "open_interest")


def _running_offsets(counts: DataFrame, names: list[str]) -> DataFrame:
    """Rows before each block: a running sum of block sizes in block order.

    The first block column is a dimension key (a security or a contract), so
    the one window without a partition runs over one row per key; offsets
    inside a key run partitioned by that key.
    """
    head, rest = names[0], names[1:]
    everything_before = Window.orderBy(head).rowsBetween(Window.unboundedPreceding, 0)
    if not rest:
        return counts.select(head, (F.sum("count").over(everything_before) - F.col("count")).alias("_offset"))
    per_head = counts.groupBy(head).agg(F.sum("count").alias("_n"))
    head_offsets = per_head.select(head, (F.sum("_n").over(everything_before) - F.col("_n")).alias("_head_offset"))
    inside = Window.partitionBy(head).orderBy(*rest).rowsBetween(Window.unboundedPreceding, 0)
    within = counts.select(*names, (F.sum("count").over(inside) - F.col("count")).alias("_within"))
    j = within.join(small_side(head_offsets, "key offsets"), head, "inner")
    return j.select(*names, (F.col("_head_offset") + F.col("_within")).alias("_offset"))


def dense_ids(df: DataFrame, id_col: str, blocks: list[Column], order: list[Column]) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``blocks`` then ``order``.

    ``blocks`` must be a coarsening of the order: sorting by the block columns
    then by ``order`` must equal the wanted global order.  Rows are numbered
    inside their block (a shuffle by block), and each block adds the number
    of rows in the blocks before it.
    """
    names = [f"_b{i}" for i in range(len(blocks))]
    b = df.select("*", *[c.alias(n) for c, n in zip(blocks, names)])
    offsets = _running_offsets(b.groupBy(*names).count(), names)
    local = F.row_number().over(Window.partitionBy(*names).orderBy(*order))
    numbered = b.join(small_side(offsets, "block offsets"), names, "inner").withColumn(
        id_col, (F.col("_offset") + local).cast("long")
    )
    return numbered.drop("_offset", *names)


def build_security_dim(staged: DataFrame) -> DataFrame:
    """Distinct security symbols numbered 1..n in binary order of the symbol."""
    s = staged.select("security").where(F.col("security").isNotNull()).distinct()
    # Blocks by the first byte of the symbol keep every block small.
    ided = dense_ids(s, "security_id", [F.substring(F.col("security").cast("binary"), 1, 1)], [F.col("security")])
    return ided.select("security_id", "security")


def build_contract_dim(contracts: DataFrame, security_dim: DataFrame) -> DataFrame:
    """Contracts with their security id, numbered by security_id, expiration (nulls last), contract."""
    j = contracts.join(small_side(security_dim, "security dimension"), "security", "inner")
    ided = dense_ids(
        j,
        "contract_id",
        [F.col("security_id")],
        [F.col("expiration").asc_nulls_last(), F.col("contract")],
    )
    return ided.select("contract_id", "contract", "security_id", "inception", "expiration")


def build_price_fact(current: DataFrame, contract_dim: DataFrame) -> DataFrame:
    """Current quotes of known contracts keyed by contract id, numbered by (contract_id, log_s)."""
    ids = contract_dim.select("contract", "contract_id")
    j = current.join(small_side(ids, "contract dimension"), "contract", "inner")
    ided = dense_ids(j, "price_id", [F.col("contract_id"), F.year("log_s")], [F.col("log_s")])
    return ided.select("price_id", "contract_id", "log_s", *MEASURES)


def prices_view(fact: DataFrame, contract_dim: DataFrame, security_dim: DataFrame) -> DataFrame:
    """The fact with its contract and security symbols."""
    c = contract_dim.select("contract_id", "contract", "security_id")
    j = fact.join(small_side(c, "contract dimension"), "contract_id", "inner").join(
        small_side(security_dim, "security dimension"), "security_id", "inner"
    )
    return j.select("security", "contract", "price_id", "contract_id", "log_s", *MEASURES)


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Rows of a table that break a unique, not-null key: one row per offending key value.

    ``n_rows`` counts the rows holding that key value (null equal to null);
    ``has_null`` marks a key with a missing part.  Keys that occur once and
    are complete give no row.  One aggregation with map-side partial counts.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return counted.select(*keys, "n_rows", has_null.alias("has_null")).where((F.col("n_rows") > 1) | F.col("has_null"))
