"""Audit of daily prices against each contract's lifetime.

Every aligned price row (a weekday with a close or a volume) is joined to its
contract's lifetime and classified in one pass:

* zero_price       close exactly 0 within the inclusive lifetime;
* too_old          outside the lifetime and at least H business days before
                   expiry (a sign of a one- versus two-digit year mix-up);
* too_recent       outside and at least H business days after inception;
* before_inception before inception and neither too old nor too recent;
* after_expiry     after expiry and neither too old nor too recent.

The flags are independent, so a row may count under several findings (for
instance both before inception and after expiry when inception follows
expiry).  Counts per (security, contract) come from one aggregation with
map-side partial aggregation; the lifetime table is a broadcast dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.functions.dates import add_business_days
from contango.operators.joins import small_side

# Business days that separate a plausible price date from a mistyped year.
YEAR_TYPO_BDAYS = 2560

FINDINGS = ("zero_price", "too_old", "too_recent", "before_inception", "after_expiry")
REPORT_COLUMNS = ("security", "contract", "finding", "n_rows", "n_positive_volume")


def classified(aligned: DataFrame, lifetimes: DataFrame, h: int = YEAR_TYPO_BDAYS) -> DataFrame:
    """Aligned rows with one boolean column per finding."""
    life = lifetimes.select(
        "security",
        "contract",
        "expiry",
        "inception",
        add_business_days("expiry", -h).alias("_old_bound"),
        add_business_days("inception", h).alias("_recent_bound"),
    )
    j = aligned.join(small_side(life, "lifetimes"), "contract", "inner")
    d = F.col("log_s")
    outside = (d < F.col("inception")) | (d > F.col("expiry"))
    too_old = outside & (d <= F.col("_old_bound"))
    too_recent = outside & (d >= F.col("_recent_bound"))
    neither = ~too_old & ~too_recent
    return j.select(
        "security",
        "contract",
        "log_s",
        "close",
        "volume",
        (d.between(F.col("inception"), F.col("expiry")) & (F.col("close") == 0)).alias("zero_price"),
        too_old.alias("too_old"),
        too_recent.alias("too_recent"),
        ((d < F.col("inception")) & neither).alias("before_inception"),
        ((d > F.col("expiry")) & neither).alias("after_expiry"),
    )


def _counts(flag: Column) -> list[Column]:
    positive = F.coalesce(F.col("volume") > 0, F.lit(False))
    return [F.count_if(F.coalesce(flag, F.lit(False))), F.count_if(F.coalesce(flag, F.lit(False)) & positive)]


def lifetime_findings(aligned: DataFrame, lifetimes: DataFrame, findings=FINDINGS) -> DataFrame:
    """Rows (security, contract, finding, n_rows, n_positive_volume) with n_rows > 0."""
    c = classified(aligned, lifetimes)
    aggs = []
    for f in findings:
        n, p = _counts(F.col(f))
        aggs += [n.alias(f"{f}__n"), p.alias(f"{f}__p")]
    per_contract = c.groupBy("security", "contract").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("finding"),
                    F.col(f"{f}__n").cast("long").alias("n_rows"),
                    F.col(f"{f}__p").cast("long").alias("n_positive_volume"),
                )
                for f in findings
            ]
        )
    )
    out = per_contract.select("security", "contract", rows.alias("r")).select("security", "contract", "r.*")
    return out.where(F.col("n_rows") > 0)


def single_finding(aligned: DataFrame, lifetimes: DataFrame, finding: str) -> DataFrame:
    """One finding's counts: (security, contract, n_rows, n_positive_volume)."""
    return lifetime_findings(aligned, lifetimes, (finding,)).select(
        "security", "contract", "n_rows", "n_positive_volume"
    )


def missing_findings(securities: DataFrame, lifetimes: DataFrame, aligned: DataFrame) -> DataFrame:
    """Missing lifetime data and unreadable prices.

    * no_expiry / no_inception: a catalog contract lacking that date that has aligned rows;
    * no_inception_map: a security without an inception map (contract null);
    * no_prices: a catalog contract with no aligned row.
    """
    priced = aligned.select("contract").distinct().withColumn("_priced", F.lit(True))
    j = lifetimes.join(small_side(priced, "priced contracts"), "contract", "left")
    has = F.coalesce(F.col("_priced"), F.lit(False))
    per_contract = j.select(
        "security",
        "contract",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("expiry").isNull() & has, F.lit("no_expiry")),
                    F.when(F.col("inception").isNull() & has, F.lit("no_inception")),
                    F.when(~has, F.lit("no_prices")),
                )
            )
        ).alias("finding"),
    )
    no_map = securities.where(F.col("inception_map").isNull()).select(
        "security", F.lit(None).cast("string").alias("contract"), F.lit("no_inception_map").alias("finding")
    )
    return per_contract.unionByName(no_map)


def audit_report(securities: DataFrame, lifetimes: DataFrame, defaulted: DataFrame, aligned: DataFrame) -> DataFrame:
    """Every lifetime finding and every missing-data finding in one table."""
    counted = lifetime_findings(aligned, defaulted)
    missing = missing_findings(securities, lifetimes, aligned).select(
        "security",
        "contract",
        "finding",
        F.lit(None).cast("long").alias("n_rows"),
        F.lit(None).cast("long").alias("n_positive_volume"),
    )
    return counted.select(*REPORT_COLUMNS).unionByName(missing)
