"""Rolls between successive contracts: price gaps, back-adjusted series and schedule checks.

A roll leads from one contract of a security to the next in expiry order.  On
the first date on which both have a usable close, the difference of the two is
the roll's gap; adding the gaps of all later rolls to a price makes one series
whose changes are those of the contract held at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.dates import add_business_days, is_weekday
from contango.operators.joins import small_side


def contract_rolls(contracts: DataFrame, enter_bdays: int = 6, exit_bdays: int = 4) -> DataFrame:
    """One row per contract that follows another of its security, in (expiration, contract) order.

    ``from_date`` and ``to_date`` are those of
    :func:`contango.operators.continuous.roll_schedule`; ``outgoing_to`` is the
    outgoing contract's to_date and ``position`` the incoming one's place.
    """
    w = Window.partitionBy("security").orderBy("expiration", "contract")
    ordered = contracts.where(F.col("expiration").isNotNull()).select(
        "security",
        F.lag("contract").over(w).alias("outgoing"),
        F.col("contract").alias("incoming"),
        F.row_number().over(w).alias("position"),
        F.lag("expiration").over(w).alias("previous"),
        "expiration",
    )

    def last_day(expiry: str) -> Column:
        return F.date_add(add_business_days(expiry, -exit_bdays), 1)

    return ordered.where(F.col("previous").isNotNull()).select(
        "security",
        "outgoing",
        "incoming",
        "position",
        add_business_days("previous", -enter_bdays).alias("from_date"),
        last_day("previous").alias("outgoing_to"),
        last_day("expiration").alias("to_date"),
    )


def usable_closes(prices: DataFrame) -> DataFrame:
    """(contract, log_s, close) on weekdays, without missing and zero closes; negative ones count."""
    usable = is_weekday("log_s") & F.col("close").isNotNull() & (F.col("close") != 0)
    return prices.where(usable).select("contract", "log_s", "close")


def roll_gaps(rolls: DataFrame, closes: DataFrame) -> DataFrame:
    """The rolls with both closes on the first date they share, and their difference (null without one).

    The few closes around each roll are found by a broadcast join, so the price
    side is shuffled only after it is cut down to them.
    """
    sides = F.array(
        F.struct(F.col("outgoing").alias("contract"), F.lit(True).alias("leaving")),
        F.struct(F.col("incoming").alias("contract"), F.lit(False).alias("leaving")),
    )
    roles = rolls.select("incoming", "from_date", "outgoing_to", F.inline(sides))
    near = closes.join(small_side(roles, "rolls"), "contract").where(F.col("log_s").between(F.col("from_date"), F.col("outgoing_to")))
    days = near.groupBy("incoming", "log_s").agg(
        F.max(F.when(F.col("leaving"), F.col("close"))).alias("outgoing_close"),
        F.max(F.when(~F.col("leaving"), F.col("close"))).alias("incoming_close"),
    )
    shared = days.where("outgoing_close is not null and incoming_close is not null")
    first = shared.groupBy("incoming").agg(F.min(F.struct("log_s", "outgoing_close", "incoming_close")).alias("first"))
    return rolls.join(first, "incoming", "left").select(
        *rolls.columns,
        F.col("first.log_s").alias("shared_date"),
        F.col("first.outgoing_close").alias("outgoing_close"),
        F.col("first.incoming_close").alias("incoming_close"),
        (F.col("first.incoming_close") - F.col("first.outgoing_close")).alias("gap"),
    )


def back_adjusted_series(gaps: DataFrame, closes: DataFrame) -> DataFrame:
    """The held contract's close on every date of a security, and the same adjusted for later rolls.

    A contract takes over on its roll's shared date (without one, on its
    from_date) and is held until any later contract takes over, at most to its
    to_date.  ``missing_gaps`` counts later rolls without a gap, which adjust
    nothing.  A security has one row per date, so a window over it stays small.
    """
    order = Window.partitionBy("security").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    takes_over = F.coalesce("shared_date", "from_date")
    held = gaps.select(
        "security",
        F.col("incoming").alias("contract"),
        takes_over.alias("held_from"),
        F.least(F.date_sub(F.min(takes_over).over(later), 1), F.col("to_date")).alias("held_to"),
        F.struct(
            F.sum(F.coalesce("gap", F.lit(0.0))).over(so_far).alias("gap"),
            F.sum(F.col("gap").isNull().cast("long")).over(so_far).alias("missing"),
        ).alias("total"),
    )
    rows = closes.join(small_side(held, "held contracts"), "contract")
    rows = rows.where(F.col("log_s").between(F.col("held_from"), F.col("held_to")))
    rows = rows.withColumn("newest", F.max_by("total", "log_s").over(Window.partitionBy("security")))
    return rows.select(
        "security",
        "log_s",
        "contract",
        "close",
        (F.col("close") + (F.col("newest.gap") - F.col("total.gap"))).alias("adjusted_close"),
        (F.col("newest.missing") - F.col("total.missing")).alias("missing_gaps"),
    )


def front_series(adjusted: DataFrame, suffix: str = ":FRONT:V1") -> DataFrame:
    """Close and daily return of a back-adjusted series, as (series_key, field, log_s, value) rows.

    A roll itself earns nothing.  There is no return on a security's first
    date, across a roll without a gap, and after a negative close.
    """
    w = Window.partitionBy("security").orderBy("log_s")
    before = F.lag(F.struct("close", "adjusted_close", "missing_gaps")).over(w)
    rows = adjusted.withColumn("before", before)
    known = (F.col("before.missing_gaps") == F.col("missing_gaps")) & (F.col("before.close") > 0)
    change = (F.col("adjusted_close") - F.col("before.adjusted_close")) / F.col("before.close")
    fields = F.array(
        F.struct(F.lit("close").alias("field"), F.col("close").alias("value")),
        F.struct(F.lit("return").alias("field"), F.when(known, change).alias("value")),
    )
    return rows.select(F.concat("security", F.lit(suffix)).alias("series_key"), "log_s", F.inline(fields)).select(
        "series_key", "field", "log_s", "value"
    )


def rolling_volatility(adjusted: DataFrame, returns: DataFrame, volumes: DataFrame, days: int = 30) -> DataFrame:
    """Volatility of returns and mean volume over the last ``days`` calendar days of each date of a series.

    ``adjusted`` names the held contract of every (security, log_s), ``returns``
    holds the series' (security, log_s, value), and ``volumes`` the contracts'
    (contract, log_s, volume).  Periods run on across rolls.  The volatility is
    the sample standard deviation, null for fewer than two returns.
    """
    held = adjusted.select("security", "log_s", "contract")
    rows = held.join(returns, ["security", "log_s"], "left").join(volumes, ["contract", "log_s"], "left")
    period = Window.partitionBy("security").orderBy(F.unix_date("log_s")).rangeBetween(1 - days, 0)
    return rows.select(
        "security",
        "log_s",
        F.count("value").over(period).alias("n_returns"),
        F.stddev_samp("value").over(period).alias("volatility"),
        F.avg("volume").over(period).alias("average_volume"),
    )


def nth_trading_day_before(date: Column | str, n: int, holidays: Column) -> Column:
    """The ``n``-th day before ``date`` that is neither on a weekend nor in the array ``holidays``.

    This is a shift by -n business days: a date that is none itself moves
    forward first, and no business day lies between the two.
    """
    day = F.col(date) if isinstance(date, str) else date
    # Two days for each one to pass, and a week for weekends, always suffice.
    reach = 2 * (F.size(holidays) + n) + 7
    days = F.array_except(F.sequence(F.date_sub(day, reach), F.date_sub(day, 1)), holidays)
    return F.element_at(F.filter(days, is_weekday), -n)


def holiday_lists(holidays: DataFrame) -> DataFrame:
    """One row per security with the array of its holidays."""
    return holidays.groupBy("security").agg(F.collect_set("holiday").alias("holidays"))


def roll_schedule_check(
    listed: DataFrame, contracts: DataFrame, holidays: DataFrame, enter_bdays: int = 6, exit_bdays: int = 4
) -> DataFrame:
    """Compare listed roll windows with those that expiries and exchange holidays imply.

    ``finding`` is same, differs, unexpected (no such roll) or unlisted.
    """
    w = Window.partitionBy("security").orderBy("expiration", "contract")
    c = contracts.where(F.col("expiration").isNotNull()).withColumn("previous", F.lag("expiration").over(w))
    c = c.where(F.col("previous").isNotNull())
    c = c.join(small_side(holiday_lists(holidays), "holidays"), "security", "left")
    closed = F.coalesce("holidays", F.array().cast("array<date>"))
    expected = c.select(
        "contract",
        nth_trading_day_before("previous", enter_bdays, closed).alias("expected_from"),
        F.date_add(nth_trading_day_before("expiration", exit_bdays, closed), 1).alias("expected_to"),
    )
    windows = listed.select("contract", F.col("from_date").alias("listed_from"), F.col("to_date").alias("listed_to"))
    agree = (F.col("listed_from") == F.col("expected_from")) & (F.col("listed_to") == F.col("expected_to"))
    finding = (
        F.when(F.col("expected_from").isNull(), "unexpected")
        .when(F.col("listed_from").isNull(), "unlisted")
        .when(agree, "same")
        .otherwise("differs")
    )
    return windows.distinct().join(expected, "contract", "full").select(
        "contract", "listed_from", "listed_to", "expected_from", "expected_to", finding.alias("finding")
    )
