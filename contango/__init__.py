"""contango: futures price data engine on Spark.

Loads contract and price feeds into normalized tables, builds intraday TWAP /
VWAP / volume bars, stitches contracts into long series, audits prices against
contract lifetimes, and keeps a partitioned Parquet store current through
incremental refreshes.  Every job is a DataFrame plan; nothing passes whole
through the Spark driver.
"""

__version__ = "0.1.0"
