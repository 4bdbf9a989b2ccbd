"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.  Catalog
# dimensions (securities, contracts, windows, settings) hold thousands to
# hundreds of thousands of rows of about a hundred bytes, so the limit keeps a
# broadcast near 100 MB; anything bigger is left to a shuffle join, with AQE
# free to convert it at run time if its actual size turns out small.
BROADCAST_ROW_LIMIT = 1_000_000

# Frames already returned by small_side: joining one of them again needs no
# second count.
_measured: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def small_side(df: DataFrame, what: str = "", limit: int = BROADCAST_ROW_LIMIT, large: str = "merge") -> DataFrame:
    """``broadcast(df)`` if it holds at most ``limit`` rows, else ``df`` with the join hint ``large``.

    The rows are counted on the executors.  Nothing is cached, so a job that is
    called again sees the tables as they are then.  ``what`` names the side in
    the job description.  A frame that small_side returned before is returned
    as it is.
    """
    if df in _measured:
        return df
    sc = df.sparkSession.sparkContext
    sc.setJobDescription(f"size check: {what}" if what else "size check")
    try:
        n = df.count()
    finally:
        sc.setJobDescription(None)
    # Too large: ask for a join that shuffles, so no size estimate broadcasts it.
    out = F.broadcast(df) if n <= limit else df.hint(large)
    _measured.add(out)
    return out


def is_measured(df: DataFrame) -> bool:
    """Whether ``df`` was returned by :func:`small_side`."""
    return df in _measured
