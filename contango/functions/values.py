"""Value cleaning shared by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; feeds deliver both for a missing number."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_iso_date(c) -> Column:
    """Parse ``YYYY-MM-DD`` text strictly; anything else (or an impossible date) is null."""
    text = _col(c)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
