"""Typing of stored setting text.

Settings are kept as text, exactly as typed.  A reader types them on read:

* text containing ``:`` is a tuple of its ``:``-separated parts, each typed alone;
* optional white space, optional sign and ASCII digits is an integer;
* exactly ``True`` or ``False`` is a boolean, exactly ``None`` is none;
* anything else is the string unchanged (so ``true`` and ``1.5`` are strings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scalar_kind(text) -> Column:
    """Kind of a text typed on its own: int, bool, none or string."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t.rlike(INT_PATTERN), F.lit("int"))
        .when(t.isin("True", "False"), F.lit("bool"))
        .when(t == "None", F.lit("none"))
        .otherwise(F.lit("string"))
    )


def _typed_scalar(t: Column) -> Column:
    kind = scalar_kind(t)
    return F.struct(
        kind.alias("kind"),
        F.when(kind == "int", F.trim(t).try_cast("bigint")).alias("int_value"),
        F.when(kind == "bool", t == "True").alias("bool_value"),
        F.when(kind == "string", t).alias("text_value"),
    )


def typed_value(text) -> Column:
    """A struct (kind, int_value, bool_value, text_value, parts) for a setting text."""
    t = _col(text)
    is_tuple = t.contains(":")
    scalar = _typed_scalar(t)
    parts = F.transform(F.split(t, ":", -1), _typed_scalar)
    return F.struct(
        F.when(is_tuple, F.lit("tuple")).otherwise(scalar["kind"]).alias("kind"),
        F.when(~is_tuple, scalar["int_value"]).alias("int_value"),
        F.when(~is_tuple, scalar["bool_value"]).alias("bool_value"),
        F.when(~is_tuple, scalar["text_value"]).alias("text_value"),
        F.when(is_tuple, parts).alias("parts"),
    )


def truthy(typed: Column) -> Column:
    """Truth of a typed value: true, nonzero int, non-empty string or tuple.

    Null when the value is unset (a null struct) so callers choose the default.
    """
    kind = typed["kind"]
    return (
        F.when(typed.isNull() | kind.isNull(), F.lit(None).cast("boolean"))
        .when(kind == "bool", typed["bool_value"])
        .when(kind == "int", F.coalesce(typed["int_value"] != 0, F.lit(True)))  # null: beyond a bigint
        .when(kind == "string", F.length(typed["text_value"]) > 0)
        .when(kind == "tuple", F.size(typed["parts"]) > 0)
        .otherwise(F.lit(False))
    )


# The helpers below give single facts of a text's typing directly, without
# building the typed struct: resolution applies them to several keys per
# security, and small expressions keep analysis and code generation fast.


def int_text(text) -> Column:
    """The integer a text types to, else null (tuples are never integers)."""
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), F.trim(t).try_cast("bigint"))


def truthy_text(text) -> Column:
    """Truth of a setting text as typed: null if unset, ``None`` false, tuples true.

    Equal to ``truthy(typed_value(text))``: a tuple always has at least one part.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("boolean"))
        .when(t.contains(":"), F.lit(True))
        .when(t.rlike(INT_PATTERN), t.rlike("[1-9]"))
        .when(t == "True", F.lit(True))
        .when(t.isin("False", "None"), F.lit(False))
        .otherwise(F.length(t) > 0)
    )


def int_parts_in_range(text, low: int, high: int) -> Column:
    """Distinct integer parts of a ``:``-separated text with values in [low, high], in order."""
    t = _col(text)
    ints = F.transform(F.split(t, ":", -1), lambda p: F.when(p.rlike(INT_PATTERN), F.trim(p).try_cast("bigint")))
    kept = F.filter(ints, lambda x: x.between(low, high))
    return F.array_distinct(F.transform(kept, lambda x: x.cast("int")))
