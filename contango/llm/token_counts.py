"""Exact token-length statistics of a corpus from one histogram.

Documents are aggregated by encoded length.  Sums over the histogram then give
totals, quantiles and truncated totals for every context limit, without a
second pass over the texts.  A null or empty text has length 0.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contango.llm.vocabularies import byte_level, byte_level_ids


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Number of tokens of a text under a byte-level rank file."""

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        vocabulary = byte_level(vocabulary_path)
        return pa.array([len(byte_level_ids(vocabulary, v.as_py() or "")) for v in column], type=pa.int64())

    return count(text)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """(length, documents) for every length that occurs; rows of a null length are not counted."""
    # Null lengths are dropped by their count: a filter on the length itself would compute it twice.
    counted = lengths.groupBy(F.col(length).alias("length")).agg(F.count(length).alias("documents"))
    return counted.where("documents > 0")


def limit_report(histogram: DataFrame) -> DataFrame:
    """Statistics at each length L taken as a context limit.

    ``documents`` have length L; ``share_within`` is the share of documents of
    at most L tokens, so L is the q-quantile for every q from the previous
    row's share up to it.  ``tokens_within`` are in documents that fit,
    ``documents_over`` do not fit, and ``truncated_tokens`` remain if every
    longer document is cut to L.  :func:`truncated_totals` answers limits
    that are no document's length.

    The histogram has one row per distinct length, so the running sums over it
    stay small however many documents there are.
    """
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    documents = F.col("documents")
    out = histogram.select(
        "length",
        "documents",
        (F.sum(documents).over(upto) / F.sum(documents).over(everything)).alias("share_within"),
        F.sum(documents * F.col("length")).over(upto).alias("tokens_within"),
        F.coalesce(F.sum(documents).over(over), F.lit(0)).alias("documents_over"),
        F.sum(documents * F.col("length")).over(everything).alias("tokens_total"),
    )
    return out.withColumn("truncated_tokens", F.col("tokens_within") + F.col("length") * F.col("documents_over"))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """One row with a column ``tokens_<limit>`` for each limit: tokens left when every document is cut to it."""
    kept = [
        F.coalesce(F.sum(F.col("documents") * F.least("length", F.lit(n))), F.lit(0)).alias(f"tokens_{n}") for n in limits
    ]
    return histogram.agg(*kept)
