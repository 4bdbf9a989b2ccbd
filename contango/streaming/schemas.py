"""Schemas of the streamed feeds (a file stream needs its schema up front)."""

from pyspark.sql import types as T

TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("security", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("contract", T.StringType()),
        T.StructField("security", T.StringType()),
        T.StructField("log_s", T.StringType()),
        T.StructField("obs", T.TimestampType()),
        T.StructField("op", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("open_interest", T.DoubleType()),
        T.StructField("revised_at", T.TimestampType()),
    ]
)
