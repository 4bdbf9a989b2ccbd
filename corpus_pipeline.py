"""Prepare a document table for training: filter, deduplicate, mask secrets, pack.

``run(spark, folder)`` applies the stages in order to ``<folder>/documents.parquet``.
Each stage reads what the one before it wrote, so a failed run loses one stage
at most.  All stages but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.llm import jaccard_join, packing, quality_classifier, secret_scan, toxicity
from contango.llm.vocabularies import tokenizer_path
from contango.session import new_run_dir

TOXIC_FROM = 0.7
QUALITY_FROM = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"


# Documents handed to a Python worker at once; a batch exists several times, on both sides.
BATCH_ROWS = 2000


def bounded_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers small, since documents can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity of ``TOXIC_FROM`` or more; one without words has none and stays."""
    bounded_batches(spark)
    field = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = toxicity.toxic_spans(F.col("text"), field, spark.sparkContext)
    return docs.where(found["score"] < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a quality below ``QUALITY_FROM``; a null text is rated like an empty one."""
    bounded_batches(spark)
    model = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model, spark.sparkContext) >= QUALITY_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Every row is judged by its own text, also where an id repeats; rows without an id stay.
    """
    bounded_batches(spark)
    place = new_run_dir(spark, "near-duplicates")
    key = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    docs.select(key.alias("row key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).write.parquet(place)
    rows = spark.read.parquet(place)
    texts = rows.select(F.col("row key").alias("key"), F.col("doc.text").alias("text"))
    groups = jaccard_join.similar_documents(texts, "key").where("doc_id is not null")
    ids = rows.select(F.col("row key").alias("key"), F.col("doc.doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key"))["key"].alias("row key"))
    return rows.join(first, "row key", "left_semi").unionByName(rows.where("`row key` is null")).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mask and keep every document."""
    bounded_batches(spark)
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        secret_scan.secret_spans(F.col("text"), tokenizer_path(VOCABULARY)).alias("secrets"),
    )
    masked = found.select("doc", secret_scan.redacted(F.col("doc.text"), F.col("secrets")).alias("masked"))
    changes = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(changes.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048 tokens; ``ids`` holds the tokens of each piece."""
    bounded_batches(spark)
    return packing.pack_documents(docs, tokenizer_path(VOCABULARY), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table and return the last one's result."""
    place = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
