"""Jobs over the stored tables: each applies one operator to its whole table.

Every job takes a SparkSession and the folder that holds the tables, and
returns a DataFrame keyed by document or vector id.  Tokenizer files are looked
up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.llm import (
    chunk_encoding,
    embedding_dedup,
    jaccard_join,
    language_model,
    packing,
    piece_encoding,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
)
from contango.llm.vocabularies import tokenizer_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents")).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "log_perplexity", "lower", "upper"
    )


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    found = table(spark, folder, "documents").select(
        "doc_id", secret_scan.secret_spans("text", tokenizer_path("byte_bpe_50k.tiktoken")).alias("found")
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(patterns), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def remainder(modulus: int, column: str = "doc_id") -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one of three folds is held out from training."""
    docs, fold = table(spark, folder, "documents"), remainder(3)
    labels = table(spark, folder, "labels").where(fold != 1)
    found = toxicity.toxic_spans("text", toxicity.train(docs, labels), spark.sparkContext)
    rated = docs.select("doc_id", (fold == 1).alias("held_out"), found.alias("found"))
    score = F.col("found.score")
    return rated.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), "found.spans"
    )


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one of five folds is held out from training."""
    docs, fold = table(spark, folder, "documents"), remainder(5)
    labels = table(spark, folder, "labels").where(fold != 0)
    score = quality_classifier.quality_score("text", quality_classifier.train(docs, labels), spark.sparkContext)
    rated = docs.select("doc_id", (fold == 0).alias("held_out"), score.alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def chunk_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    path = tokenizer_path("word_bpe_49k.json")
    both = table(spark, folder, "documents").select(
        "doc_id", chunk_encoding.encoded_and_decoded("text", path).alias("found")
    )
    return both.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document, and digests of its ids and of the text they decode to."""
    docs, path = table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model")
    found = docs.select("doc_id", piece_encoding.encoded("text", path, piece_encoding.word_table(docs, path)).alias("found"))
    return found.select(
        "doc_id",
        (F.length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(
        table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), capacity=2048, keep_ids=False
    ).drop("ids")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Document and token totals at every context limit."""
    counted = table(spark, folder, "documents").select(
        token_counts.token_count("text", tokenizer_path("byte_bpe_50k.tiktoken")).alias("n_tokens")
    )
    return token_counts.limit_report(token_counts.length_histogram(counted))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one of seven folds is held out from training."""
    docs, held_out = table(spark, folder, "documents"), remainder(7) == 2
    scored = language_model.score_documents(docs, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def embedding_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))
