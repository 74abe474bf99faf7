"""Ready-made corpus queries: each takes a session and a folder of tables and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import (alignment, decontaminate, language_model, personal_data, pieces, quality, repeats, secrets, sharding,
                           simhash, vector_links)
from urbanflow.operators.parallel import spread
from urbanflow.sources.tables import table_path

SHARDS = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16 equal ones, its slot there, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    records = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(records, "doc_id", [1.0] * SHARDS, [1.0] * (SHARDS + 1)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, whether it fails the basic rules, and whether it is kept."""
    docs = spread(documents(spark, folder).select("doc_id", "source", "text"))
    measured = quality.with_measures(docs).select("doc_id", "source", "quality").checkpoint()
    counts = [f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.with_verdicts(measured).select(
        "doc_id", *counts, quality.fails_basics(F.col("quality")).alias("base_failed"), "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near copies."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item it holds, with the share of the item's words found."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontaminate.with_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.item_words",
                        "leak.coverage", "leak.tiles")


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined, of the given kinds or all."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; places are in code points, ends exclusive."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    found, base = secrets.with_secrets(docs), ("assign", "access", "hex")
    spans = F.col("secrets")
    return found.select(
        "doc_id", *span_counts(spans, base), F.sha2(span_list(spans, base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["cost"])).alias("highest_guess_cost"))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model_path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How many pieces every document has, and digests of their ids and of the text they decode to."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    model = pieces.read_model(model_path or piece_model_path())
    found = pieces.with_text(pieces.with_pieces(docs, model), model)
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a language model trained on four fifths of the documents."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    training = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 1
    return language_model.score(docs, training)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document; places are in code points, ends exclusive."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    candidates = personal_data.with_candidates(docs).select("doc_id", "spans").checkpoint()
    spans, base = F.col("spans"), personal_data.KINDS
    return personal_data.with_personal_data(candidates).select(
        "doc_id", *span_counts(spans, base), F.sha2(span_list(spans, base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when strings of 400 bytes that occur again are taken out."""
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    return repeats.without_repeats(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to vectors with its label and a cosine of 0.98 or more; one vector of each group is kept."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return vector_links.linked_vectors(vectors, least_cosine=0.98).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary cover each document, and how usual their links are."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_model_path(), "rb") as file:
        tokenizers = alignment.TokenPair(byte_level, file.read())
    docs = spread(documents(spark, folder).select("doc_id", "text"))
    return alignment.with_link_counts(alignment.aligned(docs, tokenizers))
