"""From raw documents to training pieces: quality, near copies, benchmark leaks, secrets, encoding.

Every stage takes ``(spark, docs, folder)`` and returns a table that is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
keep the columns of ``docs``.  Null texts count as empty, repeated rows as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import decontaminate, pieces, quality, secrets, simhash
from urbanflow.llm.jobs import documents, piece_model_path
from urbanflow.session import scratch_dir
from urbanflow.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no rule and whose host isn't rejected."""
    measured = quality.with_measures(docs).checkpoint()
    return quality.with_verdicts(measured).where("kept").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so different texts that share
    a doc_id or have none all stay.  A document without a doc_id stands for its
    group only if no other has one.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    found = simhash.near_duplicates(numbered.select(place.alias("place"), "text"), "place", "text", shingle=3, radius=3)
    first = found.where("place = component_id").select("place._row")
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.with_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redacted(docs, "text").withColumn("n_chars", F.length("text").cast("long"))


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids with the end id, and the number of characters they decode to."""
    model = pieces.read_model(piece_model_path())
    decoded = pieces.with_text(pieces.with_pieces(docs, model), model)
    return decoded.select("doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"),
                          F.length("decoded").alias("decoded_chars"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("secrets", secret_redaction),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table is kept in the shared folder."""
    docs, out = documents(spark, folder), scratch_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{out}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
