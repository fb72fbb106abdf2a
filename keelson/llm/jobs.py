"""Jobs that run the corpus operators over the tables of a data folder.

Each is a function of ``(spark, data_dir)`` that returns one row per document,
piece or page, with digests in place of long texts so that results are small
to keep and easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    decontamination, exact_dedup, html_text, language_id, packing, sharding, simhash, substring_dedup,
    toxicity,
)
from keelson.sources.tables import read_table


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat earlier passages, and a digest of those kept."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["hi"] - s["lo"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in packed sequences, with a checksum of their ids."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece"])


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def row_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.assign_shards(rows, "doc_id", 24, spread=["size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items they come from."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
