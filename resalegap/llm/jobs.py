"""Corpus jobs: each takes a session and the folder that holds `documents` and `benchmark`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.llm import (
    decontamination, encoding, language_id, license_scan, line_dedup, packing, quality_rules, reversed_search, secret_scan, sharding,
    simhash_dedup, token_store,
)
from resalegap.session import new_run_dir
from resalegap.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "benchmark"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicts each document's language; a quarter of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token IDs, reads them back and returns a digest of each document's IDs."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, root), path, encoding.tokenizer_path(), end_id=1)
    return token_store.token_digests(token_store.read_tokens(spark, path))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return simhash_dedup.near_duplicates(documents(spark, root), shingle_words=3, radius=2)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(documents(spark, root).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    found = decontamination.contamination(decontamination.find_passages(documents(spark, root), benchmark(spark, root)))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals all documents, texts included, to 40 shards of equal row counts in uniformly random order; returns digests."""
    dealt = sharding.assign_shards(documents(spark, root).select("doc_id", "text"), "doc_id", 40)
    return dealt.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    return license_scan.scan_licences(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules.clean_lines(documents(spark, root)).drop("clean_text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as packed sequences, reads them back and returns a digest of each piece's token IDs."""
    path = new_run_dir(spark, "sequences")
    packing.pack_documents(documents(spark, root), encoding.tokenizer_path(), end_id=2).write.parquet(path)
    return token_store.token_digests(spark.read.parquet(path))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.secret_digest(secret_scan.find_secrets(documents(spark, root)))


def best_documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return reversed_search.rank_documents(documents(spark, root), benchmark(spark, root))
