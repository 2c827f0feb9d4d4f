"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalegap.llm import decontamination, encoding, jobs, language_id, line_dedup, packing, simhash_dedup
from resalegap.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language cannot be told: null texts and texts without letters."""
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs))
    return docs.join(found.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes lines that stand earlier in the corpus, and documents of which nothing else is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, radius=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold benchmark passages in 5% of their words or more."""
    return decontamination.remove_contaminated(docs, jobs.benchmark(spark, root))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the remaining documents into training sequences of token IDs."""
    return packing.pack_documents(docs, encoding.tokenizer_path(), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to `documents`; each stage's result is written to shared storage and read again."""
    docs = jobs.documents(spark, root)
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
