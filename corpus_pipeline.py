"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it wrote. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import language_id, mixing, near_duplicates, packing, repeats
from reelpulse.llm.hashtables import run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any text in a language go."""
    network = language_id.train(docs)
    found = language_id.identify(docs, network).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too; a character cut in half goes, as do documents with nothing left."""
    text = F.expr("try_validate_utf8(cast(kept as string))")
    cut = repeats.remove_repeats(docs).withColumn("text", F.coalesce(text, F.expr("make_valid_utf8(cast(kept as string))")))
    cut = cut.withColumn("text", F.when(F.size("removed") > 0, F.translate("text", "�", "")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.trim("text") != "").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that domains, languages and sources meet their target weights."""
    mixed = mixing.mix_sources(docs, mixing.document_tree(), mixing.TARGETS)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))
    return mixed.where("repeats > 0").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    folder = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
