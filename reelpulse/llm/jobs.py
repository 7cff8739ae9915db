"""Queries over the tables ``documents``, ``pages`` and ``embeddings`` of a data folder, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    byte_pairs,
    cell_clusters,
    embedding_duplicates,
    extraction,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    nearest,
    packing,
    part_codes,
    repeats,
    warc,
)
from reelpulse.llm.hashtables import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the training folds."""
    return language_model.score_held_out(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_held_out(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many times the target mixture takes each document."""
    docs, tree = _table(spark, folder, "documents"), mixing.document_tree()
    mixed = mixing.mix_sources(docs, tree, mixing.TARGETS)
    return mixed.select("doc_id", tree["domain"].alias("domain"), "lang", "source", mixing.token_count().alias("tokens"), "repeats")


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The archive record of every page, read back from the archives."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest.search_every_twentieth(_table(spark, folder, "embeddings"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return embedding_duplicates.embedding_groups(_table(spark, folder, "embeddings"))


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to the shared folder, for queries that read them more than once."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed code of every embedding, with its error and that of its label."""
    table = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = part_codes.fit(table)
    coded = _stored(part_codes.encode(table, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "embedding-codes")
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books.entries)).alias("codebooks_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text that they decode to."""
    encoded = byte_pairs.encode(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "ids", "starts")
    return byte_pairs.decode(encoded).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                             F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance, the summed distances and a digest of its centroid."""
    rows, centroids = cell_clusters.cluster(_table(spark, folder, "embeddings"))
    rows = _stored(rows, "embedding-clusters")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    digests = spark.createDataFrame([(k, _digest(c)) for k, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    return rows.join(F.broadcast(sums.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
