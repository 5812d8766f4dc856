"""The training-data operators applied to the tables of a folder.

Each function takes (spark, data_dir), where ``data_dir`` holds ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages`` as ``<name>.parquet``, and returns a result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm import (backoff, clusters, copies, credentials, decontaminate, jaccard, near_vectors, pages, pieces, quality,
                            repeated_lines, resampling, toxicity)
from nightaudit.session import shared_dir
from nightaudit.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # the operators cut lineage there
    return spark.read.parquet(table_path(data_dir, name))


def read_model(folder: str | None = None) -> bytes:
    """Content of the piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document, with counts of the kinds that are certain by their form."""
    def of(*kinds: str) -> Column:
        return F.filter("credentials", lambda span: span["kind"].isin(*kinds))

    certain = credentials.KINDS[:3]
    base = of(*certain)
    return credentials.find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain],
        F.sha2(credentials.span_text(base), 256).alias("base_sha256"), credentials.span_text(F.col("credentials")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"), F.col("toxic").alias("toxic_in_language"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids, of the text that they decode to, and of where each piece ends in the document."""
    model = read_model()
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return pieces.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(pieces.ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2(pieces.ids_text(F.col("ends")), 256).alias("ends_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, grouped, with one of each group kept."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0), lambda n, hit: n + hit["end"] - hit["start"]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the trigram counts of the whole collection."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier one already has."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_lines.remove_repeated_lines(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"),
                                                            (F.col("n_chars") - F.length("text")).cast("long").alias("removed_chars"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document: 0 poor text, 1 good text but toxic, 2 good and clean."""
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").where(~held_out()).select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    return quality.grade_documents(docs, quality.fit_quality(docs, grades))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document of each group that stays."""
    return copies.exact_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents of at least 20 words, drawn by how much their words resemble the benchmark's."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, and how far it lies from the cluster's centroid."""
    return clusters.centroid_clusters(read_table(spark, data_dir, "embeddings"))
