"""From raw documents to training tokens, in stages that each read what the last one wrote.

Toxic documents go; passages repeated across documents stay only where they first occur; of each
group of near-duplicates one document stays; passages of benchmark items are cut out; and what is left is
encoded as piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm import decontaminate, jaccard, pieces, repeated_lines, toxicity
from nightaudit.llm.queries import read_model, read_table
from nightaudit.plans.common import finish_run, start_run, write_and_read


def _carry(docs: DataFrame) -> DataFrame:
    """What the stages read, and all columns but the text in ``own``: no name of theirs can clash with a stage's."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", "lang", F.length("text").cast("long").alias("n_chars"), own.alias("own"))


def _restore(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' columns again, with ``n_chars`` as the text now is."""
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return docs.select(*[now.get(c, F.col(f"own.`{c}`")) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold of their language; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _restore(toxicity.score_toxicity(_carry(docs), model).where("not toxic"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur before; one that consisted of them goes.

    Texts that were null or blank before stay, and repeated rows are one document and stay together.
    """
    cut = repeated_lines.remove_repeated_lines(_carry(docs))
    left = F.coalesce(F.length(F.trim("text")) > 0, F.lit(False)) | F.coalesce(F.col("n_chars") == F.length("text"), F.lit(True))
    return _restore(cut.where(left), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group of near-duplicates, and all that have no like.

    Documents are told apart by id and text together, so ids may repeat or be missing; of equal ones a single row stays.
    """
    keyed = _carry(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    found = jaccard.similar_documents(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key")
    kept = found.join(keyed.select("key", "doc_id").distinct(), "key").groupBy("component_id").agg(first).select("key")
    return _restore(keyed.join(kept.hint("shuffle_hash"), "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those made up mostly of them go.  Null and empty texts stay."""
    return _restore(decontaminate.remove_items(_carry(docs), read_table(spark, data_dir, "benchmark")), docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the end of each piece in the text's bytes."""
    return pieces.encode_texts(docs, read_model()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the encoded ones.

    Every stage's result is written to a folder of its own in a new run folder under the session's output root.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = start_run(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, data_dir), f"{folder}/{number}-{name.replace(' ', '-')}")
    finish_run(spark, folder)
    return docs
