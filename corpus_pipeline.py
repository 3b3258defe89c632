"""Turn raw documents into token ids for training.

Each stage works on what the one before it kept and returns the columns it was
given, but for the last, which returns token ids.  Stages are stored as Parquet
in the session's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, near_duplicates, piece_tokens, quality_classifier, secret_scan
from contrail.operators.joins import bounded_broadcast
from contrail.sources.storage import fresh_location, input_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in the only column of ``ids``; those without a doc_id stay."""
    return docs.join(bounded_broadcast(ids.toDF("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    Every row is judged on its own, repeated ones alike; a null text counts as empty.
    """
    judged = quality_classifier.judge(docs, input_table(spark, source_dir, "labels"))
    return judged.where(F.col("score") < quality_classifier.REJECT_FROM).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows with equal id and text one stays.  An id with several texts stays
    if any of them heads its group.  Texts without words, and rows without an
    id, which cannot be told apart, all stay.
    """
    classes = near_duplicates.near_duplicate_classes(docs).where("id IS NOT NULL")
    copied = F.min(F.col("id") != F.col("class_id")).alias("copied")
    ids = classes.groupBy(F.col("id").alias("doc_id")).agg(copied, F.count(F.lit(1)).alias("rows")).checkpoint()
    kept = _without(docs, ids.where("copied").select("doc_id"))
    repeated = ids.where("rows > 1 AND NOT copied").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(bounded_broadcast(repeated), "doc_id", "left_semi").select(*docs.columns)
    return _without(kept, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))


def clean_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; a null or empty text repeats none, and rows without an id stay."""
    return _without(docs, decontamination.contaminated(docs, input_table(spark, source_dir, "benchmark")).select("id"))


def redacted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` to match; both stay null for a null text."""
    text = secret_scan.without_secrets(F.col("text"))
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenized_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, row by row; see :func:`contrail.llm.piece_tokens.encode` for null and empty texts."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE)
    return piece_tokens.encode(docs, model_file).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scan", redacted_documents),
    ("piece tokens", tokenized_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = input_table(spark, source_dir, "documents")
    path = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
