"""Turns raw documents into token ids for training, in stages that are stored one after the other.

Each stage takes a session, the documents that its predecessor kept and the
folder with the other tables, and returns documents with the same columns; the
last one adds their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota import session
from frota.llm import byte_bpe, decontamination, language, near_duplicates, personal_data
from frota.llm.membership import split_by_membership
from frota.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a language: NULL texts and texts without a letter."""
    model = language.train(docs)
    if not model.languages:  # without labelled texts all are undetermined
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Repeated rows are kept once.  Rows without a doc_id stay as they are.
    """
    classes = (near_duplicates.near_duplicates(docs).groupBy("doc_id")
               .agg(F.bool_or(F.col("doc_id") == F.col("class_id")).alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint())
    touched = classes.where(~F.col("first") | (F.col("rows") > 1)).select("doc_id")
    likely, untouched = split_by_membership(docs, "doc_id", touched)
    kept = likely.join(classes.where("first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return untouched.unionByName(kept.select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, whole or slightly edited."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts the characters anew."""
    masked = personal_data.mask(docs, personal_data.train(docs))
    text = F.when(F.col("row.text").isNotNull(), F.col("masked"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return masked.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds `ids`, and `exact`: whether the ids decode to the text again; they replace columns of these names."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs.drop("ids", "exact"), ranks).select("row.*", "ids", "exact")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each is written below the shared folder and read again."""
    folder = session.new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
