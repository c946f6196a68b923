"""Jobs over stored tables: each takes a session and the folder that holds `<name>.parquet`.

The tokenizer jobs read their vocabulary from the folder `tokenizers`, by
default the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm import (
    byte_bpe,
    decontamination,
    embedding_duplicates,
    language,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    ngrams,
    personal_data,
    secrets,
    token_counts,
    toxicity,
    whitening,
)
from frota.sources.tables import read_table


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(spark, _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))
    done = byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    return done.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a context of 4,096 tokens."""
    model = token_counts.read_model(spark, _vocabulary(tokenizers, "piece_bpe_32k.model"))
    done = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model, keep=["doc_id"])
    return done.select("row.doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    done = language.identify(docs, language.train(docs), keep=["doc_id"])
    return done.select("row.doc_id", ngrams.held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    done = toxicity.score(docs, model, keep=["doc_id"])
    return done.select("row.doc_id", ngrams.held_out(F.col("row.doc_id")).alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its class of near duplicates and the number of documents it is similar to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that stands in a document, with its number of edits there."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "item_id", "edits")


def _span_digests(found: DataFrame, kinds: Sequence[str], plain: Column, names: Sequence[str]) -> DataFrame:
    """Counts per kind and a digest of the spans that fixed rules find, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(name) for kind, name in zip(kinds, names)]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, by a span classifier that learns from all documents."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find(docs, personal_data.train(docs), keep=["doc_id"]).select("row.doc_id", "spans")
    return _span_digests(found, personal_data.KINDS, F.filter("spans", lambda s: s["plain"]),
                         ["n_email", "n_ip", "n_card", "n_phone"])


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among embeddings of a label, and the one vector to keep of each linked group."""
    return embedding_duplicates.near_duplicates(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in each document."""
    return _span_digests(secrets.find(read_table(spark, data_dir, "documents")), secrets.KINDS[:3],
                         F.filter("spans", lambda s: s["kind"] != "random"), ["n_assign", "n_access", "n_hex"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.find(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of each embedding, fitted on the different vectors.

    A deviation beyond 64 bits is NULL here; whitening.whiten gives it in full.
    """
    done = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return done.select("row.vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical_search.rank(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies") + F.col("part")).alias("taken"), "copies", "part")
