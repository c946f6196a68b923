"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """What a stream reads a whole table from, be it a file or a folder of files.

    Spark streams take a single file only as the match of a pattern; this one
    matches nothing else.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pings read from landing files: the 16 record columns, then ``arquivo``
    (landing file) and ``modificado_em`` (its modification time)."""
    return read_table(spark, data_dir, "landed_pings")


def feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feed responses: ``payload_id``, ``fonte``, ``capturado_em``, ``recebido_em``, ``corpo``."""
    return read_table(spark, data_dir, "feed_payloads")


def landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landing files as rows: ``arquivo``, ``modificado_em``, ``tamanho_bytes``, ``conteudo``."""
    return read_table(spark, data_dir, "landing_csv")


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared data checks: ``regra_id``, ``camada``, ``coluna``, ``tipo``, ``valores``,
    ``minimo``, ``maximo``, ``severidade``."""
    return read_table(spark, data_dir, "check_rules")
