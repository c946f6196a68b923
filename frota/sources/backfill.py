"""Fills gaps in the production feed with records of the development collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions.times import parse_time_lenient
from frota.schemas import RAW_COLUMNS
from frota.sources.landing import csv_scan


def _captured_minute() -> Column:
    return F.date_trunc("minute", parse_time_lenient(F.col("timestamp_captura")))


def outages(landed: DataFrame) -> DataFrame:
    """Stretches of clock minutes without a capture: `inicio`, `fim` (the next minute with one) and `minutos`.

    Minutes are compared within their date; only the first minute of each date
    is ordered over the whole history.
    """
    minutes = (landed.select(_captured_minute().alias("minuto")).where(F.col("minuto").isNotNull()).distinct()
               .withColumn("dia", F.to_date("minuto")))
    dates = minutes.groupBy("dia").agg(F.min("minuto").alias("primeiro"))
    following = dates.select("dia", F.lead("primeiro").over(Window.orderBy("dia")).alias("dia_seguinte"))
    after = F.coalesce(F.lead("minuto").over(Window.partitionBy("dia").orderBy("minuto")), F.col("dia_seguinte"))
    start = F.col("minuto") + F.make_dt_interval(mins=F.lit(1))
    return (minutes.join(following, "dia").select(start.alias("inicio"), after.alias("fim")).where(F.col("fim") > F.col("inicio"))
            .withColumn("minutos", ((F.unix_seconds("fim") - F.unix_seconds("inicio")) / 60).cast("long")))


def recovered_pings(gaps: DataFrame, files: DataFrame) -> DataFrame:
    """Complete, well-typed landing records captured in an outage: the raw columns, `arquivo` and the outage's `inicio`."""
    missing = gaps.select("inicio", F.explode(F.sequence(
        "inicio", F.col("fim") - F.make_dt_interval(mins=F.lit(1)), F.make_dt_interval(mins=F.lit(1)))).alias("minuto"))
    records = csv_scan(files, short_rows=False).drop("linha").withColumnRenamed("linha_onibus", "linha")
    return (records.withColumn("minuto", _captured_minute()).join(missing, "minuto")
            .select(*RAW_COLUMNS, "arquivo", "inicio"))


def outage_report(gaps: DataFrame, recovered: DataFrame) -> DataFrame:
    """Each outage with the records that fill it and their vehicles."""
    filled = recovered.groupBy("inicio").agg(
        F.count(F.lit(1)).alias("recuperados"), F.count_distinct(F.trim("codigo")).alias("veiculos"))
    return gaps.join(filled, "inicio", "left").fillna(0, ["recuperados", "veiculos"])
