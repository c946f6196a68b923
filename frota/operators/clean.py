"""Bronze and clean (silver) layers over raw pings.

Both are narrow transformations: filters and projections that Catalyst pushes
into the Parquet scan and fuses into one codegen stage, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions import keys, labels
from frota.functions.measures import round_half_away
from frota.functions.times import fail_unparsed, parse_time_lenient
from frota.schemas import CLEAN_COLUMNS


def _trim(col: str) -> Column:
    """Strip leading and trailing U+0020 only (tabs and other spaces stay)."""
    return F.btrim(F.col(col), F.lit(" "))


def bronze_typed(raw: DataFrame) -> DataFrame:
    """Typed raw pings: rows without event-time text dropped, times parsed leniently.

    Text columns are left as stored; both times parse ``yyyy-MM-dd HH:mm:ss``
    as UTC and unreadable text becomes NULL instead of failing.
    """
    event_text = F.col("dataHora")
    return raw.filter(event_text.isNotNull() & (event_text != "")).select(
        "codigo", "placa", "linha", "latitude", "longitude",
        parse_time_lenient(event_text).alias("dataHora"),
        "velocidade", "id_migracao_trajeto", "sentido", "trajeto", "hodometro",
        "direcao", "ignicao",
        F.col("capacidadePeVeiculo").cast("long").alias("capacidade_pe"),
        F.col("capacidadeSentadoVeiculo").cast("long").alias("capacidade_sentado"),
        parse_time_lenient(F.col("timestamp_captura")).alias("timestamp_captura"),
    )


REQUIRED_FIELDS = ["codigo", "placa", "latitude", "longitude", "dataHora"]


def required_present() -> Column:
    cond = None
    for c in REQUIRED_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def coordinates_valid() -> Column:
    """Raw (unrounded) latitude within ±90 and longitude within ±180; NULL or NaN is invalid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def velocity_valid() -> Column:
    """Raw (unrounded) speed within 0 to 150 km/h; NULL or NaN is invalid."""
    v = F.col("velocidade")
    return F.coalesce(v.between(0, 150) & ~F.isnan(v), F.lit(False))


def clean_pings(raw: DataFrame, keep: Sequence[str] = (), by_date: bool = False) -> DataFrame:
    """Validated, normalised and keyed pings (the silver layer), with the raw columns named in ``keep`` at the end.

    Keeps rows with vehicle, plate, position and event time present, valid raw
    coordinates and a raw speed within 0-150.  Every kept row stays, repeats
    included.  A non-NULL time text that does not parse fails the query.

    With ``by_date`` the rows of a date meet in few tasks, ready to be stored
    by ``data_gps``; a date that is too large is split.  The rows move before
    their key and all else that follows from other columns is added, which
    makes them a third smaller.
    """
    parsed = raw.filter(required_present()).select(
        "*",
        parse_time_lenient(F.col("dataHora")).alias("_evento"),
        parse_time_lenient(F.col("timestamp_captura")).alias("_captura"),
    )
    event = fail_unparsed(F.col("dataHora"), F.col("_evento"), "dataHora")
    capture = fail_unparsed(F.col("timestamp_captura"), F.col("_captura"), "timestamp_captura")
    typed = parsed.select(
        _trim("codigo").alias("codigo_veiculo"),
        F.upper(_trim("placa")).alias("placa_veiculo"),
        _trim("linha").alias("linha_brt"),
        round_half_away(F.col("latitude"), 6).alias("latitude"),
        round_half_away(F.col("longitude"), 6).alias("longitude"),
        event.alias("data_hora_gps"),
        capture.alias("data_hora_captura"),
        round_half_away(F.col("velocidade"), 2).alias("velocidade_kmh"),
        F.col("hodometro").alias("hodometro_km"),
        labels.direction_label(F.col("sentido")).alias("sentido_trajeto"),
        labels.ignition_label(F.col("ignicao")).alias("status_ignicao"),
        _trim("trajeto").alias("descricao_trajeto"),
        _trim("direcao").alias("direcao_veiculo"),
        F.col("capacidadePeVeiculo").cast("long").alias("capacidade_pe"),
        F.col("capacidadeSentadoVeiculo").cast("long").alias("capacidade_sentado"),
        _trim("id_migracao_trajeto").alias("id_migracao_trajeto"),
        coordinates_valid().alias("is_valid_coordinates"),
        velocity_valid().alias("is_valid_velocity"),
        *keep,
    )
    kept = (typed.filter(F.col("is_valid_coordinates") & F.col("is_valid_velocity"))
            .drop("is_valid_coordinates", "is_valid_velocity").withColumn("data_gps", F.to_date("data_hora_gps")))
    if by_date:
        kept = kept.hint("rebalance", "data_gps")
    return kept.withColumn("capacidade_total", F.col("capacidade_pe") + F.col("capacidade_sentado")).select(
        *CLEAN_COLUMNS[:17],
        "data_gps",
        F.hour("data_hora_gps").cast("long").alias("hora_gps"),
        F.dayofweek("data_hora_gps").cast("long").alias("dia_semana"),
        F.lit(True).alias("is_valid_coordinates"), F.lit(True).alias("is_valid_velocity"),
        ping_key().alias("id_registro"),
        *keep,
    )


def ping_key() -> Column:
    """Row key of a clean ping: equal exactly when vehicle, event time, rounded
    position and speed, and capture time are equal (NULL equal to NULL)."""
    return keys.surrogate_key(
        ("codigo_veiculo", "string"), ("data_hora_gps", "timestamp"),
        ("latitude", "double"), ("longitude", "double"),
        ("velocidade_kmh", "double"), ("data_hora_captura", "timestamp"),
    )


REJECT_MISSING = "campo_obrigatorio"
REJECT_COORDINATES = "coordenada_invalida"
REJECT_VELOCITY = "velocidade_invalida"


def clean_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the clean layer drops, each with the first rule it breaks.

    Together with ``clean_pings`` this partitions the raw rows exactly.
    """
    reason = (F.when(~required_present(), F.lit(REJECT_MISSING))
              .when(~coordinates_valid(), F.lit(REJECT_COORDINATES))
              .when(~velocity_valid(), F.lit(REJECT_VELOCITY)))
    return (raw.select("arquivo", "codigo", "placa", "dataHora", "latitude", "longitude",
                       "velocidade", reason.alias("motivo"))
            .filter(F.col("motivo").isNotNull()))


def dedupe_clean_pings(clean: DataFrame) -> DataFrame:
    """One clean ping per ``id_registro``.

    ``dropDuplicates`` keeps one whole row per key; the shuffle is on the key
    hash, which spreads even a hot vehicle's rows, and partial deduplication
    runs before it.
    """
    return clean.dropDuplicates(["id_registro"]).select(
        "id_registro", "codigo_veiculo", "placa_veiculo", "linha_brt", "data_hora_gps",
        "data_hora_captura", "latitude", "longitude", "velocidade_kmh", "status_ignicao",
    )
