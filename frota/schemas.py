"""Fixed schemas of the feed record, the raw ping and the clean ping."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 keys of one feed record, in feed order.
RECORD_KEYS = [
    "codigo", "placa", "linha", "latitude", "longitude", "dataHora", "velocidade",
    "id_migracao_trajeto", "sentido", "trajeto", "hodometro", "direcao", "ignicao",
    "capacidadePeVeiculo", "capacidadeSentadoVeiculo",
]

DOUBLE_KEYS = ["latitude", "longitude", "velocidade", "hodometro"]
LONG_KEYS = ["capacidadePeVeiculo", "capacidadeSentadoVeiculo"]

# The 16 columns of a raw ping, in landing-file order.
RAW_COLUMNS = RECORD_KEYS + ["timestamp_captura"]

_RAW_TYPES = {k: T.DoubleType() for k in DOUBLE_KEYS} | {k: T.LongType() for k in LONG_KEYS}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, _RAW_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

# Landed pings carry the landing file and its modification time after the record.
LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("arquivo", T.StringType(), True),
       T.StructField("modificado_em", T.TimestampType(), True)]
)

# Text format of event and capture times everywhere in the feed.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CLEAN_COLUMNS = [
    "codigo_veiculo", "placa_veiculo", "linha_brt", "latitude", "longitude",
    "data_hora_gps", "data_hora_captura", "velocidade_kmh", "hodometro_km",
    "sentido_trajeto", "status_ignicao", "descricao_trajeto", "direcao_veiculo",
    "capacidade_pe", "capacidade_sentado", "capacidade_total", "id_migracao_trajeto",
    "data_gps", "hora_gps", "dia_semana", "is_valid_coordinates", "is_valid_velocity",
    "id_registro",
]
