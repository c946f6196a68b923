"""Reference SQL (DuckDB dialect) for the clean layer, the eight marts and the
line reports, over a view named ``landed_pings``.

Tests run these statements in DuckDB over the same Parquet tables and compare
the results with the Spark jobs.  Rounding, key rendering and minute
differences are written to mean the same thing in both engines.
"""

# Clean pings: required fields, valid raw coordinates and speed, normalised text,
# rounded position and speed, calendar fields and the injective row key.
# Rounding is half away from zero of the scaled value, as DuckDB's round does.
CLEAN_PINGS_SQL = """
WITH base AS (
    SELECT * FROM landed_pings
    WHERE codigo IS NOT NULL AND placa IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND dataHora IS NOT NULL
), typed AS (
    SELECT
        trim(codigo, ' ') AS codigo_veiculo,
        upper(trim(placa, ' ')) AS placa_veiculo,
        trim(linha, ' ') AS linha_brt,
        round(latitude * 1000000.0) / 1000000.0 AS latitude,
        round(longitude * 1000000.0) / 1000000.0 AS longitude,
        strptime(dataHora, '%Y-%m-%d %H:%M:%S') AS data_hora_gps,
        strptime(timestamp_captura, '%Y-%m-%d %H:%M:%S') AS data_hora_captura,
        round(velocidade * 100.0) / 100.0 AS velocidade_kmh,
        hodometro AS hodometro_km,
        CASE upper(trim(sentido, ' ')) WHEN 'I' THEN 'IDA' WHEN 'V' THEN 'VOLTA'
             WHEN 'C' THEN 'CIRCULAR' ELSE 'DESCONHECIDO' END AS sentido_trajeto,
        CASE upper(trim(ignicao, ' ')) WHEN 'L' THEN 'LIGADO' WHEN 'D' THEN 'DESLIGADO'
             ELSE 'DESCONHECIDO' END AS status_ignicao,
        trim(trajeto, ' ') AS descricao_trajeto,
        trim(direcao, ' ') AS direcao_veiculo,
        CAST(capacidadePeVeiculo AS BIGINT) AS capacidade_pe,
        CAST(capacidadeSentadoVeiculo AS BIGINT) AS capacidade_sentado,
        CAST(capacidadePeVeiculo AS BIGINT) + CAST(capacidadeSentadoVeiculo AS BIGINT) AS capacidade_total,
        trim(id_migracao_trajeto, ' ') AS id_migracao_trajeto,
        coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS is_valid_coordinates,
        coalesce(velocidade BETWEEN 0 AND 150 AND NOT isnan(velocidade), false) AS is_valid_velocity
    FROM base
)
SELECT
    codigo_veiculo, placa_veiculo, linha_brt, latitude, longitude, data_hora_gps,
    data_hora_captura, velocidade_kmh, hodometro_km, sentido_trajeto, status_ignicao,
    descricao_trajeto, direcao_veiculo, capacidade_pe, capacidade_sentado, capacidade_total,
    id_migracao_trajeto,
    CAST(data_hora_gps AS DATE) AS data_gps,
    CAST(hour(data_hora_gps) AS BIGINT) AS hora_gps,
    CAST(dayofweek(data_hora_gps) + 1 AS BIGINT) AS dia_semana,
    is_valid_coordinates, is_valid_velocity,
    md5(concat_ws('|',
        coalesce(CAST(length(codigo_veiculo) AS VARCHAR) || ':' || codigo_veiculo, '~'),
        coalesce(CAST(epoch_us(data_hora_gps) AS VARCHAR), '~'),
        coalesce(CAST(CAST(floor(latitude * 1000000.0 + 0.5) AS BIGINT) AS VARCHAR), '~'),
        coalesce(CAST(CAST(floor(longitude * 1000000.0 + 0.5) AS BIGINT) AS VARCHAR), '~'),
        coalesce(CAST(CAST(floor(velocidade_kmh * 1000000.0 + 0.5) AS BIGINT) AS VARCHAR), '~'),
        coalesce(CAST(epoch_us(data_hora_captura) AS VARCHAR), '~'))) AS id_registro
FROM typed
WHERE is_valid_coordinates AND is_valid_velocity
"""


def with_clean(body: str) -> str:
    """Prefix a statement over ``clean_pings`` with the clean-layer CTE."""
    return f"WITH clean_pings AS ({CLEAN_PINGS_SQL})\n{body}"


TRIPS_COMPACT_BODY = """
SELECT
    md5(codigo_veiculo || linha_brt || strftime(data_gps, '%Y-%m-%d') || CAST(hora_gps AS VARCHAR)) AS id_viagem,
    codigo_veiculo, linha_brt, data_gps AS data_viagem, hora_gps AS hora_viagem,
    count(*) AS total_registros, avg(velocidade_kmh) AS velocidade_media,
    min(data_hora_gps) AS inicio_viagem, max(data_hora_gps) AS fim_viagem,
    date_sub('minute', min(data_hora_gps), max(data_hora_gps)) AS duracao_minutos
FROM clean_pings
GROUP BY codigo_veiculo, linha_brt, data_gps, hora_gps
"""

LINES_COMPACT_BODY = """
SELECT
    md5(linha_brt) AS id_linha, linha_brt AS codigo_linha,
    count(DISTINCT codigo_veiculo) AS total_veiculos, count(*) AS total_viagens,
    avg(velocidade_kmh) AS velocidade_media,
    min(data_hora_gps) AS primeira_viagem, max(data_hora_gps) AS ultima_viagem
FROM clean_pings
WHERE linha_brt IS NOT NULL AND linha_brt <> ''
GROUP BY linha_brt
"""

TRIPS_COMPACT_SQL = with_clean(TRIPS_COMPACT_BODY)
LINES_COMPACT_SQL = with_clean(LINES_COMPACT_BODY)

VEHICLES_COMPACT_SQL = with_clean("""
SELECT
    md5(codigo_veiculo) AS id_veiculo, codigo_veiculo, max(placa_veiculo) AS placa_veiculo,
    count(DISTINCT data_gps) AS dias_ativos, count(*) AS total_registros,
    avg(velocidade_kmh) AS velocidade_media,
    CASE WHEN count(DISTINCT data_gps) >= 5 THEN 'ALTA_ATIVIDADE'
         WHEN count(DISTINCT data_gps) >= 2 THEN 'MEDIA_ATIVIDADE'
         ELSE 'BAIXA_ATIVIDADE' END AS classificacao_atividade
FROM clean_pings
WHERE codigo_veiculo IS NOT NULL
GROUP BY codigo_veiculo
""")

HOURLY_COMPACT_SQL = with_clean("""
SELECT
    data_gps, hora_gps,
    count(DISTINCT codigo_veiculo) AS veiculos_ativos, count(DISTINCT linha_brt) AS linhas_ativas,
    count(*) AS total_registros, avg(velocidade_kmh) AS velocidade_media,
    min(velocidade_kmh) AS velocidade_minima, max(velocidade_kmh) AS velocidade_maxima,
    stddev_samp(velocidade_kmh) AS velocidade_desvio_padrao,
    count(*) FILTER (WHERE velocidade_kmh = 0) AS veiculos_parados
FROM clean_pings
GROUP BY data_gps, hora_gps
""")

LINE_REPORT_SQL = with_clean(f"""
, lines AS ({LINES_COMPACT_BODY}),
trips AS ({TRIPS_COMPACT_BODY}),
line_cents AS (
    SELECT linha_brt, sum(CAST(round(velocidade_kmh * 100.0) AS BIGINT)) AS cents, count(*) AS n
    FROM clean_pings WHERE linha_brt IS NOT NULL AND linha_brt <> '' GROUP BY linha_brt
)
SELECT
    l.codigo_linha, l.total_veiculos, l.total_viagens,
    round(CAST(c.cents AS DOUBLE) / c.n) / 100.0 AS vel_media_linha,
    count(DISTINCT t.id_viagem) AS viagens_detalhadas,
    round(avg(t.velocidade_media) * 100.0) / 100.0 AS vel_media_viagens
FROM lines l
JOIN line_cents c ON c.linha_brt = l.codigo_linha
LEFT JOIN trips t ON l.codigo_linha = t.linha_brt
GROUP BY l.codigo_linha, l.total_veiculos, l.total_viagens, c.cents, c.n
ORDER BY l.total_viagens DESC, l.codigo_linha
LIMIT 10
""")

LINES_WITH_TRIPS_SQL = with_clean(f"""
, lines AS ({LINES_COMPACT_BODY}),
trips AS ({TRIPS_COMPACT_BODY})
SELECT l.codigo_linha, l.total_veiculos, l.total_viagens, t.id_viagem, t.codigo_veiculo,
       t.data_viagem, t.hora_viagem, t.total_registros, t.velocidade_media
FROM lines l LEFT JOIN trips t ON l.codigo_linha = t.linha_brt
""")

# Rounded means over whole cents, rounded shares from the exact ratio.
_MEAN2 = "round(CAST(sum(CAST(round(velocidade_kmh * 100.0) AS BIGINT)) AS DOUBLE) / count(velocidade_kmh)) / 100.0"
_R2 = "round({x} * 100.0) / 100.0"


def _pct2(part: str, whole: str) -> str:
    return f"round({part} * 10000.0 / nullif({whole}, 0)) / 100.0"


def _skey(*parts: tuple[str, str]) -> str:
    rendered = []
    for col, kind in parts:
        if kind == "string":
            text = f"CAST(length({col}) AS VARCHAR) || ':' || {col}"
        elif kind == "timestamp":
            text = f"CAST(epoch_us({col}) AS VARCHAR)"
        elif kind == "double":
            text = f"CAST(CAST(floor({col} * 1000000.0 + 0.5) AS BIGINT) AS VARCHAR)"
        else:
            text = f"CAST({col} AS VARCHAR)"
        rendered.append(f"coalesce({text}, '~')")
    return f"md5(concat_ws('|', {', '.join(rendered)}))"


TRIPS_FULL_SQL = with_clean(f"""
, g AS (
    SELECT codigo_veiculo, placa_veiculo, linha_brt, sentido_trajeto, descricao_trajeto,
           data_gps, hora_gps, dia_semana,
           count(*) AS total_registros_gps,
           min(data_hora_gps) AS primeiro_registro, max(data_hora_gps) AS ultimo_registro,
           date_sub('minute', min(data_hora_gps), max(data_hora_gps)) AS duracao_minutos,
           min(latitude) AS latitude_min, max(latitude) AS latitude_max, avg(latitude) AS latitude_media,
           min(longitude) AS longitude_min, max(longitude) AS longitude_max, avg(longitude) AS longitude_media,
           avg(velocidade_kmh) AS velocidade_media, min(velocidade_kmh) AS velocidade_minima,
           max(velocidade_kmh) AS velocidade_maxima, stddev_samp(velocidade_kmh) AS velocidade_desvio_padrao,
           min(hodometro_km) AS hodometro_inicial, max(hodometro_km) AS hodometro_final,
           avg(capacidade_total) AS capacidade_media,
           count(*) FILTER (WHERE status_ignicao = 'LIGADO') AS registros_ignicao_ligada,
           count(*) FILTER (WHERE status_ignicao = 'DESLIGADO') AS registros_ignicao_desligada,
           min(data_hora_captura) AS primeira_captura, max(data_hora_captura) AS ultima_captura
    FROM clean_pings
    GROUP BY ALL
)
SELECT
    {_skey(('codigo_veiculo', 'string'), ('linha_brt', 'string'), ('data_gps', 'date'), ('hora_gps', 'long'), ('sentido_trajeto', 'string'))} AS id_viagem,
    codigo_veiculo, placa_veiculo, linha_brt, sentido_trajeto, descricao_trajeto,
    data_gps AS data_viagem, hora_gps AS hora_viagem, dia_semana,
    CASE WHEN dia_semana IN (1, 7) THEN 'FIM_DE_SEMANA' ELSE 'DIA_UTIL' END AS tipo_dia,
    total_registros_gps, primeiro_registro, ultimo_registro, duracao_minutos,
    latitude_min, latitude_max, latitude_media, longitude_min, longitude_max, longitude_media,
    velocidade_media, velocidade_minima, velocidade_maxima, velocidade_desvio_padrao,
    hodometro_inicial, hodometro_final, hodometro_final - hodometro_inicial AS distancia_percorrida_km,
    capacidade_media, registros_ignicao_ligada, registros_ignicao_desligada,
    registros_ignicao_ligada / total_registros_gps * 100 AS percentual_tempo_ligado,
    primeira_captura, ultima_captura,
    CASE WHEN duracao_minutos > 0 THEN (hodometro_final - hodometro_inicial) / duracao_minutos * 60 ELSE 0 END
        AS velocidade_media_calculada,
    CASE WHEN duracao_minutos <= 4 THEN 'MUITO_CURTA' WHEN duracao_minutos <= 15 THEN 'CURTA'
         WHEN duracao_minutos <= 30 THEN 'MEDIA' WHEN duracao_minutos <= 60 THEN 'LONGA'
         ELSE 'MUITO_LONGA' END AS classificacao_duracao
FROM g
WHERE total_registros_gps >= 2 AND duracao_minutos >= 1
""")

LINES_FULL_SQL = with_clean(f"""
, g AS (
    SELECT linha_brt,
           count(DISTINCT codigo_veiculo) AS total_veiculos,
           count(DISTINCT placa_veiculo) AS total_placas_unicas,
           count(DISTINCT descricao_trajeto) AS total_trajetos_distintos,
           count(*) AS total_registros,
           {_MEAN2} AS velocidade_media_kmh,
           {_R2.format(x='max(velocidade_kmh)')} AS velocidade_maxima_kmh,
           CAST(round(CAST(sum(capacidade_total) AS DOUBLE) / count(capacidade_total)) AS DOUBLE) AS capacidade_media,
           min(capacidade_total) AS capacidade_minima, max(capacidade_total) AS capacidade_maxima,
           min(data_gps) AS primeira_data_registro, max(data_gps) AS ultima_data_registro,
           coalesce(list_slice(list_sort(list_distinct(list(descricao_trajeto))), 1, 10), []) AS trajetos_operados
    FROM clean_pings WHERE linha_brt IS NOT NULL
    GROUP BY linha_brt
)
SELECT {_skey(('linha_brt', 'string'))} AS id_linha, linha_brt AS codigo_linha,
       total_veiculos, total_placas_unicas, total_trajetos_distintos, total_registros,
       velocidade_media_kmh, velocidade_maxima_kmh, capacidade_media, capacidade_minima, capacidade_maxima,
       primeira_data_registro, ultima_data_registro,
       CAST(date_diff('day', primeira_data_registro, ultima_data_registro) AS BIGINT) AS dias_operacao,
       CASE WHEN total_veiculos >= 50 THEN 'ALTA_DEMANDA' WHEN total_veiculos >= 20 THEN 'MEDIA_DEMANDA'
            ELSE 'BAIXA_DEMANDA' END AS classificacao_demanda,
       trajetos_operados
FROM g
ORDER BY total_veiculos DESC, codigo_linha
""")

VEHICLES_FULL_SQL = with_clean(f"""
, g AS (
    SELECT codigo_veiculo, placa_veiculo,
           count(DISTINCT linha_brt) AS total_linhas_operadas,
           coalesce(list_sort(list_distinct(list(linha_brt))), []) AS linhas_operadas,
           count(*) AS total_registros, count(DISTINCT data_gps) AS dias_ativos,
           {_MEAN2} AS velocidade_media_kmh,
           {_R2.format(x='min(velocidade_kmh)')} AS velocidade_minima_kmh,
           {_R2.format(x='max(velocidade_kmh)')} AS velocidade_maxima_kmh,
           {_R2.format(x='stddev_samp(velocidade_kmh)')} AS velocidade_desvio_padrao_kmh,
           max(hodometro_km) - min(hodometro_km) AS dist,
           max(capacidade_total) AS capacidade_maxima,
           CAST(round(CAST(sum(capacidade_total) AS DOUBLE) / count(capacidade_total)) AS DOUBLE) AS capacidade_media,
           min(data_gps) AS primeira_data_registro, max(data_gps) AS ultima_data_registro,
           count(*) FILTER (WHERE status_ignicao = 'LIGADO') AS registros_ligado,
           count(*) FILTER (WHERE status_ignicao = 'DESLIGADO') AS registros_desligado
    FROM clean_pings WHERE codigo_veiculo IS NOT NULL
    GROUP BY codigo_veiculo, placa_veiculo
)
SELECT {_skey(('codigo_veiculo', 'string'))} AS id_veiculo, codigo_veiculo, placa_veiculo,
       total_linhas_operadas, linhas_operadas, total_registros, dias_ativos,
       velocidade_media_kmh, velocidade_minima_kmh, velocidade_maxima_kmh, velocidade_desvio_padrao_kmh,
       {_R2.format(x='dist')} AS distancia_total_km,
       {_R2.format(x='CASE WHEN dias_ativos > 0 THEN dist / dias_ativos ELSE 0 END')} AS distancia_media_diaria_km,
       capacidade_maxima, capacidade_media, primeira_data_registro, ultima_data_registro,
       CAST(date_diff('day', primeira_data_registro, ultima_data_registro) AS BIGINT) AS dias_operacao_span,
       registros_ligado, registros_desligado,
       {_pct2('registros_ligado', 'total_registros')} AS percentual_tempo_ligado,
       CASE WHEN dias_ativos >= 20 THEN 'ALTA_ATIVIDADE' WHEN dias_ativos >= 10 THEN 'MEDIA_ATIVIDADE'
            ELSE 'BAIXA_ATIVIDADE' END AS classificacao_atividade,
       CASE WHEN dist >= 500 THEN 'ALTO_USO' WHEN dist >= 100 AND dist <= 499 THEN 'MEDIO_USO'
            ELSE 'BAIXO_USO' END AS classificacao_uso
FROM g
ORDER BY dist DESC NULLS LAST
""")

HOURLY_FULL_SQL = with_clean(f"""
, g AS (
    SELECT data_gps, hora_gps, dia_semana,
           count(*) AS total_registros_gps,
           count(DISTINCT codigo_veiculo) AS total_veiculos_ativos,
           count(DISTINCT linha_brt) AS total_linhas_ativas,
           {_MEAN2} AS velocidade_media_kmh,
           {_R2.format(x='min(velocidade_kmh)')} AS velocidade_minima_kmh,
           {_R2.format(x='max(velocidade_kmh)')} AS velocidade_maxima_kmh,
           {_R2.format(x='stddev_samp(velocidade_kmh)')} AS velocidade_desvio_padrao,
           count(*) FILTER (WHERE velocidade_kmh = 0) AS veiculos_parados,
           count(*) FILTER (WHERE velocidade_kmh BETWEEN 0.1 AND 20) AS veiculos_lento,
           count(*) FILTER (WHERE velocidade_kmh BETWEEN 20.1 AND 50) AS veiculos_moderado,
           count(*) FILTER (WHERE velocidade_kmh > 50) AS veiculos_rapido,
           count(*) FILTER (WHERE status_ignicao = 'LIGADO') AS veiculos_ligados,
           count(*) FILTER (WHERE status_ignicao = 'DESLIGADO') AS veiculos_desligados,
           CAST(sum(DISTINCT capacidade_total) AS BIGINT) AS capacidade_total_frota
    FROM clean_pings
    GROUP BY data_gps, hora_gps, dia_semana
)
SELECT {_skey(('data_gps', 'date'), ('hora_gps', 'long'))} AS id_metrica_hora,
       data_gps AS data_analise, hora_gps AS hora_analise, dia_semana,
       CASE WHEN dia_semana IN (1, 7) THEN 'FIM_DE_SEMANA' ELSE 'DIA_UTIL' END AS tipo_dia,
       CASE WHEN hora_gps BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hora_gps BETWEEN 10 AND 16 THEN 'FORA_PICO'
            WHEN hora_gps BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hora_gps BETWEEN 21 AND 23 THEN 'NOITE'
            ELSE 'MADRUGADA' END AS periodo_dia,
       total_registros_gps, total_veiculos_ativos, total_linhas_ativas,
       velocidade_media_kmh, velocidade_minima_kmh, velocidade_maxima_kmh, velocidade_desvio_padrao,
       veiculos_parados, veiculos_lento, veiculos_moderado, veiculos_rapido,
       {_pct2('veiculos_parados', 'total_veiculos_ativos')} AS pct_parados,
       {_pct2('veiculos_lento', 'total_veiculos_ativos')} AS pct_lento,
       {_pct2('veiculos_moderado', 'total_veiculos_ativos')} AS pct_moderado,
       {_pct2('veiculos_rapido', 'total_veiculos_ativos')} AS pct_rapido,
       veiculos_ligados, veiculos_desligados,
       {_pct2('veiculos_ligados', 'total_veiculos_ativos')} AS pct_ligados,
       capacidade_total_frota
FROM g
""")
