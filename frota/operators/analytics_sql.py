"""Reference SQL (DuckDB dialect) for the raw-layer views, the operational
reports and the layer checks, over views named after the stored tables.

Tests run these in DuckDB and compare them with the Spark jobs.
"""

from frota.operators.marts_sql import (
    CLEAN_PINGS_SQL, TRIPS_FULL_SQL, VEHICLES_FULL_SQL, with_clean,
)
from frota.schemas import LANDED_SCHEMA

_FMT = "'%Y-%m-%d %H:%M:%S'"

BRONZE_TYPED_SQL = f"""
SELECT codigo, placa, linha, latitude, longitude, try_strptime(dataHora, {_FMT}) AS dataHora, velocidade,
       id_migracao_trajeto, sentido, trajeto, hodometro, direcao, ignicao,
       CAST(capacidadePeVeiculo AS BIGINT) AS capacidade_pe,
       CAST(capacidadeSentadoVeiculo AS BIGINT) AS capacidade_sentado,
       try_strptime(timestamp_captura, {_FMT}) AS timestamp_captura
FROM landed_pings
WHERE dataHora IS NOT NULL AND dataHora <> ''
"""

CLEAN_REJECTS_SQL = """
SELECT * FROM (
    SELECT arquivo, codigo, placa, dataHora, latitude, longitude, velocidade,
           CASE WHEN codigo IS NULL OR placa IS NULL OR latitude IS NULL OR longitude IS NULL
                     OR dataHora IS NULL THEN 'campo_obrigatorio'
                WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
                     THEN 'coordenada_invalida'
                WHEN NOT coalesce(velocidade BETWEEN 0 AND 150 AND NOT isnan(velocidade), false)
                     THEN 'velocidade_invalida' END AS motivo
    FROM landed_pings
) WHERE motivo IS NOT NULL
"""

CHECK_GEOFENCE_SQL = with_clean("""
SELECT latitude, longitude, count(*) AS invalid_count
FROM clean_pings
WHERE NOT (latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1)
GROUP BY latitude, longitude
""")

LOAD_SUMMARY_SQL = f"""
WITH t AS (SELECT arquivo, try_strptime(timestamp_captura, {_FMT}) AS cap FROM landed_pings),
g AS (SELECT arquivo, min(cap) AS inicio, max(cap) AS fim, count(*) AS registros FROM t GROUP BY arquivo)
SELECT arquivo, inicio, fim, date_diff('second', inicio, fim) AS segundos, registros,
       CASE WHEN date_diff('second', inicio, fim) > 0 THEN registros / date_diff('second', inicio, fim)
            ELSE 0.0 END AS registros_por_segundo
FROM g
"""

CAPTURE_LAG_REPORT_SQL = f"""
WITH t AS (
    SELECT arquivo, try_strptime(dataHora, {_FMT}) AS ev, try_strptime(timestamp_captura, {_FMT}) AS cap
    FROM landed_pings
), u AS (
    SELECT *, ev IS NOT NULL AND cap IS NOT NULL AS ok, date_diff('second', ev, cap) AS lag FROM t
)
SELECT arquivo, count(*) AS registros,
       count(*) FILTER (WHERE ok) AS com_tempos,
       count(*) FILTER (WHERE ok AND lag > 600) AS atrasados,
       count(*) FILTER (WHERE ok AND lag < 0) AS adiantados,
       max(CASE WHEN ok THEN lag END) AS max_atraso_s,
       min(CASE WHEN ok THEN ev END) AS evento_mais_antigo
FROM u GROUP BY arquivo
"""

REPEATED_CAPTURES_SQL = with_clean("""
SELECT codigo_veiculo, data_hora_gps, latitude, longitude, velocidade_kmh,
       count(DISTINCT data_hora_captura) AS capturas, count(*) AS registros,
       min(data_hora_captura) AS primeira_captura, max(data_hora_captura) AS ultima_captura
FROM clean_pings
GROUP BY codigo_veiculo, data_hora_gps, latitude, longitude, velocidade_kmh
HAVING count(DISTINCT data_hora_captura) > 1
""")

PLATE_CONFLICTS_SQL = with_clean("""
SELECT 'veiculo' AS tipo, codigo_veiculo AS chave, list_sort(list(DISTINCT placa_veiculo)) AS valores,
       count(*) AS registros
FROM clean_pings GROUP BY codigo_veiculo HAVING count(DISTINCT placa_veiculo) >= 2
UNION ALL
SELECT 'placa', placa_veiculo, list_sort(list(DISTINCT codigo_veiculo)), count(*)
FROM clean_pings GROUP BY placa_veiculo HAVING count(DISTINCT codigo_veiculo) >= 2
""")

TRAILING_WINDOW_SQL = with_clean("""
, fim AS (SELECT max(data_hora_gps) AS t FROM clean_pings)
SELECT id_registro, codigo_veiculo, linha_brt, data_hora_gps, latitude, longitude, velocidade_kmh, status_ignicao
FROM clean_pings, fim
WHERE data_hora_gps > fim.t - INTERVAL 10 MINUTE AND data_hora_gps <= fim.t
""")

HOURLY_LOCAL_TIME_SQL = with_clean("""
, l AS (
    SELECT (data_hora_gps AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo' AS t,
           codigo_veiculo, linha_brt, velocidade_kmh
    FROM clean_pings
)
SELECT CAST(t AS DATE) AS data_local, CAST(hour(t) AS BIGINT) AS hora_local,
       CASE WHEN hour(t) BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hour(t) BETWEEN 10 AND 16 THEN 'FORA_PICO'
            WHEN hour(t) BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hour(t) BETWEEN 21 AND 23 THEN 'NOITE'
            ELSE 'MADRUGADA' END AS periodo_dia,
       count(DISTINCT codigo_veiculo) AS veiculos_ativos, count(DISTINCT linha_brt) AS linhas_ativas,
       count(*) AS total_registros, avg(velocidade_kmh) AS velocidade_media
FROM l GROUP BY ALL
""")

LATEST_SNAPSHOT_SQL = """
SELECT * FROM landed_pings
WHERE arquivo = (SELECT arquivo FROM landed_pings ORDER BY modificado_em DESC, arquivo DESC LIMIT 1)
"""

VEHICLE_DAILY_ROLLUP_SQL = with_clean("""
SELECT data_gps, codigo_veiculo, placa_veiculo, linha_brt, descricao_trajeto,
       count(*) AS registros, sum(velocidade_kmh) AS soma_velocidade,
       min(velocidade_kmh) AS velocidade_minima, max(velocidade_kmh) AS velocidade_maxima,
       min(hodometro_km) AS hodometro_min, max(hodometro_km) AS hodometro_max,
       min(data_hora_gps) AS primeiro_evento, max(data_hora_gps) AS ultimo_evento,
       count(*) FILTER (WHERE status_ignicao = 'LIGADO') AS registros_ligado,
       count(*) FILTER (WHERE status_ignicao = 'DESLIGADO') AS registros_desligado
FROM clean_pings
GROUP BY data_gps, codigo_veiculo, placa_veiculo, linha_brt, descricao_trajeto
""")

LINE_HOURLY_METRICS_SQL = with_clean("""
SELECT data_gps, hora_gps, linha_brt, count(*) AS registros, count(DISTINCT codigo_veiculo) AS veiculos,
       avg(velocidade_kmh) AS velocidade_media, count(*) FILTER (WHERE velocidade_kmh = 0) AS parados
FROM clean_pings WHERE linha_brt IS NOT NULL
GROUP BY data_gps, hora_gps, linha_brt
""")

DAY_TYPE_PROFILE_SQL = with_clean("""
, t AS (SELECT CASE WHEN dia_semana IN (1, 7) THEN 'FIM_DE_SEMANA' ELSE 'DIA_UTIL' END AS tipo_dia,
               hora_gps, data_gps, velocidade_kmh FROM clean_pings)
SELECT tipo_dia, hora_gps,
       CASE WHEN hora_gps BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hora_gps BETWEEN 10 AND 16 THEN 'FORA_PICO'
            WHEN hora_gps BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hora_gps BETWEEN 21 AND 23 THEN 'NOITE'
            ELSE 'MADRUGADA' END AS periodo_dia,
       count(DISTINCT data_gps) AS dias, count(*) AS registros,
       count(*) / count(DISTINCT data_gps) AS registros_por_dia, avg(velocidade_kmh) AS velocidade_media
FROM t GROUP BY tipo_dia, hora_gps
""")

TRIP_DURATION_MIX_SQL = f"""
WITH trips AS ({TRIPS_FULL_SQL})
SELECT linha_brt, classificacao_duracao, count(*) AS viagens, avg(duracao_minutos) AS duracao_media,
       CAST(sum(total_registros_gps) AS BIGINT) AS registros
FROM trips GROUP BY linha_brt, classificacao_duracao
"""

FLEET_CLASS_SUMMARY_SQL = f"""
WITH vehicles AS ({VEHICLES_FULL_SQL})
SELECT classificacao_atividade, classificacao_uso, count(*) AS linhas,
       count(DISTINCT codigo_veiculo) AS veiculos, sum(distancia_total_km) AS distancia_total,
       CAST(sum(total_registros) AS BIGINT) AS registros
FROM vehicles GROUP BY classificacao_atividade, classificacao_uso
"""

SPEED_BAND_BY_LINE_SQL = with_clean("""
, g AS (
    SELECT linha_brt, count(*) AS registros,
           count(*) FILTER (WHERE velocidade_kmh = 0) AS parados,
           count(*) FILTER (WHERE velocidade_kmh BETWEEN 0.1 AND 20) AS lentos,
           count(*) FILTER (WHERE velocidade_kmh BETWEEN 20.1 AND 50) AS moderados,
           count(*) FILTER (WHERE velocidade_kmh > 50) AS rapidos
    FROM clean_pings WHERE linha_brt IS NOT NULL GROUP BY linha_brt
)
SELECT *, registros - parados - lentos - moderados - rapidos AS sem_faixa FROM g
""")

GEOFENCE_BY_LINE_SQL = with_clean("""
, g AS (
    SELECT linha_brt, count(*) AS registros,
           count(*) FILTER (WHERE NOT (latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1))
               AS fora
    FROM clean_pings GROUP BY linha_brt
)
SELECT linha_brt, registros, fora, fora / registros * 100.0 AS pct_fora FROM g
""")

DAILY_FLEET_SUMMARY_SQL = with_clean("""
, v AS (
    SELECT data_gps, codigo_veiculo, count(*) AS registros, max(hodometro_km) - min(hodometro_km) AS km
    FROM clean_pings GROUP BY data_gps, codigo_veiculo
), l AS (
    SELECT data_gps, count(DISTINCT linha_brt) AS linhas FROM clean_pings GROUP BY data_gps
)
SELECT v.data_gps, count(*) AS veiculos, any_value(l.linhas) AS linhas,
       CAST(sum(v.registros) AS BIGINT) AS registros, sum(v.km) AS km
FROM v JOIN l USING (data_gps) GROUP BY v.data_gps
""")

ROUTE_CHANGES_SQL = with_clean("""
SELECT codigo_veiculo, linha_brt, data_gps, hora_gps,
       list_sort(list(DISTINCT descricao_trajeto)) AS trajetos, count(*) AS registros,
       min(data_hora_gps) AS primeiro_evento, max(data_hora_gps) AS ultimo_evento
FROM clean_pings
WHERE descricao_trajeto IS NOT NULL
GROUP BY codigo_veiculo, linha_brt, data_gps, hora_gps
HAVING count(DISTINCT descricao_trajeto) > 1
""")

VEHICLE_STATE_HISTORY_SQL = f"""
WITH v AS (
    SELECT codigo, arquivo, modificado_em, try_strptime(dataHora, {_FMT}) AS ev
    FROM landed_pings WHERE codigo IS NOT NULL
), f AS (
    SELECT codigo, arquivo, modificado_em, max(ev) AS mx FROM v WHERE ev IS NOT NULL
    GROUP BY codigo, arquivo, modificado_em
), r AS (
    SELECT *, max(mx) OVER (PARTITION BY codigo ORDER BY modificado_em, arquivo
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM f
), ver AS (SELECT codigo, mx AS valido_de, arquivo FROM r WHERE prev IS NULL OR mx > prev)
SELECT codigo, valido_de, lead(valido_de) OVER (PARTITION BY codigo ORDER BY valido_de) AS valido_ate, arquivo
FROM ver
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS BIGINT) AS posicao, '{f.name}' AS coluna, '{f.dataType.simpleString()}' AS tipo, "
    f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulos, count(*) AS linhas, "
    f"CAST({len(LANDED_SCHEMA.fields)} AS BIGINT) AS colunas FROM landed_pings"
    for i, f in enumerate(LANDED_SCHEMA.fields, start=1)
)

VALIDATE_LAYERS_SQL = f"""
WITH clean_pings AS ({CLEAN_PINGS_SQL}),
counts AS (
    SELECT 'raw' AS camada, (SELECT count(*) FROM landed_pings) AS n
    UNION ALL SELECT 'clean', (SELECT count(*) FROM clean_pings)
)
SELECT r.regra_id, r.camada, CASE r.camada WHEN 'raw' THEN 'raw_pings' ELSE 'clean_pings' END AS tabela,
       CASE WHEN c.n >= CAST(r.minimo AS BIGINT) THEN 'PASS' ELSE 'FAIL' END AS status,
       c.n AS registros, CAST(r.minimo AS BIGINT) AS minimo_esperado, CAST(NULL AS VARCHAR) AS erro
FROM check_rules r JOIN counts c ON c.camada = r.camada
WHERE r.tipo = 'min_rows'
"""
