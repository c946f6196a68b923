"""Reference SQL (DuckDB dialect) for the service reports over clean pings.

Tests run these in DuckDB and compare them with the Spark jobs.
"""

from frota.operators.marts_sql import CLEAN_PINGS_SQL, with_clean

VEHICLE_RUNS_SQL = with_clean("""
, steps AS (
    SELECT *, CASE WHEN data_hora_gps - lag(data_hora_gps) OVER w > INTERVAL 600 SECOND THEN 1 ELSE 0 END AS quebra
    FROM clean_pings WINDOW w AS (PARTITION BY codigo_veiculo ORDER BY data_hora_gps)
), runs AS (
    SELECT *, sum(quebra) OVER (PARTITION BY codigo_veiculo ORDER BY data_hora_gps) AS corrida FROM steps
)
SELECT codigo_veiculo, min(data_hora_gps) AS inicio, max(data_hora_gps) AS fim,
       CAST(floor(epoch(max(data_hora_gps) - min(data_hora_gps)) / 60) AS BIGINT) AS duracao_minutos,
       count(*) AS registros,
       coalesce(list_sort(list(DISTINCT linha_brt) FILTER (linha_brt IS NOT NULL)), []) AS linhas,
       avg(velocidade_kmh) AS velocidade_media, max(hodometro_km) - min(hodometro_km) AS distancia_km
FROM runs GROUP BY codigo_veiculo, corrida
""")

LINE_BUNCHING_SQL = with_clean("""
, places AS (
    SELECT DISTINCT linha_brt, sentido_trajeto, data_gps, date_trunc('minute', data_hora_gps) AS minuto, codigo_veiculo,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM clean_pings WHERE linha_brt <> '' AND sentido_trajeto <> 'DESCONHECIDO'
), pairs AS (
    SELECT a.*, b.codigo_veiculo AS outro, 2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS km
    FROM places a JOIN places b USING (linha_brt, sentido_trajeto, minuto) WHERE a.codigo_veiculo < b.codigo_veiculo
)
SELECT linha_brt, sentido_trajeto, data_gps, codigo_veiculo AS veiculo_a, outro AS veiculo_b,
       count(DISTINCT minuto) AS minutos, min(minuto) AS primeiro_minuto, max(minuto) AS ultimo_minuto,
       min(km) AS distancia_minima_km
FROM pairs WHERE km <= 1 GROUP BY ALL
""")

SERVICE_SHORTFALLS_SQL = with_clean("""
, named AS (SELECT * FROM clean_pings WHERE linha_brt <> '')
, hours AS (
    SELECT d.linha_brt, d.data_gps, h.hora AS hora_gps, count(DISTINCT n.codigo_veiculo) AS veiculos
    FROM (SELECT DISTINCT linha_brt, data_gps FROM named) d
    CROSS JOIN (SELECT range AS hora FROM range(24)) h
    LEFT JOIN named n ON n.linha_brt = d.linha_brt AND n.data_gps = d.data_gps AND n.hora_gps = h.hora
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, median(veiculos) OVER (PARTITION BY linha_brt, hora_gps, dayofweek(data_gps) IN (0, 6)) AS veiculos_habituais
    FROM hours)
WHERE veiculos < veiculos_habituais / 2
""")

SPEED_MAP_SQL = with_clean("""
, cells AS (
    SELECT *, CAST(floor(CAST(latitude AS DECIMAL(18, 6)) * 100) / 100 AS DECIMAL(5, 2)) AS celula_lat,
           CAST(floor(CAST(longitude AS DECIMAL(18, 6)) * 100) / 100 AS DECIMAL(5, 2)) AS celula_lon,
           CASE WHEN hora_gps BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hora_gps BETWEEN 10 AND 16 THEN 'FORA_PICO'
                WHEN hora_gps BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hora_gps >= 21 THEN 'NOITE'
                ELSE 'MADRUGADA' END AS periodo_dia
    FROM clean_pings WHERE latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
), usual AS (SELECT celula_lat, celula_lon, avg(velocidade_kmh) AS media FROM cells GROUP BY ALL)
SELECT celula_lat, celula_lon, periodo_dia, count(*) AS registros, count(DISTINCT codigo_veiculo) AS veiculos,
       avg(velocidade_kmh) AS velocidade_media, avg(velocidade_kmh) / nullif(any_value(media), 0) AS indice
FROM cells JOIN usual USING (celula_lat, celula_lon) GROUP BY celula_lat, celula_lon, periodo_dia
""")

_INTERVALS = """
, known AS (
    SELECT DISTINCT linha_brt, sentido_trajeto, codigo_veiculo, data_gps, data_hora_gps AS t,
           floor(CAST(latitude AS DECIMAL(18, 6)) * 100) AS y, floor(CAST(longitude AS DECIMAL(18, 6)) * 100) AS x
    FROM clean_pings WHERE latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
      AND linha_brt <> '' AND sentido_trajeto <> 'DESCONHECIDO'
), arrivals AS (
    SELECT * FROM known
    QUALIFY coalesce(t - lag(t) OVER (PARTITION BY linha_brt, sentido_trajeto, y, x, codigo_veiculo ORDER BY t) > INTERVAL 600 SECOND, true)
), intervals AS (
    SELECT *, epoch(t - lag(t) OVER (PARTITION BY linha_brt, sentido_trajeto, y, x, data_gps ORDER BY t)) / 60 AS m FROM arrivals
)
"""

WAITING_TIMES_SQL = with_clean(_INTERVALS + """
SELECT linha_brt, sentido_trajeto,
       CASE WHEN hour(t) BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hour(t) BETWEEN 10 AND 16 THEN 'FORA_PICO'
            WHEN hour(t) BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hour(t) >= 21 THEN 'NOITE' ELSE 'MADRUGADA' END AS periodo_dia,
       count(*) AS intervalos, avg(m) AS intervalo_medio_min, sum(m * m) / nullif(2 * sum(m), 0) AS espera_media_min,
       avg(m) / 2 AS espera_regular_min
FROM intervals WHERE m IS NOT NULL GROUP BY ALL
""")

LINE_SCORECARD_SQL = with_clean(_INTERVALS + f"""
, weeks AS (
    SELECT linha_brt, CAST(date_trunc('week', data_gps) AS DATE) AS semana, count(DISTINCT codigo_veiculo) AS veiculos,
           count(*) AS registros, avg(velocidade_kmh) AS velocidade_media
    FROM clean_pings WHERE linha_brt <> '' GROUP BY ALL
), short AS (
    SELECT linha_brt, date_trunc('week', data_gps) AS semana, count(*) AS horas FROM ({SERVICE_SHORTFALLS_SQL}) GROUP BY ALL
), bunched AS (
    SELECT linha_brt, date_trunc('week', data_gps) AS semana, sum(minutos) AS minutos FROM ({LINE_BUNCHING_SQL}) GROUP BY ALL
), waits AS (
    SELECT linha_brt, date_trunc('week', data_gps) AS semana, sum(m * m) / nullif(2 * sum(m), 0) AS espera, avg(m) / 2 AS regular
    FROM intervals WHERE m IS NOT NULL GROUP BY ALL
)
SELECT linha_brt, semana, veiculos, registros, velocidade_media, coalesce(horas, 0) AS horas_deficit,
       CAST(coalesce(minutos, 0) AS BIGINT) AS minutos_agrupados, espera AS espera_media_min, regular AS espera_regular_min
FROM weeks LEFT JOIN short USING (linha_brt, semana) LEFT JOIN bunched USING (linha_brt, semana) LEFT JOIN waits USING (linha_brt, semana)
""")

ENGINE_IDLING_SQL = with_clean("""
, moments AS (
    SELECT codigo_veiculo, data_gps, data_hora_gps AS t,
           bool_and(coalesce(status_ignicao = 'LIGADO' AND velocidade_kmh = 0, false)) AS ocioso
    FROM clean_pings GROUP BY ALL
), steps AS (
    SELECT *, epoch(lead(t) OVER w - t) AS s, ocioso AND lead(ocioso) OVER w AS parado
    FROM moments WINDOW w AS (PARTITION BY codigo_veiculo ORDER BY t)
)
SELECT codigo_veiculo, data_gps, coalesce(sum(s) FILTER (s <= 600), 0) / 60 AS minutos_observados,
       coalesce(sum(s) FILTER (s <= 600 AND parado), 0) / 60 AS minutos_ociosos,
       coalesce(sum(s) FILTER (s <= 600 AND parado), 0) / sum(s) FILTER (s <= 600) * 100 AS percentual_ocioso
FROM steps GROUP BY ALL
""")

MILEAGE_AUDIT_SQL = with_clean("""
, positions AS (
    SELECT codigo_veiculo, data_gps, data_hora_gps AS t, latitude, longitude, max(hodometro_km) AS km FROM clean_pings GROUP BY ALL
), readings AS (
    SELECT codigo_veiculo, data_gps, t, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon, max(km) AS km
    FROM positions GROUP BY ALL
), moves AS (
    SELECT *, epoch(t - lag(t) OVER w) / 24 AS alcance, 2 * 6371 * asin(sqrt(sin((lat - lag(lat) OVER w) / 2) ** 2
               + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2)) AS d
    FROM readings WINDOW w AS (PARTITION BY codigo_veiculo, data_gps ORDER BY t)
), driven AS (
    SELECT codigo_veiculo, data_gps, sum(d) FILTER (d <= alcance) AS km_gps, count(*) FILTER (d > alcance) AS saltos
    FROM moves GROUP BY ALL
), changes AS (
    SELECT codigo_veiculo, data_gps, km - lag(km) OVER w AS mudanca, epoch(t - lag(t) OVER w) / 24 AS alcance
    FROM readings WHERE km IS NOT NULL WINDOW w AS (PARTITION BY codigo_veiculo, data_gps ORDER BY t)
), counted AS (
    SELECT codigo_veiculo, data_gps, coalesce(sum(mudanca) FILTER (abs(mudanca) <= alcance), 0) AS km_hodometro FROM changes GROUP BY ALL
)
SELECT codigo_veiculo, data_gps, coalesce(km_gps, 0) AS km_gps, saltos, km_hodometro, km_hodometro - coalesce(km_gps, 0) AS diferenca_km
FROM driven LEFT JOIN counted USING (codigo_veiculo, data_gps)
""")

# Clean pings drop the arrival time, so the raw rows that pass the same rules are read again with it.
HOURLY_RESTATEMENTS_SQL = """
WITH pings AS (
    SELECT trim(codigo, ' ') AS codigo, strptime(dataHora, '%Y-%m-%d %H:%M:%S') AS t,
           round(velocidade * 100.0) / 100.0 AS v, CAST(modificado_em AS TIMESTAMP) AS chegada
    FROM landed_pings
    WHERE codigo IS NOT NULL AND placa IS NOT NULL AND dataHora IS NOT NULL AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND velocidade BETWEEN 0 AND 150
), timed AS (SELECT *, coalesce(chegada <= date_trunc('hour', t) + INTERVAL 70 MINUTE, false) AS cedo FROM pings)
SELECT CAST(t AS DATE) AS data_gps, CAST(hour(t) AS BIGINT) AS hora_gps,
       count(*) FILTER (cedo) AS registros_iniciais, count(*) AS registros_finais,
       count(DISTINCT codigo) FILTER (cedo) AS veiculos_iniciais, count(DISTINCT codigo) AS veiculos_finais,
       avg(v) FILTER (cedo) AS velocidade_inicial, avg(v) AS velocidade_final, max(chegada) AS ultima_alteracao
FROM timed GROUP BY ALL
"""

TRAVEL_TIMES_SQL = with_clean("""
, known AS (
    SELECT DISTINCT codigo_veiculo, linha_brt, sentido_trajeto, data_hora_gps AS t,
           CAST(floor(CAST(latitude AS DECIMAL(18, 6)) * 100) / 100 AS DECIMAL(5, 2)) AS y,
           CAST(floor(CAST(longitude AS DECIMAL(18, 6)) * 100) / 100 AS DECIMAL(5, 2)) AS x
    FROM clean_pings WHERE latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1
      AND linha_brt <> '' AND sentido_trajeto <> 'DESCONHECIDO'
), gaps AS (
    SELECT *, CASE WHEN t - lag(t) OVER w > INTERVAL 600 SECOND THEN 1 ELSE 0 END AS quebra
    FROM known WINDOW w AS (PARTITION BY codigo_veiculo, linha_brt, sentido_trajeto ORDER BY t)
), stretches AS (
    SELECT *, sum(quebra) OVER (PARTITION BY codigo_veiculo, linha_brt, sentido_trajeto ORDER BY t) AS trecho FROM gaps
), visits AS (
    SELECT codigo_veiculo, linha_brt, sentido_trajeto, trecho, y, x, min(t) AS t FROM stretches GROUP BY ALL
), journeys AS (
    SELECT o.linha_brt, o.sentido_trajeto, o.y AS origem_lat, o.x AS origem_lon, d.y AS destino_lat, d.x AS destino_lon,
           CASE WHEN hour(o.t) BETWEEN 6 AND 9 THEN 'PICO_MANHA' WHEN hour(o.t) BETWEEN 10 AND 16 THEN 'FORA_PICO'
                WHEN hour(o.t) BETWEEN 17 AND 20 THEN 'PICO_TARDE' WHEN hour(o.t) >= 21 THEN 'NOITE' ELSE 'MADRUGADA' END AS periodo_dia,
           epoch(d.t - o.t) / 60 AS minutos
    FROM visits o JOIN visits d USING (codigo_veiculo, linha_brt, sentido_trajeto, trecho) WHERE d.t > o.t
)
SELECT linha_brt, sentido_trajeto, origem_lat, origem_lon, destino_lat, destino_lon, periodo_dia, count(*) AS viagens,
       median(minutos) AS minutos_mediana, quantile_disc(minutos, 0.9) AS minutos_p90
FROM journeys GROUP BY ALL
""")

GEOFENCE_ALERTS_SQL = with_clean("""
, moments AS (
    SELECT codigo_veiculo, data_hora_gps AS t, count(*) AS n,
           bool_and(NOT (latitude BETWEEN -23.0 AND -22.7 AND longitude BETWEEN -43.8 AND -43.1)) AS fora
    FROM clean_pings GROUP BY ALL
), returns AS (
    SELECT *, min(CASE WHEN NOT fora THEN t END) OVER (
        PARTITION BY codigo_veiculo ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS retorno
    FROM moments
)
SELECT codigo_veiculo, min(t) AS inicio, max(t) AS ultimo_fora, retorno, CAST(sum(n) AS BIGINT) AS registros
FROM returns WHERE fora GROUP BY codigo_veiculo, retorno
""")
