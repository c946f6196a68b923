"""Descriptions of the marts' columns, stored with the tables.

They are in the language of the tables.  A column means the same in all
marts unless the mart has an entry of its own.
"""

from __future__ import annotations

_SHARED = {
    "capacidade_maxima": "Maior capacidade total de um veículo",
    "capacidade_media": "Capacidade total média dos registros",
    "capacidade_minima": "Menor capacidade total de um veículo",
    "capacidade_total_frota": "Soma das capacidades distintas da hora",
    "classificacao_atividade": "Classificação do veículo por nível de atividade",
    "classificacao_demanda": "Classificação da linha por demanda",
    "classificacao_duracao": "Classificação da viagem por duração",
    "classificacao_uso": "Classificação do veículo por distância percorrida",
    "codigo_linha": "Código da linha BRT",
    "codigo_veiculo": "Código do veículo",
    "data_analise": "Data da análise",
    "data_gps": "Data dos registros GPS",
    "data_viagem": "Data da viagem",
    "dbt_updated_at": "Momento em que a tabela foi construída",
    "descricao_trajeto": "Descrição do trajeto",
    "dia_semana": "Dia da semana (1 = domingo)",
    "dias_ativos": "Número de dias com registros GPS",
    "dias_operacao": "Dias entre o primeiro e o último registro",
    "dias_operacao_span": "Dias entre o primeiro e o último registro",
    "distancia_media_diaria_km": "Distância média por dia ativo (km)",
    "distancia_percorrida_km": "Distância percorrida calculada pelo hodômetro",
    "distancia_total_km": "Distância total calculada pelo hodômetro (km)",
    "duracao_minutos": "Duração da viagem em minutos",
    "fim_viagem": "Último registro da viagem",
    "hodometro_final": "Maior leitura do hodômetro (km)",
    "hodometro_inicial": "Menor leitura do hodômetro (km)",
    "hora_analise": "Hora da análise (0-23)",
    "hora_gps": "Hora dos registros GPS (0-23, UTC)",
    "hora_viagem": "Hora da viagem (0-23, UTC)",
    "id_linha": "Surrogate key única da linha",
    "id_metrica_hora": "Surrogate key única da métrica horária",
    "id_veiculo": "Surrogate key única do veículo",
    "id_viagem": "Surrogate key única da viagem",
    "inicio_viagem": "Primeiro registro da viagem",
    "latitude_max": "Maior latitude",
    "latitude_media": "Latitude média",
    "latitude_min": "Menor latitude",
    "linha_brt": "Linha BRT",
    "linhas_ativas": "Linhas distintas na hora",
    "linhas_operadas": "Linhas operadas pelo veículo, em ordem",
    "longitude_max": "Maior longitude",
    "longitude_media": "Longitude média",
    "longitude_min": "Menor longitude",
    "pct_ligados": "Registros com ignição ligada por 100 veículos ativos",
    "pct_lento": "Registros lentos por 100 veículos ativos",
    "pct_moderado": "Registros moderados por 100 veículos ativos",
    "pct_parados": "Registros parados por 100 veículos ativos",
    "pct_rapido": "Registros rápidos por 100 veículos ativos",
    "percentual_tempo_ligado": "Percentual de registros com ignição ligada",
    "periodo_dia": "Período do dia",
    "placa_veiculo": "Placa do veículo",
    "primeira_captura": "Primeira captura dos registros",
    "primeira_data_registro": "Data do primeiro registro",
    "primeira_viagem": "Primeiro registro da linha",
    "primeiro_registro": "Primeiro registro da viagem",
    "registros_desligado": "Registros com ignição desligada",
    "registros_ignicao_desligada": "Registros com ignição desligada",
    "registros_ignicao_ligada": "Registros com ignição ligada",
    "registros_ligado": "Registros com ignição ligada",
    "sentido_trajeto": "Sentido do trajeto",
    "tipo_dia": "Dia útil ou fim de semana",
    "total_linhas_ativas": "Total de linhas ativas na hora",
    "total_linhas_operadas": "Total de linhas distintas operadas pelo veículo",
    "total_placas_unicas": "Total de placas distintas na linha",
    "total_registros": "Total de registros GPS",
    "total_registros_gps": "Total de pontos GPS capturados na viagem",
    "total_trajetos_distintos": "Total de trajetos distintos na linha",
    "total_veiculos": "Total de veículos distintos que operam a linha",
    "total_veiculos_ativos": "Total de veículos ativos na hora",
    "total_viagens": "Total de registros GPS da linha",
    "trajetos_operados": "Primeiros trajetos da linha em ordem alfabética",
    "ultima_captura": "Última captura dos registros",
    "ultima_data_registro": "Data do último registro",
    "ultima_viagem": "Último registro da linha",
    "ultimo_registro": "Último registro da viagem",
    "veiculos_ativos": "Veículos distintos na hora",
    "veiculos_desligados": "Registros com ignição desligada na hora",
    "veiculos_lento": "Registros de 0,1 a 20 km/h",
    "veiculos_ligados": "Registros com ignição ligada na hora",
    "veiculos_moderado": "Registros de 20,1 a 50 km/h",
    "veiculos_parados": "Registros com velocidade zero",
    "veiculos_rapido": "Registros acima de 50 km/h",
    "velocidade_desvio_padrao": "Desvio padrão da velocidade (km/h)",
    "velocidade_desvio_padrao_kmh": "Desvio padrão da velocidade (km/h)",
    "velocidade_maxima": "Velocidade máxima (km/h)",
    "velocidade_maxima_kmh": "Velocidade máxima (km/h)",
    "velocidade_media": "Velocidade média (km/h)",
    "velocidade_media_calculada": "Velocidade média pela distância e duração (km/h)",
    "velocidade_media_kmh": "Velocidade média (km/h)",
    "velocidade_minima": "Velocidade mínima (km/h)",
    "velocidade_minima_kmh": "Velocidade mínima (km/h)",
}

_OWN = {
    "trips_full": {"velocidade_media": "Velocidade média da viagem (km/h)"},
    "hourly_full": {"total_registros_gps": "Total de registros GPS na hora"},
}


def of(mart: str) -> dict[str, str]:
    """Descriptions of a mart's columns by name; names that the mart lacks do no harm."""
    return _SHARED | _OWN.get(mart, {})
