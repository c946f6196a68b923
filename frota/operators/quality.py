"""Declared data checks: not-null, unique, accepted values, ranges, the city
geofence, and table profiles.

Rules are rows of a small rule table.  For each checked table, every rule
becomes one conditional element of an array built per row; the elements are
exploded and counted in one ``groupBy`` (rule, value), so a table is scanned
once for all of its rules, and the partial aggregate before the shuffle
collapses repeated values.  Check summaries derive from the stored failures,
so the two always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frota.functions import labels

WARN = "warn"
PASSED = "pass"

# City box: latitude -23.0 to -22.7 and longitude -43.8 to -43.1, bounds inclusive.
GEOFENCE = {"lat_min": -23.0, "lat_max": -22.7, "lon_min": -43.8, "lon_max": -43.1}

VIOLATION_SCHEMA = "regra_id bigint, valor_texto string, valor_numero double, ocorrencias bigint"


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.NumericType)


def _fails(df: DataFrame, rule) -> Column | None:
    c = F.col(rule["coluna"])
    kind = rule["tipo"]
    if kind == "not_null":
        return c.isNull()
    if kind == "accepted_values":
        values = list(rule["valores"] or [])
        return c.isNotNull() & ~c.isin(*values)
    if kind == "range":
        low, high = rule["minimo"], rule["maximo"]
        cond = F.lit(False)
        if low is not None:
            cond = cond | (c < F.lit(low))
        if high is not None:
            cond = cond | (c > F.lit(high))
        if _is_numeric(df, rule["coluna"]) and isinstance(df.schema[rule["coluna"]].dataType,
                                                          (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return c.isNotNull() & cond
    return None


def _value_parts(df: DataFrame, rule) -> tuple[Column, Column]:
    if rule["tipo"] == "not_null":
        return F.lit(None).cast("string"), F.lit(None).cast("double")
    c = F.col(rule["coluna"])
    if _is_numeric(df, rule["coluna"]):
        return F.lit(None).cast("string"), c.cast("double")
    return c.cast("string"), F.lit(None).cast("double")


def violations(df: DataFrame, rules: list) -> DataFrame:
    """Failing values per rule for one table: (regra_id, valor_texto,
    valor_numero, ocorrencias).  ``rules`` are rows with regra_id, coluna,
    tipo, valores, minimo, maximo.

    Every rule, unique rules included, becomes one conditional element per
    row; one ``explode`` and one ``groupBy`` (rule, value) count them all, so
    the table is read once.  Unique rules emit every non-NULL value and keep
    the values counted more than once.
    """
    spark = df.sparkSession
    checked = [r for r in rules if r["tipo"] in ("not_null", "accepted_values", "range", "unique")]
    if not checked:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    elems = []
    for r in checked:
        text, num = _value_parts(df, r)
        emits = F.col(r["coluna"]).isNotNull() if r["tipo"] == "unique" else _fails(df, r)
        elems.append(F.when(emits, F.struct(
            F.lit(int(r["regra_id"])).cast("long").alias("regra_id"),
            F.lit(r["tipo"] == "unique").alias("unico"),
            text.alias("valor_texto"), num.alias("valor_numero"))))
    failing = df.select(F.explode(F.filter(F.array(*elems), lambda e: e.isNotNull())).alias("v"))
    counted = (failing.groupBy("v.regra_id", "v.unico", "v.valor_texto", "v.valor_numero")
               .agg(F.count(F.lit(1)).alias("ocorrencias")))
    return (counted.filter(~F.col("unico") | (F.col("ocorrencias") > 1))
            .select("regra_id", "valor_texto", "valor_numero", "ocorrencias"))


def summarize(rules_df: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per rule: failures counted the way each rule type defines them, the rows that fail,
    status ``pass`` or the rule's severity."""
    per_rule = failures.groupBy("regra_id").agg(
        F.sum("ocorrencias").alias("n_linhas"), F.count(F.lit(1)).alias("n_valores"))
    joined = rules_df.join(per_rule, "regra_id", "left")
    counts_rows = F.col("tipo").isin("not_null", "range")
    per_type = F.when(counts_rows, F.col("n_linhas")).otherwise(F.col("n_valores"))
    falhas = F.coalesce(per_type, F.lit(0)).cast("long")
    return joined.select(
        F.col("regra_id").cast("long").alias("regra_id"), "camada", "coluna", "tipo",
        falhas.alias("falhas"), F.coalesce("n_linhas", F.lit(0)).cast("long").alias("linhas_com_falha"),
        F.when(falhas == 0, F.lit(PASSED)).otherwise(F.coalesce(F.col("severidade"), F.lit(WARN))).alias("status"),
    )


CHECK_TYPES = ["not_null", "unique", "accepted_values", "range"]


def check_violations(rules: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """Failing values of every declared check over the given layers.

    A check on a layer or column that does not exist is an error: nothing
    could fail there, so it would look as if it had passed.
    """
    wanted = rules.filter(F.col("tipo").isin(*CHECK_TYPES)).collect()
    unknown = [f"{r['regra_id']} ({r['camada']}.{r['coluna']})" for r in wanted
               if r["camada"] not in layers or r["coluna"] not in layers[r["camada"]].columns]
    if unknown:
        raise ValueError(f"checks on columns that do not exist: {', '.join(unknown)}")
    spark = rules.sparkSession
    out = None
    for layer, df in layers.items():
        layer_rules = [r for r in wanted if r["camada"] == layer]
        if not layer_rules:
            continue
        v = violations(df, layer_rules)
        out = v if out is None else out.unionByName(v)
    return out if out is not None else spark.createDataFrame([], VIOLATION_SCHEMA)


def check_suite(rules: DataFrame, failures: DataFrame) -> DataFrame:
    """Summary per declared check, from the stored failures."""
    return summarize(rules.filter(F.col("tipo").isin(*CHECK_TYPES)), failures).drop("linhas_com_falha")


# --------------------------------------------------------------------------- gold checks

# Declared checks on the four full marts: (table, column, check, argument).
GOLD_CHECKS = [
    ("trips", "id_viagem", "not_null", None),
    ("trips", "codigo_veiculo", "not_null", None),
    ("trips", "linha_brt", "not_null", None),
    ("trips", "data_viagem", "not_null", None),
    ("trips", "duracao_minutos", "not_null", None),
    ("trips", "total_registros_gps", "not_null", None),
    ("trips", "id_viagem", "unique", None),
    ("trips", "duracao_minutos", "range", (1, 1440)),
    ("trips", "total_registros_gps", "range", (2, None)),
    ("lines", "id_linha", "not_null", None),
    ("lines", "codigo_linha", "not_null", None),
    ("lines", "total_veiculos", "not_null", None),
    ("lines", "id_linha", "unique", None),
    ("lines", "codigo_linha", "unique", None),
    ("lines", "classificacao_demanda", "accepted_values", list(labels.DEMAND_LABELS)),
    ("vehicles", "id_veiculo", "not_null", None),
    ("vehicles", "codigo_veiculo", "not_null", None),
    ("vehicles", "placa_veiculo", "not_null", None),
    ("vehicles", "dias_ativos", "not_null", None),
    ("vehicles", "id_veiculo", "unique", None),
    ("vehicles", "codigo_veiculo", "unique", None),
    ("vehicles", "placa_veiculo", "unique", None),
    ("vehicles", "classificacao_atividade", "accepted_values", list(labels.ACTIVITY_LABELS)),
    ("hourly", "id_metrica_hora", "not_null", None),
    ("hourly", "data_analise", "not_null", None),
    ("hourly", "hora_analise", "not_null", None),
    ("hourly", "total_veiculos_ativos", "not_null", None),
    ("hourly", "id_metrica_hora", "unique", None),
    ("hourly", "periodo_dia", "accepted_values", [p[2] for p in labels.DAY_PERIODS] + [labels.NIGHT]),
    ("hourly", "hora_analise", "range", (0, 23)),
]

GOLD_RULE_SCHEMA = ("regra_id bigint, camada string, coluna string, tipo string, valores array<string>, "
                    "minimo double, maximo double, severidade string")


def gold_rules(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (table, column, kind, arg) in enumerate(GOLD_CHECKS, start=1):
        values = arg if kind == "accepted_values" else None
        low, high = (arg if kind == "range" else (None, None))
        rows.append((i, table, column, kind, values,
                     None if low is None else float(low), None if high is None else float(high), WARN))
    return spark.createDataFrame(rows, GOLD_RULE_SCHEMA)


def gold_checks(marts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Declared checks on the full marts (keys ``trips``, ``lines``, ``vehicles``,
    ``hourly``): the per-check summary and the failing values."""
    spark = next(iter(marts.values())).sparkSession
    rules = gold_rules(spark)
    failures = check_violations(rules, marts)
    summary = summarize(rules, failures).select(
        F.col("camada").alias("tabela"), "coluna", "tipo", "falhas", "status")
    return summary, failures


# --------------------------------------------------------------------------- geofence and profile


def outside_city(lat: Column, lon: Column, box: dict[str, float] = GEOFENCE) -> Column:
    """True when a position is outside the city box (bounds inclusive)."""
    return ~(lat.between(box["lat_min"], box["lat_max"]) & lon.between(box["lon_min"], box["lon_max"]))


def check_geofence(clean: DataFrame) -> DataFrame:
    """Pings per distinct position outside the city box."""
    return (clean.filter(outside_city(F.col("latitude"), F.col("longitude")))
            .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("invalid_count")))


def city_stretches(clean: DataFrame) -> DataFrame:
    """Each vehicle's stretches inside and outside the city box (`fora`), cut at midnight.

    At one moment a vehicle is outside when all its pings then are.
    """
    day = ["codigo_veiculo", "data_gps"]
    moments = clean.groupBy(*day, F.col("data_hora_gps").alias("inicio")).agg(
        F.bool_and(outside_city(F.col("latitude"), F.col("longitude"))).alias("fora"), F.count(F.lit(1)).alias("registros"))
    return _alternating(moments.withColumn("fim", F.col("inicio")), day)


def _alternating(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Joins successive rows that agree on `fora`."""
    order = Window.partitionBy(*keys).orderBy("inicio")
    changed = rows.withColumn("mudou", F.when(F.col("fora") != F.lag("fora").over(order), 1).otherwise(0))
    return changed.withColumn("trecho", F.sum("mudou").over(order)).groupBy(*keys, "trecho", "fora").agg(
        F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("registros").alias("registros")).drop("trecho")


def geofence_alerts(stretches: DataFrame) -> DataFrame:
    """One alert for each time a vehicle leaves the city, open (`retorno` NULL) until it is seen inside again."""
    whole = _alternating(stretches, ["codigo_veiculo"])
    back = F.lead("inicio").over(Window.partitionBy("codigo_veiculo").orderBy("inicio"))
    return whole.withColumn("retorno", back).where("fora").select(
        "codigo_veiculo", "inicio", F.col("fim").alias("ultimo_fora"), "retorno", "registros")


def type_name(data_type: T.DataType) -> str:
    """Lower-case type name; timestamps with or without a zone are both ``timestamp``."""
    name = data_type.simpleString().lower()
    return "timestamp" if name == "timestamp_ntz" else name


def table_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, NULL count, and the
    table's row and column counts.  One aggregate scans the table once."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("__linhas"),
                   *[F.count_if(F.col(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(i + 1).cast("long").alias("posicao"), F.lit(f.name).alias("coluna"),
                        F.lit(type_name(f.dataType)).alias("tipo"),
                        F.col(f"__n{i}").alias("nulos"))
               for i, f in enumerate(fields)]
    return stats.select(F.explode(F.array(*entries)).alias("e"), "__linhas").select(
        "e.posicao", "e.coluna", "e.tipo", "e.nulos",
        F.col("__linhas").alias("linhas"), F.lit(len(fields)).cast("long").alias("colunas"))
