"""Declared checks against a brute-force pandas reading, and the laws that tie
the check summary to its stored failures."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.operators import clean, marts, quality
from frota.sources import tables


def _brute(df: pd.DataFrame, rule) -> dict:
    col = df[rule["coluna"]]
    kind = rule["tipo"]
    if kind == "not_null":
        n = int(col.isna().sum()) if col.dtype != object else int(col.isnull().sum())
        return {(None, None): n} if n else {}
    present = col[col.notna()]
    numeric = pd.api.types.is_numeric_dtype(df[rule["coluna"]])
    if kind == "unique":
        vc = present.value_counts()
        vc = vc[vc > 1]
    elif kind == "accepted_values":
        vc = present[~present.isin(list(rule["valores"]))].value_counts()
    else:
        low, high = rule["minimo"], rule["maximo"]
        bad = pd.Series(False, index=present.index)
        if low is not None and not math.isnan(low):
            bad |= present < low
        if high is not None and not math.isnan(high):
            bad |= present > high
        if numeric:
            bad |= present.astype(float).isna()
        vc = present[bad].value_counts(dropna=False)
    out = {}
    for v, n in vc.items():
        key = (None, float(v)) if numeric else (str(v), None)
        out[key] = int(n)
    return out


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    raw = tables.landed_pings(spark, odd_dir)
    return {"raw": clean.bronze_typed(raw), "clean": clean.clean_pings(raw)}


def test_violations_match_brute_force(spark, odd_dir, layers):
    rules = tables.check_rules(spark, odd_dir)
    got = {}
    for r in quality.check_violations(rules, layers).collect():
        key = (r["valor_texto"], None if r["valor_numero"] is None or math.isnan(r["valor_numero"])
               else r["valor_numero"])
        got.setdefault(r["regra_id"], {})[key] = r["ocorrencias"]
    frames = {k: v.toPandas() for k, v in layers.items()}
    for rule in rules.filter("tipo != 'min_rows'").collect():
        expected = _brute(frames[rule["camada"]], rule)
        expected = {(t, None if n is None or math.isnan(n) else n): c for (t, n), c in expected.items()}
        layer = layers[rule["camada"]]
        if rule["tipo"] == "range" and dict(layer.dtypes)[rule["coluna"]] == "double":
            # pandas reads NULL and NaN alike; NaN fails a range, NULL passes
            nans = layer.filter(F.isnan(rule["coluna"])).count()
            if nans:
                expected[(None, None)] = nans
        assert got.get(rule["regra_id"], {}) == expected, rule["regra_id"]


def test_suite_counts_follow_failures(spark, odd_dir):
    suite = {r["regra_id"]: r for r in jobs.check_suite(spark, odd_dir).collect()}
    failures = jobs.check_violations(spark, odd_dir).toPandas()
    for rid, row in suite.items():
        mine = failures[failures.regra_id == rid]
        expected = int(mine.ocorrencias.sum()) if row["tipo"] in ("not_null", "range") else len(mine)
        assert row["falhas"] == expected
        assert row["status"] == ("pass" if expected == 0 else "warn")


@pytest.mark.parametrize("place", [{"coluna": "no_such_column"}, {"camada": "no_such_layer"}])
def test_checks_on_missing_columns_fail(spark, odd_dir, layers, place):
    rules = tables.check_rules(spark, odd_dir).where("tipo = 'not_null'").limit(1)
    with pytest.raises(ValueError, match="no_such"):
        quality.check_violations(rules.withColumns({name: F.lit(value) for name, value in place.items()}), layers)


def test_gold_checks(spark, odd_dir):
    pings = clean.clean_pings(tables.landed_pings(spark, odd_dir))
    summary, _ = quality.gold_checks({"trips": marts.trips_full(pings), "lines": marts.lines_full(pings),
                                      "vehicles": marts.vehicles_full(pings), "hourly": marts.hourly_full(pings)})
    got = {(r["tabela"], r["coluna"], r["tipo"]): r["falhas"] for r in summary.collect()}
    assert len(got) == len(quality.GOLD_CHECKS)
    trips = marts.trips_full(pings).toPandas()
    assert got[("trips", "linha_brt", "not_null")] == int(trips.linha_brt.isna().sum())
    assert got[("trips", "id_viagem", "unique")] == int((trips.id_viagem.value_counts() > 1).sum())
    vehicles = marts.vehicles_full(pings).toPandas()
    assert got[("vehicles", "codigo_veiculo", "unique")] == int((vehicles.codigo_veiculo.value_counts() > 1).sum())
    assert got[("hourly", "hora_analise", "range")] == 0


def test_table_profile_counts_nulls_not_nans(spark, odd_dir):
    import os

    import pyarrow.parquet as pq

    arrow = pq.read_table(os.path.join(odd_dir, "landed_pings.parquet"))
    prof = [r for r in jobs.table_profile(spark, odd_dir).orderBy("posicao").collect()]
    assert [r["coluna"] for r in prof] == arrow.column_names
    for r in prof:
        assert r["nulos"] == arrow.column(r["coluna"]).null_count, r["coluna"]
        assert (r["linhas"], r["colunas"]) == (arrow.num_rows, arrow.num_columns)


def test_clean_and_rejects_partition_raw(spark, odd_dir):
    raw = tables.landed_pings(spark, odd_dir)
    assert clean.clean_pings(raw).count() + clean.clean_rejects(raw).count() == raw.count()
