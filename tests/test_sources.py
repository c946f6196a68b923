"""Feed responses and landing CSV files against brute-force readings in plain
Python, over the stored tables and over made-up odd inputs."""

import csv
import datetime as dt
import io
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from frota.schemas import DOUBLE_KEYS, LONG_KEYS, RAW_COLUMNS, RECORD_KEYS
from frota.sources import landing, payloads, tables

FEED_SCHEMA = "payload_id bigint, fonte string, capturado_em string, recebido_em timestamp, corpo string"

# Made-up responses covering every shape and field oddity.
ODD_FEED = [
    (1, "producao", "2026-09-01T10:00:00.123456Z", dt.datetime(2026, 9, 1, 10, 0, 5),
     json.dumps({"veiculos": [{"codigo": "A", "latitude": "-22.5", "velocidade": 12, "dataHora": "1790022218855",
                               "capacidadePeVeiculo": "60", "placa": None, "extra": True, "linha": 31},
                              5, "x", {"codigo": "B", "dataHora": 99999999999999999}]})),
    (2, "desenvolvimento", "20260901_100100", dt.datetime(2026, 9, 1, 10, 1, 5),
     json.dumps([{"trajeto": "Praça \"Sé\", centro\nvolta", "dataHora": 1790022218855.0, "hodometro": "12,5"}],
                ensure_ascii=False)),
    (3, "producao", "30/02/2026 10:00:00", dt.datetime(2026, 9, 1, 10, 2, 5), '{"veiculos": []}'),
    (4, "producao", "", dt.datetime(2026, 9, 1, 10, 3, 5), '{"mensagem": "indisponivel"}'),
    (5, "producao", None, dt.datetime(2026, 9, 1, 10, 4, 5), '{"veiculos": [{"codigo": "C"'),
    (6, "producao", "01/09/2026 10:05:00", dt.datetime(2026, 9, 1, 10, 5, 5), "[1, 2, 3]"),
    (7, "producao", "2026-09-01 10:06:00-03:00", dt.datetime(2026, 9, 1, 10, 6, 5),
     '{"veiculos": [{"codigo": "D", "sentido": "I", "ignicao": "L"}], "total": 1}'),
    (9, "producao", "0000-01-01 00:00:00", dt.datetime(2026, 9, 1, 10, 8, 5), "[]"),
    (10, "producao", "2026-09-01T10:09:00+25:00", dt.datetime(2026, 9, 1, 10, 9, 5), "[]"),
    (8, "producao", "2026-09-01 10:07:00", dt.datetime(2026, 9, 1, 10, 7, 5),
     '[{"codigo": "E", "latitude": true, "capacidadePeVeiculo": false, "velocidade": " 12 ", '
     '"hodometro": "1e3", "capacidadeSentadoVeiculo": "40.5", "dataHora": 60.5, "direcao": [1, 2]}]'),
]

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
COMPACT = re.compile(r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$")
DAY_FIRST = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})$")


def py_mixed(text):
    if not text:
        return None, None
    m = ISO.match(text)
    if m:
        try:
            frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
            t = dt.datetime(*map(int, m.groups()[:6]), frac)
        except ValueError:
            t = None
        if t is not None:
            off = m.group(8)
            if off and off != "Z":
                hours, minutes = int(off[1:3]), int(off[4:6])
                # UTC offsets run from -18:00 to +18:00
                if minutes > 59 or hours * 60 + minutes > 18 * 60:
                    t = None
                else:
                    sign = 1 if off[0] == "+" else -1
                    t = t - sign * dt.timedelta(hours=hours, minutes=minutes)
            if t is not None:
                return t, "iso"
    for pattern, order, name in ((COMPACT, (0, 1, 2), "compacto"), (DAY_FIRST, (2, 1, 0), "dia_mes_ano")):
        m = pattern.match(text)
        if m:
            g = list(map(int, m.groups()))
            try:
                return dt.datetime(g[order[0]], g[order[1]], g[order[2]], g[3], g[4], g[5]), name
            except ValueError:
                pass
    return None, None


def py_records(corpo):
    try:
        doc = json.loads(corpo)
    except ValueError:
        return [], "invalid_json"
    if isinstance(doc, list):
        arr = doc
    elif isinstance(doc, dict) and isinstance(doc.get("veiculos"), list):
        arr = doc["veiculos"]
    else:
        return [], "unexpected_shape"
    objs = [e for e in arr if isinstance(e, dict)]
    return objs, (None if objs else "empty")


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v) if kind == "double" else int(v)
    if isinstance(v, str):
        try:
            return float(v) if kind == "double" else int(v)
        except ValueError:
            return None
    return None


def py_field(rec, key):
    v = rec.get(key)
    if key in DOUBLE_KEYS:
        return _num(v, "double")
    if key in LONG_KEYS or key == "dataHora":
        return _num(v, "long")
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def feeds(spark, data_dir):
    stored = tables.feed_payloads(spark, data_dir)
    odd = spark.createDataFrame(ODD_FEED, FEED_SCHEMA)
    return [stored, odd]


@pytest.fixture(scope="module")
def feed_frames(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return feeds(spark, sf001)


def test_payload_flatten_matches_brute_force(feed_frames):
    for feed in feed_frames:
        expected = []
        for row in feed.collect():
            objs, _ = py_records(row["corpo"])
            cap, _ = py_mixed(row["capturado_em"])
            cap = cap or row["recebido_em"]
            for rec in objs:
                expected.append((row["payload_id"], *[py_field(rec, k) for k in RECORD_KEYS], cap))
        got = [tuple(r) for r in payloads.payload_flatten(feed).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_landing_records_render_times(feed_frames):
    odd = feed_frames[1]
    recs = {r["codigo"]: r for r in payloads.landing_records(odd).collect()}
    expected = dt.datetime.fromtimestamp(1790022218, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    assert recs["A"]["dataHora"] == expected
    assert recs["B"]["dataHora"] is None  # epoch beyond year 9999
    assert recs["A"]["timestamp_captura"] == "2026-09-01 10:00:00"
    assert recs["D"]["timestamp_captura"] == "2026-09-01 13:06:00"


def test_quarantine_reasons(feed_frames):
    for feed in feed_frames:
        expected = {}
        for row in feed.collect():
            _, reason = py_records(row["corpo"])
            if reason:
                expected[row["payload_id"]] = reason
        got = {r["payload_id"]: r["motivo"] for r in payloads.payload_quarantine(feed).collect()}
        assert got == expected


def test_schema_audit(feed_frames):
    decimal = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    for feed in feed_frames:
        counts = {k: [0, 0, 0] for k in RECORD_KEYS}
        for row in feed.collect():
            for rec in py_records(row["corpo"])[0]:
                for k, v in rec.items():
                    c = counts.setdefault(k, [0, 0, 0])
                    c[0] += 1
                    c[1] += v is None
                    c[2] += isinstance(v, str) and bool(decimal.match(v))
        got = {r["chave"]: [r["registros"], r["nulos"], r["texto_numerico"], r["esperada"]]
               for r in payloads.payload_schema_audit(feed).collect()}
        assert got == {k: v + [k in RECORD_KEYS] for k, v in counts.items()}


def test_normalize_mixed_times(feed_frames):
    for feed in feed_frames:
        for r in payloads.normalize_mixed_times(feed).collect():
            t, name = py_mixed(r["texto"])
            assert (r["capturado_utc"], r["formato"], r["rejeitado"]) == (t, name, t is None), r


# --------------------------------------------------------------------------- landing CSV

# Made-up landing files: quoted comma, quote and line break; short row; extra
# field; bad numbers; empty fields; a header-only file.
HEADER = ",".join(RAW_COLUMNS)
GOOD = ('B1,P1,31,-22.9,-43.2,2026-09-01 10:00:00,12.5,7,I,"Rua A, ""centro""\nvolta",'
        '100.5,90,L,60,40,2026-09-01 10:01:00')
ODD_FILES = [
    ("landing_dev/coletor-01/gps_20260901_101000.csv", HEADER + "\n" + GOOD + "\n"
     + "B2,P2,31,-22.9,-43.2,2026-09-01 10:00:00,12.5\n"
     + GOOD.replace("B1", "B3") + ",extra\n"
     + GOOD.replace("12.5", '"12,5"').replace("B1", "B4") + "\n"
     + "B5,P5,,,,,,,,,,,,,,\n"
     + GOOD.replace("60,40", "abc,40").replace("B1", "B6")),
    ("landing_dev/coletor-01/gps_20260901_102000.csv", HEADER + "\n"),
]


def py_csv(files):
    out = []
    for arquivo, text in files:
        recs, start, quoted = [], 0, False
        for i, ch in enumerate(text):
            if ch == '"':
                quoted = not quoted
            elif ch == "\n" and not quoted:
                recs.append(text[start:i])
                start = i + 1
        if start < len(text):
            recs.append(text[start:])
        for n, raw in enumerate(recs[1:], start=1):
            fields = next(csv.reader(io.StringIO(raw)))
            bad = False
            for idx, c in enumerate(RAW_COLUMNS):
                if idx < len(fields) and fields[idx] != "" and c in DOUBLE_KEYS + LONG_KEYS:
                    pat = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$" if c in DOUBLE_KEYS else r"^[+-]?[0-9]+$"
                    bad = bad or not re.match(pat, fields[idx])
            reason = ("extra_fields" if len(fields) > 16 else "bad_number" if bad
                      else "short_row" if len(fields) < 16 else None)
            out.append((arquivo, n, raw, fields, reason))
    return out


@pytest.fixture(scope="module")
def csv_frames(spark, sf001):
    stored = tables.landing_csv(spark, sf001)
    odd = spark.createDataFrame([(a, dt.datetime(2026, 9, 1), len(t.encode()), t) for a, t in ODD_FILES],
                                "arquivo string, modificado_em timestamp, tamanho_bytes bigint, conteudo string")
    return [stored, odd]


def test_csv_quarantine_matches_brute_force(csv_frames):
    for files in csv_frames:
        expected = {(a, n, reason, raw) for a, n, raw, _, reason in
                    py_csv([(r["arquivo"], r["conteudo"]) for r in files.collect()]) if reason}
        got = {tuple(r) for r in landing.csv_quarantine(files).collect()}
        assert got == expected


def test_csv_scan_matches_brute_force(csv_frames):
    def typed(c, v):
        if v == "":
            return None
        return float(v) if c in DOUBLE_KEYS else int(v) if c in LONG_KEYS else v

    for files in csv_frames:
        expected = set()
        for a, n, _, fields, reason in py_csv([(r["arquivo"], r["conteudo"]) for r in files.collect()]):
            if reason in (None, "short_row"):
                padded = fields + [""] * (16 - len(fields))
                expected.add((a, n, *[typed(c, v) for c, v in zip(RAW_COLUMNS, padded)]))
        got = {tuple(r) for r in landing.csv_scan(files).collect()}
        assert got == expected


def test_landing_round_trip(spark, csv_frames):
    scanned = landing.csv_scan(csv_frames[1]).drop("arquivo", "linha").withColumnRenamed("linha_onibus", "linha")
    root = tempfile.mkdtemp(prefix="run-landing-")
    path = landing.write_landing(scanned.select(*RAW_COLUMNS), f"{root}/landing")
    assert os.path.basename(path).startswith("gps_20260901_100100_")
    assert landing.write_landing(scanned.select(*RAW_COLUMNS), f"{root}/landing") == path
    back = landing.read_landing(spark, f"{root}/landing/gps_*/gps_*.csv", recursive=False)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, scanned.select(*RAW_COLUMNS).collect()))
    assert landing.write_landing(scanned.filter(F.lit(False)), f"{root}/empty") is None
    assert not os.path.exists(f"{root}/empty")


def test_accumulate_snapshots_keeps_duplicates_and_missing_columns(spark):
    earlier = spark.createDataFrame([("A", 1.0), ("A", 1.0)], "codigo string, latitude double")
    current = spark.createDataFrame([("A", "x")], "codigo string, placa string")
    out = landing.accumulate_snapshots(current, earlier)
    assert out.count() == 3
    assert sorted(out.columns) == ["codigo", "latitude", "placa"]
    assert landing.accumulate_snapshots(current) is current
