"""Gaps of the production feed, filled from landing files.  All records are made up for the test."""

from collections import Counter
from datetime import datetime, timedelta

from frota import jobs
from frota.sources import landing, tables


def _record(code, captured):
    return f"{code},P1,10,-22.9,-43.2,2026-01-01 10:00:00,10.5,1,I,r,1.0,N,L,50,30,{captured}"


def test_outages_are_filled_once(spark, tmp_path):
    captures = ["2026-01-01 23:57:10", "2026-01-01 23:57:50", "2026-01-01 23:58:00", "2026-01-03 00:01:00", "2026-01-03 00:03:59", None, "soon"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in landing.RAW_SCHEMA.fields)
    empty = [None] * (len(landing.RAW_COLUMNS) - 1)
    assert landing.RAW_COLUMNS[-1] == "timestamp_captura"
    spark.createDataFrame([(*empty, text, "f", datetime(2026, 1, 4)) for text in captures],
                          f"{fields}, arquivo string, modificado_em timestamp").write.parquet(str(tmp_path / "landed_pings.parquet"))
    lines = [",".join(landing.RAW_COLUMNS), _record("A1", "2026-01-01 23:58:59"), _record("A1", "2026-01-01 23:59:00"),
             _record(" A1", "2026-01-02 12:00:00"), _record("A1", "2026-01-02 12:00:00"), _record("", "2026-01-03 00:00:59"),
             _record("B2", "2026-01-03 00:01:00"), _record("B2", "2026-01-03 00:04:00"), _record("B2", "later"), "C3,P1",
             _record("D4", "2026-01-02 12:00:00") + ",more"]
    spark.createDataFrame([("dev", "\n".join(lines))], "arquivo string, conteudo string").write.parquet(str(tmp_path / "landing_csv.parquet"))
    for _ in range(2):
        got = {tuple(row) for row in jobs.outage_backfill(spark, str(tmp_path)).collect()}
        assert got == {(datetime(2026, 1, 1, 23, 59), datetime(2026, 1, 3, 0, 1), 24 * 60 + 2, 4, 1),
                       (datetime(2026, 1, 3, 0, 2), datetime(2026, 1, 3, 0, 3), 1, 0, 0)}
        assert spark.table("raw_pings").count() == len(captures) + 4


def test_outages_of_stored_pings_equal_a_plain_reading(spark, sf001):
    def minute(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(second=0)

    texts = tables.landed_pings(spark, sf001).select("timestamp_captura").where("timestamp_captura RLIKE '^[0-9]{4}-'").distinct().collect()
    seen = sorted({minute(row[0]) for row in texts})
    step = timedelta(minutes=1)
    gaps = {a + step: b for a, b in zip(seen, seen[1:]) if b - a > step}
    kept = landing.csv_scan(tables.landing_csv(spark, sf001), short_rows=False).select("timestamp_captura").collect()
    times = Counter(minute(row[0]) for row in kept if row[0] and row[0][:4].isdigit())
    expected = {start: sum(n for at, n in times.items() if start <= at < end) for start, end in gaps.items()}
    found = jobs.outage_backfill(spark, sf001).collect()
    assert {row.inicio: row.fim for row in found} == gaps and len(found) == len(gaps)
    assert {row.inicio: row.recuperados for row in found} == expected
