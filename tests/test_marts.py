"""Clean layer, the eight marts and the line reports against reference SQL."""

import pytest

from frota import jobs
from frota.operators import marts_sql
from tests.compare import assert_same, duck

CASES = [
    ("clean_pings_view", lambda s, d: jobs._clean(s, d), marts_sql.CLEAN_PINGS_SQL, ["id_registro"]),
    ("trips_compact", jobs.trips_compact, marts_sql.TRIPS_COMPACT_SQL, None),
    ("lines_compact", jobs.lines_compact, marts_sql.LINES_COMPACT_SQL, ["codigo_linha"]),
    ("vehicles_compact", jobs.vehicles_compact, marts_sql.VEHICLES_COMPACT_SQL, ["codigo_veiculo"]),
    ("hourly_compact", jobs.hourly_compact, marts_sql.HOURLY_COMPACT_SQL, ["data_gps", "hora_gps"]),
    ("line_report", jobs.line_report, marts_sql.LINE_REPORT_SQL, ["codigo_linha"]),
    ("lines_with_trips", jobs.lines_with_trips, marts_sql.LINES_WITH_TRIPS_SQL, None),
    ("trips_full", jobs.trips_full, marts_sql.TRIPS_FULL_SQL, None),
    ("lines_full", jobs.lines_full, marts_sql.LINES_FULL_SQL, ["codigo_linha"]),
    ("vehicles_full", jobs.vehicles_full, marts_sql.VEHICLES_FULL_SQL, None),
    ("hourly_full", jobs.hourly_full, marts_sql.HOURLY_FULL_SQL, ["data_analise", "hora_analise"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, which, name, job, sql, key, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = duck(data_dir, sql)
    got = job(spark, data_dir)
    assert_same(got, expected, key=None, rel=1e-9, abs_=1e-9)
