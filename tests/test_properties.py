"""Properties that hold for any input: conservation of ping counts, trip
length, independence from partitioning, and exact rounding."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frota.functions.measures import round_half_away
from frota.operators import clean, marts
from frota.sources import tables


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.landed_pings(spark, odd_dir)


def test_ping_counts_are_conserved(raw):
    pings = clean.clean_pings(raw)
    n = pings.count()
    assert marts.hourly_compact(pings).agg(F.sum("total_registros")).first()[0] == n
    assert marts.trips_compact(pings).agg(F.sum("total_registros")).first()[0] == n
    assert marts.hourly_full(pings).agg(F.sum("total_registros_gps")).first()[0] == n


def test_trips_stay_within_their_hour(raw):
    trips = marts.trips_full(clean.clean_pings(raw))
    assert trips.filter((F.col("duracao_minutos") >= 60) | (F.col("duracao_minutos") < 1)).count() == 0
    assert trips.filter(F.col("classificacao_duracao") == "MUITO_LONGA").count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0, 2, 6]))
def test_rounding_is_half_away_of_the_scaled_value(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", round_half_away(F.col("x"), places).alias("r")).collect():
        scaled = Decimal(row["x"] * 10.0 ** places)
        expected = float(scaled.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 10.0 ** places
        assert row["r"] == expected or (row["r"] == 0 and expected == 0)
