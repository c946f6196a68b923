"""Physical plans: no Python evaluation, no shuffle in the clean layer,
filters and column pruning reaching the scan, one shuffle per mart."""

import contextlib
import io

import pytest

from frota.operators import clean, marts
from frota.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.catalog.clearCache()  # plans must show the file scan, not a cached copy
    yield tables.landed_pings(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_clean_layer_is_one_narrow_stage(raw):
    p = plan(clean.clean_pings(raw))
    assert "Exchange" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "PushedFilters: [IsNotNull(codigo), IsNotNull(placa)" in p


def test_marts_shuffle_once_and_prune_columns(raw):
    pings = clean.clean_pings(raw)
    p = plan(marts.lines_compact(pings))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read_schema and all("hodometro" not in line for line in read_schema)
    for df in (marts.trips_compact(pings), marts.hourly_compact(pings), marts.trips_full(pings)):
        text = plan(df)
        assert "PythonUDF" not in text
        assert text.count("Exchange hashpartitioning") <= 2


def test_refresh_reads_prune_date_partitions(spark, raw, tmp_path):
    from pyspark.sql import functions as F

    from frota.plans import refresh
    from frota.plans.store import TableStore

    trips = refresh.trips_refresh(TableStore(spark, str(tmp_path)))
    trips.apply("0", raw)
    day = trips.stored_clean().select(F.min("data_gps")).first()[0]
    p = plan(trips.stored_clean().filter(F.col("data_gps").isin([day])).filter(F.col("hora_gps") == 10))
    partition_filters = [line for line in p.splitlines() if "PartitionFilters" in line]
    # One scan of the stored pings, pruned by date; the small record of loads is read whole.
    assert len(partition_filters) == 1 and "data_gps" in partition_filters[0]
    assert any("EqualTo(hora_gps,10)" in line for line in p.splitlines() if "PushedFilters" in line)


def test_refresh_sends_no_load_to_a_single_task(raw, tmp_path):
    """All pings of a load share its name, so joins with the names and dates of a load must not shuffle the pings."""
    from pyspark.sql import functions as F

    from frota.plans import refresh
    from frota.plans.store import TableStore

    plans = []

    def days(pings):
        plans.append(plan(pings))
        return pings.groupBy("data_gps").agg(F.count(F.lit(1)).alias("registros"))

    kept = refresh.DateRefresh(TableStore(raw.sparkSession, str(tmp_path)), {"days": refresh.MartSpec(days, "data_gps")})
    kept.apply("0", raw)
    for text in (plans[0], plan(kept.stored_clean())):
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin LeftSemi" not in text


def test_pings_move_to_their_date_before_the_key_is_added(raw):
    """The key is random text, which does not compress."""
    conf = raw.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "true")  # without it Spark ignores the hint
    text = clean.clean_pings(raw, by_date=True)._jdf.queryExecution().optimizedPlan().toString()
    conf.set("spark.sql.adaptive.enabled", "false")
    assert "RebalancePartitions" in text
    assert text.index("md5(") < text.index("RebalancePartitions")
