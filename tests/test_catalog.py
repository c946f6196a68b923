"""Marts under names that people can query, and jobs that follow their input."""

import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.operators import marts
from frota.plans.builds import COMPACT_ORDER, FULL_ORDER
from frota.plans.store import TableStore
from frota.sources import tables


def test_mart_catalog_describes_every_column(spark, sf0001):
    entries = jobs.mart_catalog(spark, sf0001, schema="catalog_test").collect()
    pings = jobs._clean(spark, sf0001)
    for name in FULL_ORDER + COMPACT_ORDER:
        expected = getattr(marts, name)(pings)
        own = {row.coluna: row for row in entries if row.tabela == name}
        assert [(row.coluna, row.tipo) for row in entries if row.tabela == name] == expected.dtypes
        counts = expected.agg(F.count(F.lit(1)).alias("*"), *[F.count(c).alias(c) for c in expected.columns]).first().asDict()
        assert all(row.descricao.strip() and row.registros == counts["*"] and row.preenchidos == counts[c] for c, row in own.items())
        assert spark.table(f"catalog_test.{name}").dtypes == expected.dtypes
    again = jobs.mart_catalog(spark, sf0001, schema="catalog_test").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, entries))


def test_a_table_is_never_missing_while_it_is_replaced(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(3), "numbers")
    sql, seen = spark.sql, []

    def watched(text, *args, **kwargs):
        seen.append(spark.table(store.qualified("numbers")).count())
        result = sql(text, *args, **kwargs)
        seen.append(spark.table(store.qualified("numbers")).count())
        return result

    monkeypatch.setattr(spark, "sql", watched)
    store.replace(spark.range(5), "numbers", descriptions={"id": "it's a \\ number"})
    assert set(seen) == {3, 5} and seen == sorted(seen)
    assert spark.table(store.qualified("numbers")).schema["id"].metadata["comment"] == "it's a \\ number"


def test_jobs_follow_a_changed_table_and_fail_on_bad_times(spark, sf0001, tmp_path):
    path = f"{tmp_path}/landed_pings.parquet"
    landed = tables.landed_pings(spark, sf0001)
    landed.limit(500).write.parquet(path)
    first = jobs.hourly_compact(spark, str(tmp_path)).agg(F.sum("total_registros")).first()[0]
    landed.limit(900).write.mode("overwrite").parquet(path)
    assert jobs.hourly_compact(spark, str(tmp_path)).agg(F.sum("total_registros")).first()[0] > first
    # a capture time that is made up for the test and does not parse
    landed.limit(900).withColumn("timestamp_captura", F.lit("30/02/2026")).write.mode("overwrite").parquet(path)
    for job in (jobs.lines_compact, jobs.hourly_full, jobs.line_report):
        with pytest.raises(Exception, match="timestamp_captura"):
            job(spark, str(tmp_path)).collect()
