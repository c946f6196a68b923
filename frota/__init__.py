"""Spark-native analytics for bus-fleet GPS telemetry.

The package reads position reports (stored feed responses, landing CSV files
or an already landed ping table), cleans and keys them, and builds trip, line,
vehicle and hourly tables, ranked reports and data-quality checks, in batch or
as Structured Streaming jobs.

Layout:

* ``functions``  column expressions: keys, rounding, time parsing, labels
* ``sources``    payload and CSV parsing, landing writers, raw table registration
* ``operators``  cleaning, marts, reports, quality checks and analytics
* ``plans``      multi-step jobs that write tables (model builds, refreshes)
* ``streaming``  Structured Streaming versions of the landing and refresh jobs
* ``jobs``       one ``(spark, data_dir)`` entry per published query
"""

__all__ = ["schemas", "session"]
