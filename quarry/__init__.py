"""quarry: PySpark jobs for delimited-file validation, group statistics, ranking,
hourly-reading streams and wide-row to document reshaping.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins so that Catalyst can prune columns, push filters into the scan and
plan partial aggregation. The four workload modules under ``quarry.plans``
bind those operators to concrete file layouts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
