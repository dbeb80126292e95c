"""quarry: analytics operators and jobs written as Spark DataFrame plans.

The package is organised by role:

- ``quarry.sources``   readers and writers (CSV text, JSON arrays, JDBC, report folders)
- ``quarry.functions`` column-level helpers (safe arithmetic, protected math, formula trees)
- ``quarry.operators`` DataFrame -> DataFrame operators (relational, ordering, statistics,
  quality checks, statements, linkage, portfolios, features, clustering, regression, text)
- ``quarry.plans``     complete jobs over named tables; each takes ``(spark, base_dir)``
- ``quarry.streaming`` Structured Streaming jobs with restartable, idempotent sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
