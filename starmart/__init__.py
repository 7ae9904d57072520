"""starmart: a retail warehouse built as composable Spark DataFrame jobs.

Raw ERP extract logs (JSON payloads) are typed, deduplicated, kept as type-2
history, assembled into a star schema of sales, payments, daily inventory and
order lifecycles, checked for data quality and summarised in reports.

Subpackages:

* ``sources``   - reading raw tables, lake state, API page landing, upserts, sinks
* ``functions`` - column expressions (JSON fields, keys, measures, URLs, geo)
* ``operators`` - table operators: staging, history, dimensions, facts,
  quality checks, reports and generic table utilities
* ``plans``     - whole jobs wiring the operators over a directory of tables
* ``streaming`` - Structured Streaming forms of landing and history upkeep
"""

__version__ = "0.1.0"
