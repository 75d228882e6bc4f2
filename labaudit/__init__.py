"""Audit of calibration certificates against a laboratory's order system, on Spark.

Subpackages:

* ``sources``   - readers and writers: snapshot tables, file listings, PDF bytes, seeds.
* ``functions`` - column expressions: decoding, JSON field reading, parsing, audit rules.
* ``operators`` - reusable DataFrame operators: newest row per key, first/last per
  group, range lookups, batch caps, connected components, snapshot history.
* ``plans``     - the composed models: staging, milestones, extraction ledger,
  parsing, audit, evaluation, data-quality checks and reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one function per job, taking ``(spark, tables_root)``.
"""

__all__ = ["session"]
