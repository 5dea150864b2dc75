"""Spark-native cleaning, repair, auditing and normalization of inspection records.

The package is organised as:

* ``sources``   – reading, landing, CSV hand-off and all-or-nothing publishing of tables.
* ``functions`` – column expressions (parsing, text cleanup, geodesy).
* ``operators`` – schema-agnostic DataFrame operators (edits, unnesting, ordered
  operators, integrity checks, profiling, gazetteer lookups).
* ``plans``     – the inspection domain: staging, cleaning, location repair, the strict
  and lenient normalizers, reports and the change feed merge.
* ``streaming`` – Structured Streaming jobs over the change feed.
* ``jobs``      – one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
