"""Spark jobs that profile a clinic database export and migrate it into validated target files.

The package is organised by role:

* ``sources``   – reading the raw XML export and staged tables, writing CSV, JSON, reports and JDBC.
* ``functions`` – Column expressions (blank tests, timestamps, national IDs, dosage, CSV quoting).
* ``operators`` – generic DataFrame operators (lookups, ordered lists, recoding, validation, profiling).
* ``plans``     – the jobs themselves, each a function of ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` – incremental ingest of new export files and the current-visit upsert stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
