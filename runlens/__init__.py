"""runlens: Spark jobs that load, profile and model game-run JSON documents.

The game writes one JSON file per finished run.  runlens turns a table of such
files (or a stream of uploaded payloads) into clean tables and reports:

* ``runlens.sources``   - reading the file table, decoding, parsing, failure reasons, writers
* ``runlens.functions`` - Column expressions: JSON type names, typed reads, epoch times
* ``runlens.operators`` - DataFrame -> DataFrame steps: ingest, model tables, profiling,
  analyses and sketches
* ``runlens.plans``     - one job per report, taking ``(spark, tables_dir)``
* ``runlens.streaming`` - Structured Streaming ingest of uploads and arriving files

Everything is built from Spark's own expressions; no row-at-a-time Python runs
in the hot path.
"""

__all__ = ["session"]
