"""Clean and enrich lists of organisations ("actors") with Spark.

Actor lists arrive as CSV files or as tables extracted from PDF pages. Each row
carries a free-text identifier (``Code``) and a handful of address columns whose
contents are often misaligned. The package turns those rows into a cleaned table
(identifier kind and canonical value, postcode and town), checks identifiers
against public registries (associations, legal units, establishments, a history
file), geocodes rows against a commune gazetteer and reports counts.

Layout:

* ``annuaire.functions`` -- column expressions (no actions, no shuffles).
* ``annuaire.operators`` -- DataFrame-to-DataFrame transforms: cleaning,
  lookups, deduplication, reports, sketches, clustering, classification.
* ``annuaire.sources`` -- reading and writing tables, registry snapshots, PDF
  ingestion around a caller-supplied extractor.
* ``annuaire.plans`` -- ready-made jobs over a folder of input tables; each job
  is a function ``(spark, tables_dir) -> DataFrame``.
* ``annuaire.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
