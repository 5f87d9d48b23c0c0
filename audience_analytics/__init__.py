"""Audience analytics on Spark.

Composable DataFrame operators and load jobs for the viewing and search logs of a
subscription content service: deduplicate daily deliveries, enrich them from the
subscriber and catalogue masters, quarantine invalid rows with a reason, and build
customer profiles, content KPIs, search trends and dashboard measures.

Subpackages:

* ``functions`` - column expressions (query normalisation, rounding, UTC calendar parts,
  CSV cell parsing).
* ``sources``   - reading the log and master tables, master-data checks, delivered CSV feeds.
* ``operators`` - DataFrame -> DataFrame building blocks: deduplication, enrichment,
  validation rules, marts, quality checks, reporting views and approximate summaries.
* ``plans``     - load jobs over a lakehouse folder (incremental, backfill, full reload,
  replay), gated publication of the gold marts, CSV export, and query entry points.
* ``streaming`` - Structured Streaming versions of the cleansing path and the daily marts.
"""

__version__ = "0.1.0"
