"""Composed jobs: the cleansed view of a folder of tables, the query entry points, the
lakehouse load jobs with gated publication and CSV export, and DuckDB statements of the
queries used by the tests."""
