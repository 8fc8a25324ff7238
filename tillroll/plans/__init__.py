"""Pipelines over the typed tables: ingest, business questions, quality audit."""
