"""Readers and writers at the edges of the pipeline."""

from rxledger.sources.tables import SOURCE_TABLES, SourceTables, as_sources

__all__ = ["SOURCE_TABLES", "SourceTables", "as_sources"]
