"""Readers of landed raw tables and writers of results."""

from voltaic.sources.tables import read_table

__all__ = ["read_table"]
