"""Sources: read a path with a named format, project columns, publish a frame and a view."""

from batchflow.sources.files import load, project, table_sources

__all__ = ["load", "project", "table_sources"]
