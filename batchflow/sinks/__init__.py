"""Sinks: write a named frame with a format, options and directory partitioning."""

from batchflow.sinks.files import write

__all__ = ["write"]
