"""Funder reporting statistics for community care providers, computed on Spark."""

from caretally.options import ReportOptions

__all__ = ["ReportOptions"]
