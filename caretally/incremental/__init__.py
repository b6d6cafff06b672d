"""Stored tables that are updated incrementally with each delivery, without a full rebuild."""
