"""Readers for source exports and writers for job output."""
