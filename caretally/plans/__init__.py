"""End-to-end jobs that build the derived tables, report files and quarterly submission."""
