"""Data quality checks for the exports before a run and the statistics before submission."""
