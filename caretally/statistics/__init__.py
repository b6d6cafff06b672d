"""Daily funder statistics per account, at centre and service grain."""
