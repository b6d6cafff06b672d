"""Column expressions for funder codes, ages, fiscal periods and display names."""
